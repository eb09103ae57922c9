"""Next states of the product, store and date dimensions.

Each function takes the current dimension and the staged inputs and
returns the dimension's next state; nothing is ever deleted.  Steps that
must fail on a NULL key do so lazily with ``raise_error`` inside the same
job that computes the new members, so the check costs no extra pass over
the sales; a write that fails leaves the dimension as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import date_parts
from retailhouse.operators.merge import absent_from, insert_if_absent, require_unique, upsert

UNKNOWN = "Unknown"


def fail_on_null(col: str, message: str) -> Column:
    """The column itself, or a job failure when it is NULL."""
    return F.when(F.col(col).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(col))


def dim_product_insert(dim: DataFrame, products: DataFrame) -> DataFrame:
    """Daily load: add staged products with new ids; known products keep their attributes."""
    batch = products.select("product_id", "product_name", "category", "brand").distinct()
    return insert_if_absent(dim, batch, ["product_id"])


def dim_product_upsert(dim: DataFrame, products: DataFrame) -> DataFrame:
    """Full load: add new products and overwrite known ones, NULLs included.

    The batch is made distinct first; a product id left in two different
    rows raises ``DuplicateKeyError``.
    """
    batch = products.select("product_id", "product_name", "category", "brand").distinct()
    require_unique(batch, ["product_id"])
    return upsert(dim, batch, ["product_id"])


def unknown_products(dim: DataFrame, id_sources: Sequence[DataFrame]) -> DataFrame:
    """An all-'Unknown' member for every used product id the dimension lacks.

    ``id_sources`` are DataFrames with a ``product_id`` column; NULL ids
    never add a member.
    """
    ids = None
    for src in id_sources:
        part = src.select("product_id").where(F.col("product_id").isNotNull())
        ids = part if ids is None else ids.unionByName(part)
    missing = absent_from(ids.distinct(), dim, ["product_id"])
    return missing.select("product_id", F.lit(UNKNOWN).alias("product_name"),
                          F.lit(UNKNOWN).alias("category"), F.lit(UNKNOWN).alias("brand"))


def dim_product_infer(dim: DataFrame, id_sources: Sequence[DataFrame]) -> DataFrame:
    """The dimension with a member for every used product id."""
    return dim.unionByName(unknown_products(dim, id_sources))


def unknown_stores(dim: DataFrame, sales: DataFrame) -> DataFrame:
    """An 'Unknown' store for each selling store id the dimension lacks.

    A NULL store id fails the job.
    """
    ids = sales.select(fail_on_null("store_id", "NULL store_id in sales").alias("store_id")).distinct()
    return absent_from(ids, dim, ["store_id"]).select(
        "store_id", F.lit(UNKNOWN).alias("store_name"), F.lit(UNKNOWN).alias("region"))


def dim_store_infer(dim: DataFrame, sales: DataFrame) -> DataFrame:
    """The dimension with a member for every selling store."""
    return dim.unionByName(unknown_stores(dim, sales))


def date_members(dates: DataFrame) -> DataFrame:
    """Calendar rows for a one-column DataFrame of dates (``date_id``)."""
    return dates.select("date_id", *date_parts("date_id"), F.lit(False).alias("is_holiday"))


def new_dates(dim: DataFrame, dates: DataFrame) -> DataFrame:
    """A row per date of ``dates`` (column ``date_id``) that the dimension lacks; a NULL date fails."""
    checked = dates.select(fail_on_null("date_id", "NULL date for the date dimension").alias("date_id"))
    return date_members(absent_from(checked.distinct(), dim, ["date_id"]))


def sale_dates(sales_stg: DataFrame) -> DataFrame:
    """The dates that the daily load adds: those of sales."""
    return sales_stg.select(F.col("sale_date").alias("date_id"))


def used_dates(sales_stg: DataFrame, competitors_stg: DataFrame, currency_stg: DataFrame,
               promotions_stg: DataFrame) -> DataFrame:
    """The dates that the full load adds: sales, price checks, rates and both ends of promotions, not the days between."""
    return (sale_dates(sales_stg)
            .unionByName(competitors_stg.select(F.col("check_date").alias("date_id")))
            .unionByName(currency_stg.select(F.col("rate_date").alias("date_id")))
            .unionByName(promotions_stg.select(F.explode(F.array("start_date", "end_date")).alias("date_id"))))


def dim_date_from_sales(dim: DataFrame, sales_stg: DataFrame) -> DataFrame:
    """Daily load: one row per new sale date; existing dates, holidays included, stay."""
    return dim.unionByName(new_dates(dim, sale_dates(sales_stg)))


def dim_date_from_all(dim: DataFrame, *staged: DataFrame) -> DataFrame:
    """Full load: one row per new date of the staged sales, price checks, rates and promotions."""
    return dim.unionByName(new_dates(dim, used_dates(*staged)))


# Reference SQL (DuckDB) for the dimension steps, over the given tables.
DIM_PRODUCT_INSERT_SQL = """
WITH batch AS (
  SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name, coalesce(category, 'Unknown') AS category,
         brand FROM products_catalog)
SELECT product_id, product_name, category, brand FROM dim_product
UNION ALL
SELECT b.product_id, b.product_name, b.category, b.brand FROM batch b
WHERE b.product_id NOT IN (SELECT product_id FROM dim_product)
"""

DIM_PRODUCT_UPSERT_SQL = """
WITH batch AS (SELECT DISTINCT product_id, product_name, category, brand FROM products_catalog)
SELECT product_id, product_name, category, brand FROM dim_product
WHERE product_id NOT IN (SELECT product_id FROM batch)
UNION ALL
SELECT product_id, product_name, category, brand FROM batch
"""

DIM_PRODUCT_INFER_MEMBERS_SQL = """
WITH batch AS (SELECT DISTINCT product_id, product_name, category, brand FROM products_catalog),
upserted AS (
  SELECT product_id, product_name, category, brand FROM dim_product
  WHERE product_id NOT IN (SELECT product_id FROM batch)
  UNION ALL SELECT product_id, product_name, category, brand FROM batch),
used AS (
  SELECT product_id FROM sales_generated UNION SELECT product_id FROM competitors_api
  UNION SELECT product_id FROM promotions_api)
SELECT * FROM upserted
UNION ALL
SELECT product_id, 'Unknown', 'Unknown', 'Unknown' FROM used
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM upserted)
"""

DIM_STORE_INFER_MEMBERS_SQL = """
SELECT store_id, store_name, region FROM dim_store
UNION ALL
SELECT DISTINCT store_id, 'Unknown', 'Unknown' FROM sales_generated
WHERE store_id NOT IN (SELECT store_id FROM dim_store)
"""

DIM_DATE_FROM_SALES_SQL = """
SELECT date_id, year, month, week, day, is_holiday FROM dim_date
UNION ALL
SELECT d, CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(weekofyear(d) AS INT), CAST(day(d) AS INT), FALSE
FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM sales_generated) s
WHERE d NOT IN (SELECT date_id FROM dim_date)
"""

DIM_DATE_FROM_ALL_FEEDS_SQL = """
WITH dates AS (
  SELECT CAST(date AS DATE) AS d FROM sales_generated
  UNION SELECT CAST(date AS DATE) FROM competitors_api
  UNION SELECT date FROM currency_rates
  UNION SELECT start_date FROM promotions_api
  UNION SELECT end_date FROM promotions_api)
SELECT date_id, year, month, week, day, is_holiday FROM dim_date
UNION ALL
SELECT d, CAST(year(d) AS INT), CAST(month(d) AS INT), CAST(weekofyear(d) AS INT), CAST(day(d) AS INT), FALSE
FROM dates WHERE d NOT IN (SELECT date_id FROM dim_date)
"""
