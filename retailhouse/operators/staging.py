"""Raw-to-staging transformations.

Two load paths exist and they give different answers on purpose:

* the daily path *cleans*: it cuts timestamps to days, strips spaces around
  names, fills a missing category and keeps each distinct row once;
* the full load *copies*: every raw row, only cut to a day, nothing removed.

``DISTINCT`` runs as a partial aggregate before the shuffle and a final one
after it, hashing on every column, so a hot product is spread over the
shuffle by its other columns and repeated rows collapse map-side.  Feeds that
grow can be given another ``distinct``, which removes repeats while it gathers
the rows as they will be stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.functions import strip_spaces

Distinct = Callable[[DataFrame], DataFrame]


def clean_sales(raw: DataFrame, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Distinct (sale_date, store_id, product_id, qty, revenue); NULLs equal."""
    return distinct(raw.select(F.col("date").cast("date").alias("sale_date"), "store_id", "product_id",
                               "qty", "revenue"))


def clean_competitor_prices(raw: DataFrame, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Day grain, spaces stripped around the competitor name, then distinct."""
    return distinct(raw.select(F.col("date").cast("date").alias("check_date"),
                               strip_spaces("competitor").alias("competitor"), "product_id", "price"))


def clean_currency_rates(raw: DataFrame, distinct: Distinct = DataFrame.distinct) -> DataFrame:
    """Distinct (rate_date, currency, rate); one day may keep several rates."""
    return distinct(raw.select(F.col("date").alias("rate_date"), "currency", "rate"))


def clean_products(raw: DataFrame) -> DataFrame:
    """Names stripped of spaces, NULL category -> 'Unknown', then distinct."""
    return raw.select("product_id", strip_spaces("product_name").alias("product_name"),
                      F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
                      "brand").distinct()


def clean_promotions(raw: DataFrame) -> DataFrame:
    """Distinct promotion rows over all six columns, otherwise unchanged."""
    return raw.select("promo_id", "product_id", "start_date", "end_date", "discount",
                      "description").distinct()


def copy_sales(raw: DataFrame) -> DataFrame:
    """Every raw sales line, its landing time cut to a day."""
    return raw.select(F.col("date").cast("date").alias("sale_date"), "store_id", "product_id",
                      "qty", "revenue")


def copy_competitor_prices(raw: DataFrame) -> DataFrame:
    """Every raw price check, cut to a day; names stay as they came."""
    return raw.select(F.col("date").cast("date").alias("check_date"), "competitor", "product_id", "price")


def copy_currency_rates(raw: DataFrame) -> DataFrame:
    """Every raw rate row with the date column renamed."""
    return raw.select(F.col("date").alias("rate_date"), "currency", "rate")


def copy_products(raw: DataFrame) -> DataFrame:
    """Every catalog row unchanged."""
    return raw.select("product_id", "product_name", "category", "brand")


def copy_promotions(raw: DataFrame) -> DataFrame:
    """Every landed promotion unchanged."""
    return raw.select("promo_id", "product_id", "start_date", "end_date", "discount", "description")


# Reference SQL (DuckDB, over the raw tables by name) for each transformation.
CLEAN_SALES_SQL = """
SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue
FROM sales_generated
"""

CLEAN_COMPETITOR_PRICES_SQL = """
SELECT DISTINCT CAST(date AS DATE) AS check_date, trim(competitor, ' ') AS competitor, product_id, price
FROM competitors_api
"""

CLEAN_CURRENCY_RATES_SQL = """
SELECT DISTINCT date AS rate_date, currency, rate FROM currency_rates
"""

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name, coalesce(category, 'Unknown') AS category,
       brand
FROM products_catalog
"""

CLEAN_PROMOTIONS_SQL = """
SELECT DISTINCT promo_id, product_id, start_date, end_date, discount, description FROM promotions_api
"""

COPY_SALES_SQL = """
SELECT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated
"""

COPY_COMPETITOR_PRICES_SQL = """
SELECT CAST(date AS DATE) AS check_date, competitor, product_id, price FROM competitors_api
"""

COPY_CURRENCY_RATES_SQL = """
SELECT date AS rate_date, currency, rate FROM currency_rates
"""

COPY_PRODUCTS_SQL = """
SELECT product_id, product_name, category, brand FROM products_catalog
"""

COPY_PROMOTIONS_SQL = """
SELECT promo_id, product_id, start_date, end_date, discount, description FROM promotions_api
"""
