"""Landed feed rows made from drawn quantities, factors and promotion plans.

Each drawn row names the catalog fetch it was drawn from.  ``with_listing``
finds its product in that fetch; the other functions then split the rows
into landed feed rows and those that cannot be completed.  Money is computed
exactly and rounded half up, once, after multiplying.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.operators.merge import assign_ids
from retailhouse.sources.payloads import PARSE_CATALOG_PAYLOADS_SQL

# Prefix of every promotion description ("Discount on "), followed by the product title.
PROMOTION_PREFIX = "Скидка на "


def with_listing(drawn: DataFrame, elements: DataFrame) -> DataFrame:
    """Each drawn row with its product's entry in its own fetch: ``listing`` (pos, price, title), or NULL.

    ``drawn`` has payload_id and product_id; ``elements`` are parsed catalog
    elements.  Of several entries for one product the first counts.
    """
    listed = (elements.groupBy("payload_id", F.col("id").alias("product_id"))
              .agg(F.min(F.struct("pos", "price", "title")).alias("listing")))
    return drawn.join(listed, ["payload_id", "product_id"], "left")


def price_sales(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales rows with revenue = qty * (list price + price_delta), and the line_id of lines without a price.

    Zero and negative revenues stay.
    """
    revenue = F.round(F.col("qty") * (F.col("listing.price") + F.col("price_delta")), 2).cast("decimal(18,2)")
    priced = listed.withColumn("revenue", revenue)
    return (priced.where("revenue is not null").select("date", "store_id", "product_id", "qty", "revenue"),
            priced.where("revenue is null").select("line_id"))


def price_competitor_quotes(listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Competitor price checks with price = list price * factor, and the quote_id of quotes without a price."""
    priced = listed.withColumn("price", F.round(F.col("listing.price") * F.col("factor"), 2).cast("decimal(18,2)"))
    return (priced.where("price is not null").select("date", "competitor", "product_id", "price"),
            priced.where("price is null").select("quote_id"))


def build_promotions(listed: DataFrame, first_id: int, prefix: str = PROMOTION_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Promotions with ids from ``first_id`` on, and the plan_id of plans whose product is not listed.

    A promotion starts days_back days before its plan's run_date and lasts
    duration_days.  The discount (a percentage) is rounded to two places.  A
    NULL part leaves only what is built from it NULL.
    """
    start = F.date_sub("run_date", F.col("days_back"))
    rows = listed.where("listing is not null").select(
        "product_id", start.alias("start_date"), F.date_add(start, F.col("duration_days")).alias("end_date"),
        F.round("discount", 2).cast("decimal(5,2)").alias("discount"),
        F.concat(F.lit(prefix), F.col("listing.title")).alias("description"))
    return assign_ids(rows, "promo_id", first_id), listed.where("listing is null").select("plan_id")


# Reference SQL (DuckDB, over the landed tables by name).
_LISTING_SQL = f"""
parsed AS ({PARSE_CATALOG_PAYLOADS_SQL}),
listing AS (SELECT payload_id, id AS product_id, price, title FROM parsed
            QUALIFY row_number() OVER (PARTITION BY payload_id, id ORDER BY pos) = 1)"""

PRICE_SALES_SQL = f"""
WITH {_LISTING_SQL}
SELECT date, store_id, product_id, qty, CAST(round(qty * (price + price_delta), 2) AS DECIMAL(18,2)) AS revenue
FROM sale_draws JOIN listing USING (payload_id, product_id)
WHERE qty * (price + price_delta) IS NOT NULL
"""

PRICE_COMPETITOR_QUOTES_SQL = f"""
WITH {_LISTING_SQL}
SELECT date, competitor, product_id, CAST(round(price * factor, 2) AS DECIMAL(18,2)) AS price
FROM quote_draws JOIN listing USING (payload_id, product_id)
WHERE price * factor IS NOT NULL
"""
