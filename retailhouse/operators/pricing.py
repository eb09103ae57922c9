"""How sales volume responds to price, for price decisions and as a model feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Slopes smaller than this are rounding noise of the logarithms.
NO_SLOPE = 1e-9


def daily_unit_prices(sales_stg: DataFrame) -> DataFrame:
    """Per product and day: quantity and unit_price, the realised price in cents rounded once, halves up.

    Only lines with a day, a product, and a positive quantity and revenue
    count.  The price is computed in whole cents, since a decimal division
    would round twice.
    """
    sold = sales_stg.where("sale_date is not null and product_id is not null and qty > 0 and revenue > 0")
    days = sold.groupBy("product_id", "sale_date").agg(
        F.sum("qty").alias("quantity"), (F.sum("revenue") * 100).cast("decimal(36,0)").alias("cents"))
    return days.select("product_id", "sale_date", "quantity",
                       F.expr("(2 * cents + quantity) div (2 * quantity)").alias("unit_price_cents"))


def price_elasticity_by_product(sales_stg: DataFrame) -> DataFrame:
    """Per product, the days it sold at a price and its price elasticity.

    The elasticity is the slope of the least-squares line of ln(quantity) on
    ln(unit price) over these days, each day counting once: -1 means that
    twice the price halves the quantity.  It is NULL for a product that sold
    at one price only.  The line comes from sums that merge, so a product with
    a third of all sales needs no task of its own.
    """
    days = daily_unit_prices(sales_stg).where("unit_price_cents > 0")
    fitted = days.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope(F.log("quantity"), F.log("unit_price_cents")).alias("slope"),
        (F.min("unit_price_cents") < F.max("unit_price_cents")).alias("priced_twice"))
    slope = F.when(F.abs("slope") < NO_SLOPE, F.lit(0.0)).otherwise(F.col("slope"))
    return fitted.select("product_id", "n_days", F.when(F.col("priced_twice"), slope).alias("elasticity"))


# Reference SQL (DuckDB, over the landed tables by name).
PRICE_ELASTICITY_BY_PRODUCT_SQL = """
WITH lines AS (SELECT DISTINCT CAST(date AS DATE) AS d, store_id, product_id, qty, revenue FROM sales_generated),
days AS (
  SELECT product_id, d, sum(qty)::HUGEINT AS q, (sum(revenue) * 100)::HUGEINT AS cents FROM lines
  WHERE d IS NOT NULL AND product_id IS NOT NULL AND qty > 0 AND revenue > 0 GROUP BY ALL),
priced AS (SELECT product_id, ln(q) AS y, (2 * cents + q) // (2 * q) AS p FROM days),
fitted AS (
  SELECT product_id, count(*) AS n_days, count(DISTINCT p) AS prices, regr_slope(y, ln(p)) AS slope
  FROM priced WHERE p > 0 GROUP BY product_id)
SELECT product_id, n_days,
       CASE WHEN prices < 2 THEN NULL WHEN abs(slope) < 1e-9 THEN 0.0 ELSE slope END AS elasticity
FROM fitted
"""
