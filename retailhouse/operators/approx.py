"""Approximate aggregates for cheap dashboards.

Both are ordinary aggregates with mergeable sketches (HyperLogLog++ and a
quantile summary), so they combine map-side and read every row once;
nothing is sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products_by_store_month(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per (store, year, month): exact lines and estimated distinct products."""
    known = sales.where(F.col("date").isNotNull() & F.col("store_id").isNotNull())
    return known.groupBy("store_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("distinct_products"))


def approx_unit_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per product: lines and approximate median and 90th percentile unit price."""
    priced = sales.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull() & (F.col("qty") > 0))
    unit = (F.col("revenue").cast("double") / F.col("qty").cast("double"))
    q = F.percentile_approx(unit, [0.5, 0.9], accuracy)
    return priced.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("q")).select(
        "product_id", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
