"""Products sorted by their share of revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Share of all revenue, in percent, that the higher-ranked products may hold for a product to be in the class.
CLASS_LIMITS = {"A": 80, "B": 95}


def product_abc_classes(sales_stg: DataFrame) -> DataFrame:
    """Per product its revenue, rank, cumulative share and class A, B or C.

    Products with revenue are ranked from the highest on, equal ones by id.  A
    product belongs to the best class whose limit the products above it have
    not reached, so the one that crosses a limit is still inside.  Products
    without positive revenue have no rank and are C.

    Lines are summed per product first; the running sum then goes over one row
    per product, in ranges of revenue that are summed apart, so no task holds
    the whole catalog.
    """
    products = (sales_stg.where("product_id is not null and revenue is not null").groupBy("product_id")
                .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    # Products within a factor of about 1.02 share a band; bands are ordered, and their sums are few.
    band = F.when(F.col("revenue") > 0, F.floor(F.log(F.col("revenue").cast("double")) * 50).cast("int"))
    banded = products.withColumn("band", band)
    sums = banded.where("band is not null").groupBy("band").agg(F.sum("revenue").alias("held"), F.count("*").alias("n"))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy(F.lit(1))
    offsets = sums.select("band", F.coalesce(F.sum("held").over(above), F.lit(0)).alias("held_above"),
                          F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                          F.sum("held").over(everywhere).alias("total"))
    order = Window.partitionBy("band").orderBy(F.desc("revenue"), "product_id")
    ranked = banded.join(offsets, "band", "left").select(
        "product_id", "revenue", "total",
        F.when(F.col("band").isNotNull(), F.row_number().over(order) + F.col("n_above")).cast("bigint").alias("rank"),
        F.when(F.col("band").isNotNull(), F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, 0))
               + F.col("held_above")).cast("decimal(34,2)").alias("held"))
    higher = (F.col("held") - F.col("revenue")) * 100
    found = F.lit("C")
    for name, limit in reversed(CLASS_LIMITS.items()):
        found = F.when(higher < F.col("total").cast("decimal(34,2)") * limit, F.lit(name)).otherwise(found)
    return ranked.select("product_id", "revenue", "rank",
                         (F.col("held").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
                         found.alias("class"))


# Reference SQL (DuckDB, over the landed tables by name).
PRODUCT_ABC_CLASSES_SQL = """
WITH lines AS (SELECT DISTINCT CAST(date AS DATE) AS d, store_id, product_id, qty, revenue FROM sales_generated),
products AS (SELECT product_id, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM lines
             WHERE product_id IS NOT NULL AND revenue IS NOT NULL GROUP BY product_id),
ranked AS (SELECT product_id, revenue, row_number() OVER w AS rank, sum(revenue) OVER w AS held, sum(revenue) OVER () AS total
           FROM products WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING))
SELECT product_id, revenue, rank, CAST(held AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
       CASE WHEN (held - revenue) * 100 < total * 80 THEN 'A' WHEN (held - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END
         AS class
FROM ranked
UNION ALL SELECT product_id, revenue, NULL, NULL, 'C' FROM products WHERE revenue <= 0
"""
