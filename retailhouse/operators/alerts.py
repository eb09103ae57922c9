"""Store days whose revenue is far from the store's recent level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Days before the judged one that make up a store's recent level.
RECENT_DAYS = 28


def store_revenue_alerts(sales_stg: DataFrame, factor: int = 5) -> DataFrame:
    """Days on which a store took over ``factor`` times its usual revenue, or under that part of it.

    Usual is the exact median over the 28 calendar days before.  A day
    without sales counts as 0 and is judged like any other, so a store that
    falls silent is noticed, up to the last day on which any store sold.  A
    store's first 28 days are not judged, nor are days whose usual revenue is
    not positive.  Lines without a date or store are left out.

    Lines are summed per store and day first; the windows then hold one row
    per calendar day of a store, however many lines it has.
    """
    daily = (sales_stg.where("sale_date is not null and store_id is not null").groupBy("store_id", "sale_date")
             .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    last_day = sales_stg.where("store_id is not null").agg(F.max("sale_date")).scalar()
    by_day = Window.partitionBy("store_id").orderBy("sale_date")
    until = F.coalesce(F.date_sub(F.lead("sale_date").over(by_day), 1), F.col("last_day"))
    calendar = (daily.withColumn("last_day", last_day).withColumn("until", until)
                .select("store_id", "sale_date", "revenue", F.explode(F.sequence("sale_date", "until")).alias("day"))
                .select("store_id", "day", F.when(F.col("day") == F.col("sale_date"), F.col("revenue"))
                        .otherwise(F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    before = Window.partitionBy("store_id").orderBy("day").rowsBetween(-RECENT_DAYS, -1)
    recent = calendar.withColumn("recent", F.array_sort(F.collect_list("revenue").over(before)))
    middle = F.get("recent", F.lit(RECENT_DAYS // 2 - 1)) + F.get("recent", F.lit(RECENT_DAYS // 2))
    judged = recent.where(F.size("recent") == RECENT_DAYS).select(
        "store_id", "day", "revenue", (middle * F.lit("0.5").cast("decimal(2,1)")).cast("decimal(28,3)").alias("usual"))
    alert = (F.when(F.col("revenue") > F.col("usual") * factor, F.lit("high"))
             .when(F.col("revenue") * factor < F.col("usual"), F.lit("low")))
    return judged.where("usual > 0").withColumn("alert", alert).where("alert is not null")


# Reference SQL (DuckDB, over the landed tables by name).
STORE_REVENUE_ALERTS_SQL = """
WITH lines AS (SELECT DISTINCT CAST(date AS DATE) AS d, store_id, product_id, qty, revenue FROM sales_generated
               WHERE date IS NOT NULL AND store_id IS NOT NULL),
daily AS (SELECT store_id, d, coalesce(sum(revenue), 0) AS revenue FROM lines GROUP BY ALL),
spans AS (SELECT store_id, min(d) AS first, (SELECT max(d) FROM lines) AS last FROM lines GROUP BY store_id),
days AS (SELECT store_id, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
calendar AS (SELECT c.store_id, c.first, c.day, coalesce(s.revenue, 0) AS revenue
             FROM days c LEFT JOIN daily s ON s.store_id = c.store_id AND s.d = c.day),
ranked AS (SELECT a.store_id, a.day, a.revenue, b.revenue AS earlier,
                  row_number() OVER (PARTITION BY a.store_id, a.day ORDER BY b.revenue) AS rn
           FROM calendar a JOIN calendar b ON a.store_id = b.store_id AND b.day BETWEEN a.day - 28 AND a.day - 1
           WHERE a.day >= a.first + 28),
judged AS (SELECT store_id, day, revenue, sum(earlier) AS middle FROM ranked WHERE rn IN (14, 15) GROUP BY ALL)
SELECT store_id, day, CAST(revenue AS DECIMAL(28,2)) AS revenue, CAST(middle * 0.5 AS DECIMAL(28,3)) AS usual,
       CASE WHEN revenue * 2 > 5 * middle THEN 'high' ELSE 'low' END AS alert
FROM judged WHERE middle > 0 AND (revenue * 2 > 5 * middle OR revenue * 10 < middle)
"""
