"""Reporting queries over staged data and the star schema.

Dashboard queries aggregate the sales fact *before* joining dimensions:
the fact is summed to one row per (date, store) or (date, product) with
partial aggregation, so the join sees thousands of rows instead of the
whole fact and a hot product costs nothing extra.  Which dimensions are
broadcast is left to the planner, which checks their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.functions import rows_differ


def sku_summary(sales: DataFrame) -> DataFrame:
    """Per SKU: total quantity and the plain (unweighted) mean unit price.

    A NULL SKU is a group of its own; NULL quantities and prices are
    skipped.  The mean is the exact decimal sum over the count, as double.
    """
    return sales.groupBy("sku").agg(
        F.sum("qty").cast("bigint").alias("total_qty"),
        (F.sum("price").cast("double") / F.nullif(F.count("price"), F.lit(0))).alias("avg_price"))


SKU_SUMMARY_VIEW_SQL = """
SELECT sku, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM {sales}
GROUP BY sku
"""


def preview_table(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows of a table, in no particular order."""
    return df.limit(n)


def star_view(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales fact rows with their date, store and product attributes.

    Left joins on the declared keys: a fact row whose key is NULL or
    unmatched keeps NULL attributes and is never dropped.
    """
    dates = dim_date.select("date_id", "year", "month", "week", "day", "is_holiday")
    stores = dim_store.select("store_id", "store_name", "region")
    return (fact.select("date_id", "store_id", "product_id", "qty", "revenue")
            .join(dates, "date_id", "left")
            .join(stores, "store_id", "left")
            .join(dim_product.select("product_id", "product_name", "category", "brand"), "product_id", "left")
            .select("date_id", "store_id", "product_id", "qty", "revenue", "year", "month", "week", "day",
                    "is_holiday", "store_name", "region", "product_name", "category", "brand"))


def _sums() -> list:
    return [F.sum("revenue").alias("revenue"), F.sum("qty").cast("bigint").alias("qty"),
            F.count(F.lit(1)).alias("lines")]


def _resum() -> list:
    return [F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("qty").cast("bigint").alias("qty"),
            F.sum("lines").cast("bigint").alias("lines")]


def revenue_by_category_month(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per (year, month, category) of the star view."""
    per_key = fact.groupBy("date_id", "product_id").agg(*_sums())
    dates = dim_date.select("date_id", "year", "month")
    joined = (per_key.join(dates, "date_id", "left")
              .join(dim_product.select("product_id", "category"), "product_id", "left"))
    return joined.groupBy("year", "month", "category").agg(*_resum()).select(
        "year", "month", "category", "revenue", "qty", "lines")


def revenue_by_region_week(fact: DataFrame, dim_date: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Revenue, quantity and lines per stored (year, ISO week) and store region."""
    per_key = fact.groupBy("date_id", "store_id").agg(*_sums())
    dates = dim_date.select("date_id", "year", "week")
    stores = dim_store.select("store_id", "region")
    joined = per_key.join(dates, "date_id", "left").join(stores, "store_id", "left")
    return joined.groupBy("year", "week", "region").agg(*_resum()).select(
        "year", "week", "region", "revenue", "qty", "lines")


def daily_store_product_sales(fact: DataFrame) -> DataFrame:
    """Quantity, revenue and lines per (date_id, store_id, product_id); NULL is a key.

    Nearly every line has a key of its own, and stored lines are so small that
    one piece of a file holds many millions.  They are therefore dealt evenly
    before they are summed, which bounds the groups that one task holds.
    """
    return fact.hint("rebalance", *fact.columns).groupBy("date_id", "store_id", "product_id").agg(
        F.sum("qty").cast("bigint").alias("qty"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank_col: str = "rank",
                    spread_by: str | None = None, spread: int = 64) -> DataFrame:
    """The first ``k`` rows per group by ``order``, ranks 1..k unique.

    With ``spread_by``, a group is first cut into ``spread`` hash slices
    and each slice keeps its own top ``k``; the global top ``k`` is then
    taken from those survivors.  The result is the same, but no task ever
    holds a whole large group.
    """
    candidates = df
    if spread_by is not None:
        slice_col = F.pmod(F.xxhash64(spread_by), F.lit(spread))
        w_slice = Window.partitionBy(*group, slice_col).orderBy(*order)
        candidates = df.withColumn("__r", F.row_number().over(w_slice)).where(F.col("__r") <= k).drop("__r")
    w = Window.partitionBy(*group).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_products_by_month(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue per calendar month.

    NULL products and products without a non-NULL revenue are left out;
    equal revenue ranks the smaller product id first.
    """
    monthly = (fact.where(F.col("product_id").isNotNull() & F.col("revenue").isNotNull())
               .groupBy(F.year("date_id").alias("year"), F.month("date_id").alias("month"), "product_id")
               .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    top = top_k_per_group(monthly, ["year", "month"], [F.col("revenue").desc(), F.col("product_id").asc()], k,
                          spread_by="product_id")
    return top.select("year", "month", F.col("rank").cast("int").alias("rank"), "product_id", "revenue")


def competitor_price_gap(competitors_clean: DataFrame, sales_clean: DataFrame) -> DataFrame:
    """Competitor price range against our realised unit price, per product and day."""
    checks = (competitors_clean.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
              .groupBy("check_date", "product_id")
              .agg(F.count_distinct("competitor").alias("competitors"), F.min("price").alias("min_price"),
                   F.max("price").alias("max_price")))
    ours = (sales_clean.where((F.col("qty") > 0) & F.col("revenue").isNotNull())
            .groupBy(F.col("sale_date").alias("check_date"), "product_id")
            .agg((F.sum("revenue").cast("double") / F.sum("qty").cast("double")).alias("our_unit_price")))
    joined = checks.join(ours, ["check_date", "product_id"], "left")
    return joined.select("check_date", "product_id", "competitors", "min_price", "max_price", "our_unit_price",
                         (F.col("our_unit_price") - F.col("min_price").cast("double")).alias("gap"))


def competitor_price_index(competitors_clean: DataFrame, sales_clean: DataFrame) -> DataFrame:
    """Per competitor and calendar month: how its prices compare with ours.

    A check counts when the same product sold on the same day with a
    positive realised unit price (sum of revenue over sum of quantity, qty
    > 0).  price_index is the mean of competitor price / our unit price over
    those checks: below 1 the competitor is cheaper.  Our prices are
    summed per (day, product) first, so the join sees one row per sold
    product and day.
    """
    ours = (sales_clean.where((F.col("qty") > 0) & F.col("revenue").isNotNull() & F.col("product_id").isNotNull())
            .groupBy(F.col("sale_date").alias("check_date"), "product_id")
            .agg((F.sum("revenue").cast("double") / F.sum("qty").cast("double")).alias("our_unit_price")))
    checks = competitors_clean.where(F.col("competitor").isNotNull() & F.col("product_id").isNotNull()
                                     & F.col("price").isNotNull() & F.col("check_date").isNotNull())
    matched = checks.join(ours, ["check_date", "product_id"], "inner").where(F.col("our_unit_price") > 0)
    return matched.groupBy("competitor", F.year("check_date").alias("year"), F.month("check_date").alias("month")).agg(
        F.count(F.lit(1)).alias("checks"),
        F.avg(F.col("price").cast("double") / F.col("our_unit_price")).alias("price_index"))


COMPETITOR_PRICE_INDEX_SQL = """
WITH c AS (SELECT DISTINCT CAST(date AS DATE) AS check_date, trim(competitor, ' ') AS competitor, product_id, price
           FROM competitors_api),
s AS (SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
ours AS (SELECT sale_date, product_id, CAST(sum(revenue) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS our_unit_price
         FROM s WHERE qty > 0 AND revenue IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT c.competitor, CAST(year(c.check_date) AS INT) AS year, CAST(month(c.check_date) AS INT) AS month,
       count(*) AS checks, avg(CAST(c.price AS DOUBLE) / o.our_unit_price) AS price_index
FROM c JOIN ours o ON o.sale_date = c.check_date AND o.product_id = c.product_id
WHERE c.competitor IS NOT NULL AND c.price IS NOT NULL AND o.our_unit_price > 0
GROUP BY 1, 2, 3
"""


# Currencies reported by the as-of conversion, in report order.
REPORT_CURRENCIES = ("USD", "EUR", "GBP")


def revenue_converted_asof(sales_clean: DataFrame, rates_clean: DataFrame,
                           currencies: tuple[str, ...] = REPORT_CURRENCIES) -> DataFrame:
    """Daily revenue converted by the latest rate known on or before each day.

    Both sides are first reduced to one row per day (and currency); the
    as-of match is then a running ``last`` over those few thousand rows per
    currency, not a join of the raw tables.
    """
    daily = (sales_clean.where(F.col("sale_date").isNotNull()).groupBy("sale_date")
             .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue")))
    wanted = F.array(*[F.lit(c) for c in currencies])
    days = daily.select(F.col("sale_date").alias("day"), F.explode(wanted).alias("currency"), "revenue",
                        F.lit(None).cast("date").alias("rate_date"), F.lit(None).cast("double").alias("rate"),
                        F.lit(1).alias("kind"))
    per_day = (rates_clean.where(F.col("rate_date").isNotNull() & F.array_contains(wanted, F.col("currency")))
               .groupBy("rate_date", "currency")
               .agg((F.sum("rate").cast("double") / F.nullif(F.count("rate"), F.lit(0))).alias("rate")))
    rate_rows = per_day.select(F.col("rate_date").alias("day"), "currency",
                               F.lit(None).cast("decimal(28,2)").alias("revenue"), "rate_date", "rate",
                               F.lit(0).alias("kind"))
    w = (Window.partitionBy("currency").orderBy("day", "kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = days.unionByName(rate_rows).select(
        "day", "currency", "revenue", "kind",
        F.last("rate_date", ignorenulls=True).over(w).alias("asof_date"))
    matched = marked.where(F.col("kind") == 1).join(
        per_day.select(F.col("rate_date").alias("asof_date"), "currency", "rate"), ["asof_date", "currency"], "left")
    return matched.select(F.col("day").alias("sale_date"), "currency", "revenue",
                          F.col("asof_date").alias("rate_date"), "rate",
                          (F.col("revenue").cast("double") / F.col("rate")).alias("converted"))


def sales_history_by_load(history: DataFrame) -> DataFrame:
    """Rows, quantity, revenue and id range each load wrote to the history fact."""
    return history.groupBy("load_timestamp").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("bigint").alias("qty"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.min("history_id").alias("min_history_id"), F.max("history_id").alias("max_history_id"))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """The rows of the most recent load in the history fact."""
    latest = history.agg(F.max("load_timestamp").alias("load_timestamp"))
    return history.join(F.broadcast(latest), "load_timestamp", "left_semi").select(
        "date_id", "store_id", "product_id", "qty", "revenue")


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days whose sales lines differ between two snapshots of the sales history.

    Lines are compared on store, product, quantity and revenue, NULLs equal,
    and counted with repeats.  Each day is reduced to its sums and to a
    comparison of its lines before the shuffle, which therefore moves no lines.
    """
    sides = before.select("*", F.lit(1).alias("side")).unionByName(after.select("*", F.lit(2).alias("side")))

    def lines(side: int) -> F.Column:
        return F.count(F.when(F.col("side") == side, 1))

    def revenue(side: int) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col("revenue"))), F.lit(0)).cast("decimal(28,2)")

    per_day = sides.groupBy("date_id").agg(
        lines(1).alias("lines_before"), lines(2).alias("lines_after"),
        revenue(1).alias("revenue_before"), revenue(2).alias("revenue_after"),
        rows_differ(["store_id", "product_id", "qty", "revenue"], F.lit(3) - 2 * F.col("side")).alias("changed"))
    return per_day.where("changed").drop("changed")


# Reference SQL (DuckDB) over the raw tables.
COMPETITOR_PRICE_GAP_SQL = """
WITH c AS (SELECT DISTINCT CAST(date AS DATE) AS check_date, trim(competitor, ' ') AS competitor, product_id, price
           FROM competitors_api),
s AS (SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
checks AS (SELECT check_date, product_id, count(DISTINCT competitor) AS competitors, min(price) AS min_price,
                  max(price) AS max_price
           FROM c WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2),
ours AS (SELECT sale_date, product_id, CAST(sum(revenue) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS our_unit_price
         FROM s WHERE qty > 0 AND revenue IS NOT NULL GROUP BY 1, 2)
SELECT c.check_date, c.product_id, c.competitors, c.min_price, c.max_price, o.our_unit_price,
       o.our_unit_price - CAST(c.min_price AS DOUBLE) AS gap
FROM checks c LEFT JOIN ours o ON o.sale_date = c.check_date AND o.product_id = c.product_id
"""

REVENUE_CONVERTED_ASOF_SQL = """
WITH s AS (SELECT DISTINCT CAST(date AS DATE) AS sale_date, store_id, product_id, qty, revenue FROM sales_generated),
daily AS (SELECT sale_date, CAST(sum(revenue) AS DECIMAL(28,2)) AS revenue FROM s
          WHERE sale_date IS NOT NULL GROUP BY 1),
r AS (SELECT DISTINCT date AS rate_date, currency, rate FROM currency_rates),
per_day AS (SELECT rate_date, currency, CAST(sum(rate) AS DOUBLE) / nullif(count(rate), 0) AS rate FROM r
            WHERE rate_date IS NOT NULL AND currency IN ('USD', 'EUR', 'GBP') GROUP BY 1, 2),
cur AS (SELECT * FROM (VALUES ('USD'), ('EUR'), ('GBP')) t(currency)),
pairs AS (SELECT d.sale_date, c.currency, d.revenue,
                 (SELECT max(p.rate_date) FROM per_day p
                  WHERE p.currency = c.currency AND p.rate_date <= d.sale_date) AS rate_date
          FROM daily d, cur c)
SELECT x.sale_date, x.currency, x.revenue, x.rate_date, p.rate, CAST(x.revenue AS DOUBLE) / p.rate AS converted
FROM pairs x LEFT JOIN per_day p ON p.currency = x.currency AND p.rate_date = x.rate_date
"""
