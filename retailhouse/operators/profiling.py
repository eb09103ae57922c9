"""Data-quality reports over raw feeds and the warehouse.

All counts are exact and read whole tables.  Column profiles unpivot a
table into (column, value-as-text) pairs so that every column is profiled
in one pass and one shuffle; text keeps case, spaces and Unicode forms,
decimals print at their fixed scale, timestamps to the microsecond, so
equal text means equal value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.functions import strip_white_space
from retailhouse.operators.merge import absent_from


def column_profile(table: str, df: DataFrame) -> DataFrame:
    """Per column of ``df``: table rows, NULL values and distinct non-NULL values."""
    def value(name: str, kind: str) -> F.Column:
        if kind == "timestamp":  # as text, the hour that clocks repeat would count once
            return F.unix_micros(name).cast("string")
        return F.sha2(name, 256) if kind == "string" else F.col(name).cast("string")

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c, kind).alias("value"))
                                for c, kind in df.dtypes]))
    counted = df.select(pairs.alias("p")).select("p.column", "p.value").groupBy("column", "value").count()
    return counted.groupBy("column").agg(
        F.sum("count").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("count"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").cast("bigint").alias("distinct_values")).select(
        F.lit(table).alias("table"), "column", "rows", "nulls", "distinct_values")


def raw_feed_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``column_profile`` of several tables, stacked."""
    out = None
    for name, df in tables.items():
        part = column_profile(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def duplicate_rows_report(tables: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: rows, distinct rows and rows left after its daily cleaning.

    ``tables`` maps a name to (raw rows, cleaned rows).
    """
    counts = None
    for name, (raw, cleaned) in tables.items():
        copies = raw.groupBy(*raw.columns).agg(F.count("*").alias("_copies"))
        for part in (copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                                F.count("*").alias("distinct_rows")),
                     cleaned.agg(F.count("*").alias("cleaned_rows"))):
            part = part.withColumn("table", F.lit(name))
            counts = part if counts is None else counts.unionByName(part, allowMissingColumns=True)
    return counts.groupBy("table").agg(*[F.max(m).alias(m) for m in ("rows", "distinct_rows", "cleaned_rows")])


def feed_landing_calendar(tables: Mapping[str, DataFrame], days_before: int = 28) -> DataFrame:
    """Rows landed per feed and calendar day, days without rows included.

    ``repeated_rows`` counts rows beyond the first of each distinct row.
    ``prior_mean`` is the mean of the days before, up to ``days_before`` of
    them; it is NULL on a feed's first day.  Rows without a date are ignored.
    """
    landed = None
    for name, df in tables.items():
        distinct = df.where(F.col("date").isNotNull()).groupBy(*df.columns).agg(F.count("*").alias("copies"))
        part = (distinct.groupBy(F.lit(name).alias("feed"), F.col("date").cast("date").alias("day"))
                .agg(F.sum("copies").alias("n_rows"), F.sum(F.col("copies") - 1).alias("repeated_rows")))
        landed = part if landed is None else landed.unionByName(part)
    # a list of days per feed, which a later day without rows extends with zeros
    following = Window.partitionBy("feed").orderBy("day")
    missed = (landed.withColumn("next_day", F.lead("day").over(following))
              .where(F.date_diff("next_day", "day") > 1)
              .select("feed", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("next_day", 1))).alias("day"),
                      F.lit(0).cast("bigint").alias("n_rows"), F.lit(0).cast("bigint").alias("repeated_rows")))
    return landed.unionByName(missed).withColumn(
        "prior_mean", F.avg("n_rows").over(following.rowsBetween(-days_before, -1)))


def currency_rate_conflicts(rates: DataFrame) -> DataFrame:
    """Days on which one currency carries two or more distinct rates."""
    known = rates.where(F.col("date").isNotNull() & F.col("currency").isNotNull() & F.col("rate").isNotNull())
    whole = F.when(F.col("rate") == F.floor("rate"), F.col("rate"))
    return (known.groupBy("date", "currency")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("rate").alias("n_rates"),
                 F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
                 F.count_distinct(whole).alias("whole_rates"))
            .where(F.col("n_rates") >= 2))


def competitor_name_variants(competitors: DataFrame) -> DataFrame:
    """Competitor names written in several spellings that differ only by white space or case."""
    spellings = (competitors.where(F.col("competitor").isNotNull())
                 .groupBy(F.lower(strip_white_space("competitor")).alias("name_key"),
                          F.col("competitor").alias("spelling"))
                 .agg(F.count(F.lit(1)).alias("n")))
    multi = spellings.groupBy("name_key").count().where(F.col("count") >= 2).select("name_key")
    return spellings.join(multi, "name_key", "left_semi").select("name_key", "spelling", "n")


def product_change_report(dim_product: DataFrame, products_clean: DataFrame) -> DataFrame:
    """Per product id: 'added', 'removed', 'changed' or 'same' against the cleaned catalog."""
    d = dim_product.select("product_id", F.struct("product_name", "category", "brand").alias("d"))
    c = products_clean.select("product_id", F.struct("product_name", "category", "brand").alias("c"))
    j = d.join(c, "product_id", "full_outer")
    in_d = F.col("d").isNotNull()
    in_c = F.col("c").isNotNull()
    same = (F.col("d.product_name").eqNullSafe(F.col("c.product_name"))
            & F.col("d.category").eqNullSafe(F.col("c.category"))
            & F.col("d.brand").eqNullSafe(F.col("c.brand")))
    change = (F.when(in_c & ~in_d, "added").when(in_d & ~in_c, "removed").when(same, "same")
              .otherwise("changed"))
    return j.select("product_id", change.alias("change"))


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key is NULL or shared with another row (one-row DataFrame ``violations``)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = df.groupBy(*keys).count()
    bad = F.when(any_null | (F.col("count") > 1), F.col("count")).otherwise(F.lit(0))
    return counted.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def orphan_rows(df: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Rows whose non-NULL ``column`` is missing from the dimension (one-row ``violations``)."""
    values = df.where(F.col(column).isNotNull()).groupBy(column).count()
    missing = absent_from(values, dim.select(F.col(dim_key).alias(column)), [column])
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("violations"))


def integrity_audit(tables: Mapping[str, DataFrame], primary_keys: Mapping[str, list[str]],
                    foreign_keys: Mapping[str, list[tuple[str, str, str]]]) -> DataFrame:
    """One row per declared constraint with its violation count.

    ``tables`` maps short table names to DataFrames; keys are given by short
    names as well.  Constraint names are ``pk:<table>`` and
    ``fk:<table>.<column>``.
    """
    out = None
    for table, keys in primary_keys.items():
        part = key_violations(tables[table], keys).select(F.lit(f"pk:{table}").alias("constraint"), "violations")
        out = part if out is None else out.unionByName(part)
    for table, fks in foreign_keys.items():
        for column, dim, dim_key in fks:
            part = orphan_rows(tables[table], column, tables[dim], dim_key).select(
                F.lit(f"fk:{table}.{column}").alias("constraint"), "violations")
            out = out.unionByName(part)
    return out


def quarantine_reasons(lines: DataFrame, dim_store: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every sales line with the reason it cannot load, NULL when it can.

    Reasons: 'unknown_store', 'unknown_product' or both, comma-separated.
    Unknown keys are found on distinct key values first; the lines are then
    flagged by joining those (much smaller) key sets.
    """
    bad_stores = absent_from(lines.where(F.col("store_id").isNotNull()).select("store_id").distinct(),
                             dim_store, ["store_id"]).select("store_id", F.lit(True).alias("bad_store"))
    bad_products = absent_from(lines.where(F.col("product_id").isNotNull()).select("product_id").distinct(),
                               dim_product, ["product_id"]).select("product_id", F.lit(True).alias("bad_product"))
    flagged = lines.join(bad_stores, "store_id", "left").join(bad_products, "product_id", "left")
    reason = F.concat_ws(",", F.when(F.col("bad_store"), F.lit("unknown_store")),
                         F.when(F.col("bad_product"), F.lit("unknown_product")))
    return flagged.select("sale_date", "store_id", "product_id", "qty", "revenue",
                          F.nullif(reason, F.lit("")).alias("reason"))


# Reference SQL (DuckDB) over the raw tables.
CURRENCY_RATE_CONFLICTS_SQL = """
SELECT date, currency, count(*) AS n_rows, count(DISTINCT rate) AS n_rates, min(rate) AS min_rate,
       max(rate) AS max_rate, count(DISTINCT CASE WHEN rate = floor(rate) THEN rate END) AS whole_rates
FROM currency_rates
WHERE date IS NOT NULL AND currency IS NOT NULL AND rate IS NOT NULL
GROUP BY date, currency HAVING count(DISTINCT rate) >= 2
"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'sales_generated' AS "table", (SELECT count(*) FROM sales_generated) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_generated)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(date AS DATE), store_id, product_id, qty, revenue
                              FROM sales_generated)) AS cleaned_rows
UNION ALL
SELECT 'competitors_api', (SELECT count(*) FROM competitors_api),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM competitors_api)),
       (SELECT count(*) FROM (SELECT DISTINCT CAST(date AS DATE), trim(competitor, ' '), product_id, price
                              FROM competitors_api))
UNION ALL
SELECT 'currency_rates', (SELECT count(*) FROM currency_rates),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM currency_rates)),
       (SELECT count(*) FROM (SELECT DISTINCT date, currency, rate FROM currency_rates))
"""

PRODUCT_CHANGE_REPORT_SQL = """
WITH c AS (SELECT DISTINCT product_id, trim(product_name, ' ') AS product_name,
                  coalesce(category, 'Unknown') AS category, brand FROM products_catalog)
SELECT coalesce(d.product_id, c.product_id) AS product_id,
       CASE WHEN d.product_id IS NULL THEN 'added' WHEN c.product_id IS NULL THEN 'removed'
            WHEN d.product_name IS NOT DISTINCT FROM c.product_name AND d.category IS NOT DISTINCT FROM c.category
                 AND d.brand IS NOT DISTINCT FROM c.brand THEN 'same' ELSE 'changed' END AS change
FROM dim_product d FULL OUTER JOIN c ON d.product_id = c.product_id
"""

COMPETITOR_NAME_VARIANTS_SQL = """
WITH s AS (SELECT lower(regexp_replace(competitor, '^[\\s\\x{00A0}\\x{FEFF}]+|[\\s\\x{00A0}\\x{FEFF}]+$', '', 'g'))
                  AS name_key, competitor AS spelling, count(*) AS n
           FROM competitors_api WHERE competitor IS NOT NULL GROUP BY 1, 2)
SELECT name_key, spelling, n FROM s
WHERE name_key IN (SELECT name_key FROM s GROUP BY name_key HAVING count(*) >= 2)
"""

FEED_LANDING_CALENDAR_SQL = """
WITH landed AS (
  SELECT 'sales_generated' AS feed, CAST(date AS DATE) AS day, count(*) AS n_rows,
         count(*) - count(DISTINCT (date, store_id, product_id, qty, revenue, 0)) AS repeated_rows
  FROM sales_generated WHERE date IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'competitors_api', CAST(date AS DATE), count(*),
         count(*) - count(DISTINCT (date, competitor, product_id, price, 0))
  FROM competitors_api WHERE date IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'currency_rates', CAST(date AS DATE), count(*), count(*) - count(DISTINCT (date, currency, rate, 0))
  FROM currency_rates WHERE date IS NOT NULL GROUP BY ALL),
days AS (SELECT feed, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
         FROM landed GROUP BY feed)
SELECT feed, day, coalesce(n_rows, 0) AS n_rows, coalesce(repeated_rows, 0) AS repeated_rows,
       avg(coalesce(n_rows, 0)) OVER (PARTITION BY feed ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
         AS prior_mean
FROM days LEFT JOIN landed USING (feed, day)
"""
