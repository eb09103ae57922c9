"""Staging brought up to date by day, without cleaning all of raw again.

The three cleaned feeds that grow are sets of distinct rows.  A day's staging
after a new load is therefore the distinct union of what it held and the
load's cleaned rows.  Staging is kept with one part per day and a record of
the raw parts it already holds; a refresh reads only the raw parts it does
not know and rewrites only the days they touch.  Rows and record change in
one commit, so a refresh that stops midway is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.operators import staging
from retailhouse.plans.concurrency import run_concurrently
from retailhouse.plans.warehouse import NO_PART, Warehouse

# Staging table -> (raw table, cleaning, staged day column).
DAILY_TABLES: dict[str, tuple[str, Callable[[DataFrame], DataFrame], str]] = {
    "sales_stg": ("raw.sales_generated", staging.clean_sales, "sale_date"),
    "competitors_stg": ("raw.competitors_api", staging.clean_competitor_prices, "check_date"),
    "currency_stg": ("raw.currency_rates", staging.clean_currency_rates, "rate_date"),
}

REPORT_SCHEMA = "table string, day date, landed_rows bigint, rows_before bigint, rows_after bigint"


def _part_of(day: str) -> Column:
    return F.col(day).cast("date")


def distinct_by_day(rows: DataFrame, day: str) -> DataFrame:
    """Each distinct row once, with the rows of a day in one task or in neighbouring ones.

    One shuffle does both.  Rows are dealt by ranges of (day, hash of the row):
    equal rows meet, small days share a task, and a day with very many rows is
    split by their hashes.  The number of ranges is fixed, as a small table has
    as many days to write as a large one and needs as many tasks for it.
    Sixteen bits of the hash split a day finely enough; the others would only
    make every shuffled row longer, as hashes do not compress.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.withColumn("__spread", F.shiftrightunsigned(F.xxhash64(*rows.columns), 48))
    return spread.repartitionByRange(ranges, day, "__spread").distinct().drop("__spread")


def _place(part: dict) -> str:
    """What tells a raw part from every other, also from a later one of the same name."""
    return part.get("feed") or part["folder"]


def stage_by_day(wh: Warehouse, table: str) -> None:
    """Build a staging table from all raw rows, with one part per day."""
    raw, clean, day = DAILY_TABLES[table]
    known = wh.state(raw)["parts"]
    before = wh.state(f"staging.{table}")["parts"]
    rows = clean(wh.read_parts(raw, known.values()), lambda cut: distinct_by_day(cut, day))
    wh.replace_parts(f"staging.{table}", rows, _part_of(day), before, gathered=True,
                     held=[_place(part) for part in known.values()])


def stage_all_by_day(wh: Warehouse) -> None:
    """Build the three growing staging tables, with one part per day."""
    run_concurrently([(table, lambda table=table: stage_by_day(wh, table)) for table in DAILY_TABLES])


def refresh_touched_days(wh: Warehouse, table: str) -> list[tuple]:
    """Add the raw loads that a staging table lacks; returns (table, day, landed, before, after) per touched day.

    A table that was not built by day, or that holds a raw load which has
    since been replaced, is built again from all of raw; every day then counts
    as touched by the loads it did not hold.
    """
    raw, clean, day = DAILY_TABLES[table]
    staged, parts = wh.state(f"staging.{table}"), wh.state(raw)["parts"].values()
    held = staged.get("held")
    new = [part for part in parts if held is None or _place(part) not in held]
    stale = held is None or not set(held) <= {_place(part) for part in parts}
    if not new and not stale:
        return []
    rows = wh.read_parts(raw, new)
    landed_day = F.col(rows.columns[0]).cast("date")
    landed = {row[0]: row[1] for row in rows.groupBy(landed_day).count().collect()}   # one row per day
    before = {name: part["rows"] for name, part in staged["parts"].items()}
    names = {d: NO_PART if d is None else d.isoformat() for d in landed}
    if stale:
        stage_by_day(wh, table)
        after = {name: part["rows"] for name, part in wh.state(f"staging.{table}")["parts"].items()}
    else:
        current = wh.read_parts(f"staging.{table}", [staged["parts"][n] for n in names.values() if n in before])
        merged = clean(rows, lambda cut: distinct_by_day(current.unionByName(cut), day))
        after = wh.replace_parts(f"staging.{table}", merged, _part_of(day), names.values(), gathered=True,
                                 held=held + [_place(part) for part in new])
    return [(table, d, n, before.get(names[d], 0), after.get(names[d], 0)) for d, n in landed.items()]


def refresh_staging_days(wh: Warehouse) -> DataFrame:
    """Bring the three staging tables up to date; one row per table and day that new loads hold rows of."""
    done = run_concurrently([(table, lambda table=table: refresh_touched_days(wh, table)) for table in DAILY_TABLES])
    return wh.spark.createDataFrame([row for rows in done.values() for row in rows], REPORT_SCHEMA)
