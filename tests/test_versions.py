"""Versioned tables, and the jobs that rest on them: backup, repair, incremental staging, the streamed star load."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.config import new_location
from retailhouse.operators import abc_classes, analytics, pricing
from retailhouse.plans import backup, incremental, jobs, landing, loads
from retailhouse.plans.warehouse import Warehouse
from tests.conftest import assert_matches_sql, assert_same_rows, bag, plan_of
from tests.feeds import retail_feeds

T1, T2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
MONDAY, TUESDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def rows_of(df):
    return bag(tuple(r) for r in df.collect())


def rates(spark, *values):
    return spark.createDataFrame([(MONDAY, "USD", D(v)) for v in values], schemas.schema("raw.currency_rates"))


def test_a_table_is_written_once_and_read_as_of_one_version(spark):
    wh = Warehouse(spark, new_location(spark))
    table = "dwh.fct_currency"
    one = rates(spark, "1", "1").withColumnRenamed("date", "rate_date")
    assert wh.append(table, one, "a") == 2
    seen = wh.read(table)
    wh.append(table, one.limit(1), "b")
    wh.append(table, one, "a")          # the same load again
    assert seen.count() == 2 and wh.count(table) == wh.rows(table) == 3 and wh.loads(table) == ["a", "b"]
    assert len(wh.unused_folders(table)) == 1
    with pytest.raises(ValueError, match="no column extra"):
        wh.append(table, one.selectExpr("*", "1 AS extra"), "c")
    wh.replace(table, one.limit(0))
    assert wh.count(table) == 0 and Warehouse(spark, wh.location).count(table) == 0


def test_only_touched_parts_are_rewritten(spark):
    wh = Warehouse(spark, new_location(spark))
    rows = spark.createDataFrame([(MONDAY, "USD", D(1)), (TUESDAY, "USD", D(2)), (None, "EUR", D(3))],
                                 schemas.schema("staging.currency_stg"))
    day = incremental._part_of("rate_date")
    wh.replace_parts("staging.currency_stg", rows, day, [])
    before = wh.state("staging.currency_stg")["parts"]
    wh.replace_parts("staging.currency_stg", rows.where("rate is null"), day, ["2024-01-02"])
    after = wh.state("staging.currency_stg")["parts"]
    assert after == {name: part for name, part in before.items() if name != "2024-01-02"}
    assert_same_rows(wh.read("staging.currency_stg"), [(MONDAY, "USD", D(1)), (None, "EUR", D(3))])


def test_staging_by_day_is_made_distinct_and_gathered_in_one_shuffle(spark):
    layout = schemas.schema("staging.currency_stg")
    busy = spark.range(4000).selectExpr("date'2024-01-01' AS rate_date", "'USD' AS currency", "id % 2000 AS rate")
    rows = busy.unionByName(spark.createDataFrame([(TUESDAY, "USD", D(2)), (None, None, None), (None, None, None)], layout)).to(layout)
    out = incremental.distinct_by_day(rows, "rate_date")
    assert plan_of(out).count("Exchange ") == 1
    assert out.columns == rows.columns and bag(out.collect()) == bag(rows.distinct().collect())
    tasks = out.withColumn("task", F.spark_partition_id()).groupBy("rate_date").agg(F.countDistinct("task")).collect()
    assert {day: n > 1 for day, n in tasks} == {MONDAY: True, TUESDAY: False, None: False}   # only the busy day is split
    wh = Warehouse(spark, new_location(spark))
    wh.replace_parts("staging.currency_stg", out, incremental._part_of("rate_date"), [], gathered=True)
    assert {name: part["rows"] for name, part in wh.state("staging.currency_stg")["parts"].items()} == {
        "2024-01-01": 2000, "2024-01-02": 1, "none": 1}
    assert bag(wh.read("staging.currency_stg").collect()) == bag(out.collect())


def test_a_day_is_split_by_a_short_hash(spark):
    """Whole hashes do not compress and would be the longest part of a shuffled row."""
    rows = spark.createDataFrame([(MONDAY, None, D(1)), (MONDAY, "USD", None), (MONDAY, "USD", None), (None, "USD", D(1))],
                                 schemas.schema("staging.currency_stg"))
    out = incremental.distinct_by_day(rows, "rate_date")
    assert_same_rows(out, [(MONDAY, None, D(1)), (MONDAY, "USD", None), (None, "USD", D(1))])
    assert re.search(r"shiftrightunsigned\(xxhash64\(.*\), 48\) AS __spread", plan_of(out))


def test_lines_are_compared_without_being_moved(spark):
    """What is shuffled is one row a day, not one a line, and lines that swap a NULL still differ."""
    layout = schemas.schema("dwh.fct_sales_history")
    before = spark.range(5000).select(
        F.col("id").alias("history_id"), F.lit(MONDAY).alias("date_id"), F.col("id").alias("store_id"), F.lit(7).alias("product_id"),
        F.lit(1).alias("qty"), F.lit(D(2)).alias("revenue"), F.lit(T1).alias("load_timestamp")).to(layout)
    no_store = before.withColumn("store_id", F.expr("nullif(store_id, 7)"))
    no_product = before.withColumn("product_id", F.expr("if(store_id = 7, null, product_id)"))
    assert analytics.restated_days(before, before).collect() == []
    assert [r.date_id for r in analytics.restated_days(no_store, no_product).collect()] == [MONDAY]
    plan = analytics.restated_days(before, no_store)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", plan.replace("ENSURE_REQUIREMENTS", ""))
    assert keys and all(key.startswith("date_id") and "," not in key for key in keys)


def test_equal_tables_are_compared_without_grouping_their_rows(spark, monkeypatch):
    one, other, group = rates(spark, "1", "1", "2"), rates(spark, "2", "1", "1"), type(spark.range(1)).groupBy
    assert backup.differing_rows(one, rates(spark, "1", "2", "2")) == 2

    def only_whole(df, *columns):
        assert not columns
        return group(df)

    monkeypatch.setattr(type(one), "groupBy", only_whole)
    assert backup.differing_rows(one, other) == 0


def test_compared_tables_are_counted_in_the_same_pass(spark, monkeypatch):
    one, none = rates(spark, "1", "1", "2"), rates(spark)
    empty_row = one.limit(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in one.schema])

    def no_pass_of_its_own(df):
        raise AssertionError("counted on its own")

    monkeypatch.setattr(type(one), "count", no_pass_of_its_own)
    assert backup.compare(one, rates(spark, "2", "1", "1")) == (3, 3, 0)
    assert backup.compare(one, rates(spark, "1", "3")) == (3, 2, 3)
    assert backup.compare(none, none) == (0, 0, 0) and backup.compare(none, one) == (0, 3, 3)
    assert backup.compare(empty_row, empty_row) == (1, 1, 0)


def test_a_backup_comes_back_again_and_again(spark):
    wh = loads.prepare_warehouse(spark, new_location(spark), retail_feeds(spark))
    tables = [f"dwh.{t}" for t in loads.WAREHOUSE_TABLES]
    loads.full_load(wh, T1)
    first, folder = {t: rows_of(wh.read(t)) for t in tables}, new_location(spark, "backup")
    saved = backup.back_up(wh, folder, tables)
    last_id = max(r.history_id for r in wh.read("dwh.fct_sales_history").collect())
    for _ in range(2):
        loads.full_load(wh, T2)
        assert wh.count("dwh.fct_sales") == 10
        backup.restore(wh, saved)
        assert {t: rows_of(wh.read(t)) for t in tables} == first
    assert wh.next_id("dwh.fct_sales_history") > last_id
    other = Warehouse(spark, new_location(spark))       # the warehouse itself is lost
    backup.restore(other, saved)
    assert {t: rows_of(other.read(t)) for t in tables} == first
    assert backup.differing_rows(other.read(tables[0]), wh.read(tables[0])) == 0
    assert backup.differing_rows(rates(spark, "1", "1", "2"), rates(spark, "1", "3")) == 3


def test_refreshed_days_equal_a_full_cleaning(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        wh = Warehouse(spark, new_location(spark), folder)
        incremental.stage_all_by_day(wh)
        assert incremental.refresh_staging_days(wh).count() == 0
        landing.land_feed(wh, "sales", "one")
        landing.land_feed(wh, "rates", "one")
        untouched = wh.state("staging.competitors_stg")
        report = incremental.refresh_staging_days(wh).collect()
        assert report and all(r.rows_before <= r.rows_after <= r.rows_before + r.landed_rows for r in report)
        assert sum(r.landed_rows for r in report if r["table"] == "sales_stg") == wh.read_load("raw.sales_generated", "one").count()
        for table, (raw, clean, _day) in incremental.DAILY_TABLES.items():
            assert rows_of(wh.read(f"staging.{table}")) == rows_of(clean(wh.read(raw)))
        assert incremental.refresh_staging_days(wh).count() == 0 and wh.state("staging.competitors_stg") == untouched
    wh.append("raw.currency_rates", rates(spark, "5"), "one")       # a load landed anew replaces its rows
    assert incremental.refresh_staging_days(wh).count() == 1
    assert rows_of(wh.read("staging.currency_stg")) == rows_of(jobs.staging.clean_currency_rates(wh.read("raw.currency_rates")))


def test_one_day_from_landing_to_warehouse(spark, small_dir, monkeypatch):
    report = {(r.layer, r["table"]): (r.rows_written, r.status) for r in jobs.daily_end_to_end_load(spark, small_dir).collect()}
    assert len(report) == 17
    assert report["raw", "sales_generated"] == (jobs.price_sales(spark, small_dir).count(), "ok")
    wh = loads.prepare_warehouse(spark, new_location(spark), small_dir)
    monkeypatch.setitem(landing.FEEDS, "rates", ("raw.currency_rates", lambda *_: 1 / 0))
    landed = {r["table"]: r.status for r in landing.land_feeds(wh, "day").collect()}
    assert landed.pop("currency_rates") == "failed" and set(landed.values()) == {"ok"}
    assert wh.loads("raw.currency_rates") == []


def test_elasticity_follows_each_product_s_own_prices(spark, small_dir, odd_dir):
    def sales(*lines):
        return spark.createDataFrame([(d, 1, p, q, D(r)) for d, p, q, r in lines], schemas.schema("staging.sales_stg"))

    lines = [(MONDAY, 1, 8, "80.00"), (TUESDAY, 1, 4, "80.00"), (MONDAY, 2, 3, "9.00"), (TUESDAY, 2, 5, "15.00"),
             (MONDAY, 3, 200, "0.99"), (None, 1, 1, "1.00"), (MONDAY, None, 1, "1.00"), (MONDAY, 4, 1, "-1.00")]
    found = {r.product_id: (r.n_days, r.elasticity) for r in pricing.price_elasticity_by_product(sales(*lines)).collect()}
    assert found.keys() == {1, 2} and found[1] == (2, pytest.approx(-1)) and found[2] == (2, None)
    for folder in (small_dir, odd_dir):
        assert_matches_sql(jobs.price_elasticity_by_product(spark, folder), folder, pricing.PRICE_ELASTICITY_BY_PRODUCT_SQL)
        assert_matches_sql(jobs.product_abc_classes(spark, folder), folder, abc_classes.PRODUCT_ABC_CLASSES_SQL)


def test_replays_are_found_by_counting_the_lines_once(spark, small_dir):
    out = jobs.remove_replayed_sales(spark, small_dir)
    assert out.collect()
    plan = plan_of(out).split("== Initial Plan ==")[0]
    moved = re.findall(r"(\w*Exchange).*?hashpartitioning\((.*?), \d+\)", plan)
    assert sorted(kind for kind, keys in moved if "revenue" in keys) == ["Exchange", "ReusedExchange"]


def test_restated_days_compare_lines_not_sums(spark):
    def history(*lines):
        return spark.createDataFrame([(i, d, 1, p, 1, D(r), T1) for i, (d, p, r) in enumerate(lines)],
                                     schemas.schema("dwh.fct_sales_history"))

    before = history((MONDAY, 1, "2.00"), (MONDAY, 2, "1.00"), (TUESDAY, 1, "5.00"))
    after = history((MONDAY, 1, "1.00"), (MONDAY, 2, "2.00"), (TUESDAY, 1, "5.00"), (None, 1, "3.00"))
    assert_same_rows(analytics.restated_days(before, after).select(
        "date_id", "lines_before", "lines_after", "revenue_before", "revenue_after"),
        [(MONDAY, 2, 2, D(3), D(3)), (None, 0, 1, D(0), D(3))])
