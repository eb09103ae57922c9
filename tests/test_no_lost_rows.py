"""Loads, streams and queries keep every row, also when something fails, moves or arrives late."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from retailhouse import schemas
from retailhouse.config import new_location
from retailhouse.operators import merge, quality
from retailhouse.plans import jobs, loads
from retailhouse.plans.warehouse import Warehouse
from tests.conftest import bag
from tests.feeds import retail_feeds

T1 = dt.datetime(2026, 1, 1)


def report(df):
    return {r["table"]: (r["rows_written"], r["status"]) for r in df.collect()}


def contents(wh):
    return {t: bag(tuple(r) for r in wh.read(f"dwh.{t}").collect()) for t in loads.WAREHOUSE_TABLES}


def fail_once(monkeypatch, table):
    """The first write to one table fails, as when a disk is full."""
    write, failed = Warehouse.replace, []

    def replace(self, name, *args, **kwargs):
        if name == table and not failed:
            failed.append(name)
            raise OSError("no space left")
        return write(self, name, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "replace", replace)


def test_a_load_resumed_after_failed_staging_equals_a_clean_one(spark, monkeypatch):
    feeds = retail_feeds(spark)
    clean = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.full_load(clean, T1)
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    fail_once(monkeypatch, "staging.sales_stg")
    first = report(loads.full_load(wh, T1))
    assert first["sales_stg"] == (0, "failed") and first["fct_sales"] == (0, "skipped")
    assert first["currency_stg"][1] == "ok" and first["dim_date"] == (0, "skipped")
    assert all(status == "ok" for _, status in report(loads.full_load(wh, T1)).values())
    assert contents(wh) == contents(clean)


def test_the_daily_chain_stops_at_failed_staging_and_a_repeated_run_takes_late_products(spark, monkeypatch):
    wh = loads.prepare_warehouse(spark, new_location(spark), retail_feeds(spark))
    with monkeypatch.context() as patch:
        fail_once(patch, "staging.currency_stg")
        staged, loaded = loads.daily_run(wh, T1)
    assert report(staged)["currency_stg"] == (0, "failed")
    assert set(report(loaded).values()) == {(0, "skipped")} and len(report(loaded)) == 7
    loads.daily_run(wh, T1)
    late = wh.read("raw.products_catalog").unionByName(
        spark.createDataFrame([(77, "Late", None, "B")], schemas.schema("raw.products_catalog")))
    wh.replace("raw.products_catalog", late)
    assert report(loads.daily_run(wh, T1)[1])["dim_product"] == (1, "ok")
    assert wh.read("dwh.dim_product").where("product_id = 77").count() == 1


def test_ids_stay_whole_when_the_table_is_split_differently_later(spark):
    path = new_location(spark, "many-files")
    spark.range(4000).repartition(40).write.parquet(path)
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        numbered = merge.assign_ids(spark.read.parquet(path), "row_id", 1)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "16")
        assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 4001))
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_queries_see_added_lines_and_report_failed_writes(spark, monkeypatch):
    folder = retail_feeds(spark)
    assert jobs.fct_sales_append(spark, folder).count() == 5
    line = [(dt.datetime(2024, 3, 5, 9), 1, 10, 1, D("9.00"))]
    spark.createDataFrame(line, schemas.schema("raw.sales_generated")).write.mode("append").parquet(
        f"{folder}/sales_generated.parquet")
    assert jobs.fct_sales_append(spark, folder).count() == 6
    assert jobs.top_products_by_month(spark, folder).count() == 2

    def broken(*args, **kwargs):
        raise OSError("no space left")

    monkeypatch.setattr(Warehouse, "append", broken)
    with pytest.raises(OSError, match="no space"):
        jobs.top_products_by_month(spark, folder)


def test_overlong_text_fails_before_and_during_a_write(spark):
    wh = Warehouse(spark, new_location(spark))
    wh.create(["raw.currency_rates"])
    good = spark.createDataFrame([(dt.date(2024, 1, 1), "USD", D("1"))], schemas.schema("raw.currency_rates"))
    bad = spark.createDataFrame([(dt.date(2024, 1, 1), "X" * 11, D("1"))], schemas.schema("raw.currency_rates"))
    wh.append("raw.currency_rates", good, "a")
    with pytest.raises(Exception, match="longer than 10"):
        quality.conform_schema(bad, "raw.currency_rates").count()
    with pytest.raises(Exception, match="longer than 10"):
        wh.append("raw.currency_rates", bad, "b")
    assert wh.count("raw.currency_rates") == 1


def test_every_table_has_a_name_in_sql(spark):
    found = {r["table"]: r.row_count for r in jobs.warehouse_tables_by_name(spark, retail_feeds(spark)).collect()}
    assert len(found) == 20 and found["dwh.fct_sales"] == found["raw.sales_generated"] == 5
    assert found["staging.sales"] == 0 and spark.sql("SELECT * FROM dwh.fct_sales LIMIT 5").count() == 5
