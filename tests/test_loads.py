"""Load pipelines: reruns, refusals, resumption."""

from __future__ import annotations

import datetime as dt

import pytest

from retailhouse import schemas
from retailhouse.config import new_location
from retailhouse.plans import loads
from retailhouse.plans.warehouse import Warehouse
from tests.conftest import bag
from tests.feeds import retail_feeds

T1 = dt.datetime(2026, 1, 1)
T2 = dt.datetime(2026, 1, 2)


def report(df):
    return {r["table"]: (r["rows_written"], r["status"]) for r in df.collect()}


def contents(wh):
    return {t: bag(tuple(r) for r in wh.read(f"dwh.{t}").collect()) for t in loads.WAREHOUSE_TABLES}


@pytest.fixture(scope="module")
def feeds(spark):
    return retail_feeds(spark)


def test_full_load_infers_members_and_loads_every_fact(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    rep = report(loads.full_load(wh, T1))
    assert all(status == "ok" for _, status in rep.values()), rep
    assert rep["sales_stg"] == (5, "ok")
    # two catalog rows upserted, plus placeholders 41 and 12 (used by sales and promotions)
    assert rep["dim_product"] == (4, "ok")
    assert rep["dim_store"] == (1, "ok")
    dims = {r.product_id: r for r in wh.read("dwh.dim_product").collect()}
    assert dims[10].product_name == "Bag " and dims[10].category is None      # uncleaned copy wins
    assert dims[41].product_name == "Unknown" and 99 in dims
    assert {r.store_id: r.store_name for r in wh.read("dwh.dim_store").collect()} == {1: "Store 1", 2: "Unknown"}
    holidays = [r for r in wh.read("dwh.dim_date").collect() if r.is_holiday]
    assert len(holidays) == 1
    promos = {r.promo_id: r.description for r in wh.read("dwh.fct_promotions").collect()}
    assert promos == {1: "Скидка Bag !!!", 2: "Скидка X", 7: "old"}


def test_second_full_load_doubles_appends_only(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.full_load(wh, T1)
    first = {t: wh.count(f"dwh.{t}") for t in loads.WAREHOUSE_TABLES}
    rep = report(loads.full_load(wh, T2))
    assert rep["dim_product"][1] == "ok"
    sizes = {r["table"]: r["row_count"] for r in loads.table_sizes(wh).collect()}
    for t in ("fct_sales", "fct_sales_history", "fct_competitors", "fct_currency"):
        assert sizes[t] == 2 * first[t]
    for t in ("dim_product", "dim_store", "dim_date", "fct_promotions"):
        assert sizes[t] == first[t]
    hist = wh.read("dwh.fct_sales_history").collect()
    ids = [r.history_id for r in hist]
    assert len(set(ids)) == len(ids)
    first_ids = [r.history_id for r in hist if r.load_timestamp == T1]
    second_ids = [r.history_id for r in hist if r.load_timestamp == T2]
    assert max(first_ids) < min(second_ids)


def test_replace_mode_keeps_one_load_of_facts_but_all_history(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.full_load(wh, T1, fact_mode="replace")
    first = {t: wh.count(f"dwh.{t}") for t in loads.WAREHOUSE_TABLES}
    loads.full_load(wh, T2, fact_mode="replace")
    for t in ("fct_sales", "fct_competitors", "fct_currency"):
        assert wh.count(f"dwh.{t}") == first[t]
    assert wh.count("dwh.fct_sales_history") == 2 * first["fct_sales_history"]
    with pytest.raises(ValueError):
        loads.full_load(wh, T2, fact_mode="merge")


def test_same_load_time_again_changes_nothing(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.full_load(wh, T1)
    before = contents(wh)
    loads.full_load(wh, T1)
    assert contents(wh) == before


@pytest.mark.parametrize("table", ["dwh.dim_product", "dwh.fct_sales_history", "dwh.fct_promotions"])
def test_resume_after_interrupted_write_equals_one_run(spark, feeds, table):
    clean = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.full_load(clean, T1)
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)

    def hook(step, phase):
        if step == table and phase == "before_publish":
            # leave what a crash in the middle of a write would: some rows in a folder that no version names
            wh.read("staging.sales_stg").limit(2).write.parquet(f"{wh.path(table)}/cut-short")
            raise loads.LoadInterrupted(step)

    with pytest.raises(loads.LoadInterrupted):
        loads.full_load(wh, T1, hook=hook)
    loads.full_load(wh, T1)
    assert contents(wh) == contents(clean)


def test_daily_load_refuses_orphans_and_leaves_facts_unchanged(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    rep = report(loads.refresh_staging(wh))
    assert rep == {"sales_stg": (3, "ok"), "competitors_stg": (2, "ok"), "currency_stg": (2, "ok"),
                   "products_stg": (2, "ok"), "promotions_stg": (2, "ok")}
    rep = report(loads.load_warehouse(wh, T1))
    # store 2 and product 41 are unknown to the given dimensions
    assert rep["fct_sales"] == (0, "refused") and rep["fct_sales_history"] == (0, "refused")
    assert wh.count("dwh.fct_sales") == 0
    assert rep["dim_product"] == (1, "ok")            # product 11 added, 10 keeps its old name
    assert {r.product_id: r.product_name for r in wh.read("dwh.dim_product").collect()}[10] == "old Bag"
    assert rep["fct_currency"] == (2, "ok")           # 2024-03-01 became known as a sale date
    assert rep["fct_competitors"] == (2, "ok")
    assert rep["fct_promotions"] == (0, "refused")    # promotion 2 names product 12


def test_daily_load_with_inferred_members_loads_everything(spark, feeds):
    wh = loads.prepare_warehouse(spark, new_location(spark), feeds)
    loads.refresh_staging(wh)
    rep = report(loads.load_warehouse(wh, T1, infer_members=True))
    assert all(status == "ok" for _, status in rep.values()), rep
    assert wh.count("dwh.fct_sales") == 3


def test_create_makes_every_table_once(spark):
    wh = Warehouse(spark, new_location(spark))
    first = wh.create()
    assert first.count() == sum(len(schemas.columns(t)) for t in schemas.TABLES)
    wh.create()
    assert all(wh.count(t) == 0 for t in schemas.TABLES)


def test_failed_dimension_leaves_it_unchanged_and_skips_facts(spark):
    from tests.feeds import retail_feeds

    bad = retail_feeds(spark, extra_sales=[(dt.datetime(2024, 3, 4, 9), None, 10, 1, None)])
    wh = loads.prepare_warehouse(spark, new_location(spark), bad)
    before = bag(tuple(r) for r in wh.read("dwh.dim_store").collect())
    rep = report(loads.full_load(wh, T1))
    assert rep["dim_store"] == (0, "failed")
    assert bag(tuple(r) for r in wh.read("dwh.dim_store").collect()) == before
    for fact in ("fct_sales", "fct_sales_history", "fct_competitors"):
        assert rep[fact] == (0, "skipped") and wh.count(f"dwh.{fact}") == 0
    assert rep["fct_currency"][1] == "ok" and rep["fct_promotions"][1] == "ok"
