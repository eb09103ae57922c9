"""Reports over a few rows whose results were worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retailhouse.operators import analytics, profiling
from tests.conftest import assert_same_rows

MONDAY, TUESDAY, FEBRUARY = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 2, 5)


@pytest.fixture(scope="module")
def fact(spark):
    rows = [(MONDAY, 1, 1, 2, D("10.00")), (MONDAY, 1, 1, 2, D("10.00")), (TUESDAY, 1, 2, 1, D("4.50")),
            (TUESDAY, 2, 1, None, D("1.00")), (FEBRUARY, 2, 9, 3, None), (FEBRUARY, None, None, 1, D("0.50"))]
    return spark.createDataFrame(rows, "date_id date, store_id int, product_id int, qty int, revenue decimal(12,2)")


@pytest.fixture(scope="module")
def dates(spark):
    return spark.createDataFrame([(MONDAY, 2024, 1, 1), (TUESDAY, 2024, 1, 1), (FEBRUARY, 2024, 2, 6)],
                                 "date_id date, year int, month int, week int")


@pytest.fixture(scope="module")
def sales(fact):
    return fact.withColumnRenamed("date_id", "sale_date")


@pytest.fixture(scope="module")
def checks(spark):
    rows = [(MONDAY, "A", 1, D("4.00")), (MONDAY, "A", 1, D("6.00")), (MONDAY, "B", 1, D("10.00")),
            (MONDAY, "B", 1, None), (TUESDAY, "A", 2, D("9.00")), (FEBRUARY, "A", 1, D("3.00")),
            (TUESDAY, "A", None, D("1.00"))]
    return spark.createDataFrame(rows, "check_date date, competitor string, product_id int, price decimal(10,2)")


def test_revenue_by_category_month(spark, fact, dates):
    products = spark.createDataFrame([(1, "toys"), (2, "toys"), (3, "food")], "product_id int, category string")
    assert_same_rows(analytics.revenue_by_category_month(fact, dates, products),
                     [(2024, 1, "toys", D("25.50"), 5, 4), (2024, 2, None, D("0.50"), 4, 2)])


def test_revenue_by_region_week(spark, fact, dates):
    stores = spark.createDataFrame([(1, "north"), (2, "south")], "store_id int, region string")
    assert_same_rows(analytics.revenue_by_region_week(fact, dates, stores),
                     [(2024, 1, "north", D("24.50"), 5, 3), (2024, 1, "south", D("1.00"), None, 1),
                      (2024, 6, "south", None, 3, 1), (2024, 6, None, D("0.50"), 1, 1)])


def test_daily_store_product_sales(fact):
    assert_same_rows(analytics.daily_store_product_sales(fact),
                     [(MONDAY, 1, 1, 4, D("20.00"), 2), (TUESDAY, 1, 2, 1, D("4.50"), 1),
                      (TUESDAY, 2, 1, None, D("1.00"), 1), (FEBRUARY, 2, 9, 3, None, 1),
                      (FEBRUARY, None, None, 1, D("0.50"), 1)])


def test_daily_store_product_sales_deals_lines_evenly_before_it_sums_them(fact):
    plan = analytics.daily_store_product_sales(fact)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 2
    assert plan.rindex("HashAggregate") < plan.index("REBALANCE_PARTITIONS_BY_COL")   # plans list the last step first


def test_competitor_prices_against_ours(checks, sales):
    # product 1 sold at 5.00 a piece on Monday, product 2 at 4.50 on Tuesday
    assert_same_rows(analytics.competitor_price_gap(checks, sales),
                     [(MONDAY, 1, 2, D("4.00"), D("10.00"), 5.0, 1.0), (TUESDAY, 2, 1, D("9.00"), D("9.00"), 4.5, -4.5),
                      (FEBRUARY, 1, 1, D("3.00"), D("3.00"), None, None)])
    # A: 4/5, 6/5 and 9/4.5; B: 10/5
    index = {(r.competitor, r.year, r.month): (r.checks, round(r.price_index, 9))
             for r in analytics.competitor_price_index(checks, sales).collect()}
    assert index == {("A", 2024, 1): (3, round(4 / 3, 9)), ("B", 2024, 1): (1, 2.0)}


def test_history_by_load_and_latest_snapshot(spark):
    first, second = dt.datetime(2024, 1, 1, 6), dt.datetime(2024, 1, 2, 6)
    history = spark.createDataFrame(
        [(1, first, MONDAY, 1, 1, 2, D("3.00")), (2, first, MONDAY, 1, 2, None, D("1.00")),
         (3, second, MONDAY, 1, 1, 2, D("3.00")), (4, second, MONDAY, 1, 1, 2, D("3.00"))],
        "history_id bigint, load_timestamp timestamp, date_id date, store_id int, product_id int, qty int, "
        "revenue decimal(12,2)")
    found = {r.min_history_id: tuple(r)[1:] for r in analytics.sales_history_by_load(history).collect()}
    assert found == {1: (2, 2, D("4.00"), 1, 2), 3: (2, 4, D("6.00"), 3, 4)}
    assert_same_rows(analytics.latest_snapshot(history), [(MONDAY, 1, 1, 2, D("3.00"))] * 2)


def test_product_change_report(spark):
    columns = "product_id int, product_name string, category string, brand string"
    old = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", "m"), (3, "c", "x", "m")], columns)
    new = spark.createDataFrame([(1, "a", "x", None), (2, "b", "x", None), (4, "d", "x", "m")], columns)
    assert_same_rows(profiling.product_change_report(old, new), [(1, "same"), (2, "changed"), (3, "removed"), (4, "added")])


def test_duplicate_rows_report(spark):
    raw = spark.createDataFrame([(1, " a"), (1, " a"), (1, "a"), (None, None), (None, None)], "id int, name string")
    cleaned = raw.selectExpr("id", "trim(name) AS name").distinct()
    assert_same_rows(profiling.duplicate_rows_report({"t": (raw, cleaned), "none": (raw.limit(0), cleaned.limit(0))}),
                     [("t", 5, 3, 2), ("none", 0, 0, 0)], ["table", "rows", "distinct_rows", "cleaned_rows"])


def test_integrity_counts(spark, fact):
    assert profiling.key_violations(fact, ["store_id"]).first().violations == 6      # 3 and 2 shared, 1 NULL
    stores = spark.createDataFrame([(1,)], "store_id int")
    assert profiling.orphan_rows(fact, "store_id", stores, "store_id").first().violations == 2
