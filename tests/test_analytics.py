"""Reporting queries checked against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from retailhouse import schemas
from retailhouse.operators import analytics, approx, profiling
from retailhouse.plans import jobs
from tests.conftest import assert_matches_sql, assert_same_rows

PROMOS = schemas.TABLES["raw.promotions_api"]


def random_promotions(n=300, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 120))
        length = rng.choice([0, 1, 4, 9, 15, 40, 130])
        end = start + dt.timedelta(days=length) if rng.random() > 0.05 else start - dt.timedelta(days=2)
        product = None if rng.random() < 0.03 else rng.choice([1, 1, 1, 2, 3, 4])   # product 1 is hot
        discount = None if rng.random() < 0.05 else D(rng.randint(500, 3000)) / 100
        rows.append((i + 1, product, start, end, discount, "p"))
    return rows


def test_top_products_equal_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(2000):
        d = dt.date(2024, rng.randint(1, 3), rng.randint(1, 28))
        product = None if rng.random() < 0.02 else rng.randint(1, 40)
        revenue = None if rng.random() < 0.05 else D(rng.choice([100, 200, 300])) / 10
        rows.append((d, 1, product, 1, revenue))
    fact = spark.createDataFrame(rows, schemas.TABLES["dwh.fct_sales"])
    got = analytics.top_products_by_month(fact, k=10)
    sums = defaultdict(lambda: None)
    for d, _, p, _, rev in rows:
        if p is None or rev is None:
            continue
        key = (d.year, d.month, p)
        sums[key] = (sums[key] or 0) + rev
    want = []
    for (y, m) in {(k[0], k[1]) for k in sums}:
        ranked = sorted(((-v, p) for (yy, mm, p), v in sums.items() if (yy, mm) == (y, m)))[:10]
        want += [(y, m, i + 1, p, -nv) for i, (nv, p) in enumerate(ranked)]
    assert_same_rows(got, want)


def test_revenue_converted_asof_equals_brute_force(spark):
    sales = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 1, 1, 1, D("100.00")), (dt.date(2024, 1, 3), 1, 1, 1, D("50.00")),
         (dt.date(2024, 1, 3), 1, 2, 1, None), (dt.date(2024, 1, 5), 1, 1, 1, None)],
        schemas.TABLES["staging.sales_stg"])
    rates = spark.createDataFrame(
        [(dt.date(2024, 1, 2), "USD", D("80")), (dt.date(2024, 1, 2), "USD", D("81")),
         (dt.date(2024, 1, 3), "EUR", D("90")), (dt.date(2024, 1, 1), "usd", D("1"))],
        schemas.TABLES["staging.currency_stg"])
    got = analytics.revenue_converted_asof(sales, rates)
    d = dt.date
    want = [(d(2024, 1, 1), "USD", D("100.00"), None, None, None),
            (d(2024, 1, 3), "USD", D("50.00"), d(2024, 1, 2), 80.5, 50 / 80.5),
            (d(2024, 1, 5), "USD", None, d(2024, 1, 2), 80.5, None),
            (d(2024, 1, 1), "EUR", D("100.00"), None, None, None),
            (d(2024, 1, 3), "EUR", D("50.00"), d(2024, 1, 3), 90.0, 50 / 90),
            (d(2024, 1, 5), "EUR", None, d(2024, 1, 3), 90.0, None),
            (d(2024, 1, 1), "GBP", D("100.00"), None, None, None),
            (d(2024, 1, 3), "GBP", D("50.00"), None, None, None),
            (d(2024, 1, 5), "GBP", None, None, None, None)]
    assert_same_rows(got, want)


def test_star_view_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 10, 1, D("1.00")), (None, None, None, 1, D("2.00")),
                                  (dt.date(2024, 1, 2), 9, 99, 1, D("3.00"))], schemas.TABLES["dwh.fct_sales"])
    dates = spark.createDataFrame([(dt.date(2024, 1, 1), 2024, 1, 1, 1, False)], schemas.TABLES["dwh.dim_date"])
    stores = spark.createDataFrame([(1, "S", "R")], schemas.TABLES["dwh.dim_store"])
    products = spark.createDataFrame([(10, "P", "C", "B")], schemas.TABLES["dwh.dim_product"])
    rows = analytics.star_view(fact, dates, stores, products).collect()
    assert len(rows) == 3
    matched = [r for r in rows if r.product_id == 10][0]
    assert (matched.year, matched.store_name, matched.category) == (2024, "S", "C")
    assert all(r.year is None and r.region is None for r in rows if r.product_id != 10)


def test_approx_aggregates_stay_within_their_bounds(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(20000):
        store = rng.randint(1, 4)
        product = None if rng.random() < 0.01 else (1 if rng.random() < 0.3 else rng.randint(1, 3000))
        qty = rng.choice([1, 2, 3, 0, -1, None])
        revenue = D(rng.randint(1, 50000)) / 100
        rows.append((dt.datetime(2024, rng.randint(1, 2), 3, 10), store, product, qty, revenue))
    sales = spark.createDataFrame(rows, schemas.TABLES["raw.sales_generated"])
    exact = defaultdict(set)
    lines = defaultdict(int)
    for ts, store, product, _, _ in rows:
        lines[(store, ts.year, ts.month)] += 1
        if product is not None:
            exact[(store, ts.year, ts.month)].add(product)
    for r in approx.approx_distinct_products_by_store_month(sales).collect():
        key = (r.store_id, r.year, r.month)
        n = len(exact[key])
        assert r.lines == lines[key]
        assert abs(r.distinct_products - n) <= (1 if n < 20 else 0.05 * n)
    prices = defaultdict(list)
    for _, _, product, qty, revenue in rows:
        if product is not None and revenue is not None and qty is not None and qty > 0:
            prices[product].append(float(revenue) / qty)
    for r in approx.approx_unit_price_quantiles(sales).collect():
        values = sorted(prices[r.product_id])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_name_variants_and_rate_conflicts(spark):
    ts = dt.datetime(2024, 1, 1)
    comp = spark.createDataFrame([(ts, "StoreX", 1, D("1")), (ts, "StoreX ", 1, D("1")), (ts, "storex\t", 1, D("1")),
                                  (ts, "StoreY", 1, D("1")), (ts, None, 1, D("1"))],
                                 schemas.TABLES["raw.competitors_api"])
    assert_same_rows(profiling.competitor_name_variants(comp),
                     [("storex", "StoreX", 1), ("storex", "StoreX ", 1), ("storex", "storex\t", 1)])
    d = dt.date(2024, 1, 1)
    rates = spark.createDataFrame([(d, "USD", D("80.25")), (d, "USD", D("80")), (d, "USD", D("80.000000")),
                                   (d, "EUR", D("90"))], schemas.TABLES["raw.currency_rates"])
    assert_same_rows(profiling.currency_rate_conflicts(rates), [(d, "USD", 3, 2, D("80"), D("80.25"), 1)])


def test_column_profile_counts(spark):
    df = spark.createDataFrame([("a", D("1.50")), ("a", D("1.5")), (None, None), ("A", D("2"))],
                               "s string, x decimal(18,2)")
    assert_same_rows(profiling.column_profile("t", df), [("t", "s", 4, 1, 2), ("t", "x", 4, 1, 2)])


def test_quarantine_reasons(spark):
    lines = spark.createDataFrame([(dt.date(2024, 1, 1), 1, 10, 1, D("1")), (dt.date(2024, 1, 1), 2, 10, 1, D("1")),
                                   (dt.date(2024, 1, 1), 2, 11, 1, D("1")), (dt.date(2024, 1, 1), None, None, 1, None),
                                   (dt.date(2024, 1, 1), 1, 11, 1, D("1"))], schemas.TABLES["staging.sales_stg"])
    stores = spark.createDataFrame([(1, "S", "R")], schemas.TABLES["dwh.dim_store"])
    products = spark.createDataFrame([(10, "P", "C", "B")], schemas.TABLES["dwh.dim_product"])
    got = [r.reason for r in profiling.quarantine_reasons(lines, stores, products).collect()]
    assert sorted(got, key=str) == sorted([None, "unknown_store", "unknown_store,unknown_product", None,
                                           "unknown_product"], key=str)


SQL_QUERIES = {
    "competitor_price_gap": analytics.COMPETITOR_PRICE_GAP_SQL,
    "competitor_price_index": analytics.COMPETITOR_PRICE_INDEX_SQL,
    "revenue_converted_asof": analytics.REVENUE_CONVERTED_ASOF_SQL,
    "currency_rate_conflicts": profiling.CURRENCY_RATE_CONFLICTS_SQL,
    "duplicate_rows_report": profiling.DUPLICATE_ROWS_REPORT_SQL,
    "product_change_report": profiling.PRODUCT_CHANGE_REPORT_SQL,
    "competitor_name_variants": profiling.COMPETITOR_NAME_VARIANTS_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_QUERIES))
def test_report_jobs_match_reference_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, SQL_QUERIES[name])
