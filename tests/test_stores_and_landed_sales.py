"""Store alerts and segments, sales from CSV files, and the catalog streamed into the product dimension."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import pytest

from retailhouse import schemas
from retailhouse.config import new_location
from retailhouse.operators import alerts, segments
from retailhouse.plans import csv_sales, jobs
from retailhouse.plans.warehouse import Warehouse
from tests.conftest import assert_matches_sql, assert_same_rows
from tests.feeds import retail_feeds

FIRST = dt.date(2024, 1, 1)
STAGED = schemas.TABLES["staging.sales_stg"]


def day(n):
    return FIRST + dt.timedelta(days=n)


def test_alerts_on_jumps_and_silence(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(jobs.store_revenue_alerts(spark, folder), folder, alerts.STORE_REVENUE_ALERTS_SQL)
    lines = [(day(n), 1, 7, 1, D("10.01") if n % 2 else D("10.00")) for n in range(28)]
    lines += [(day(28), 1, 7, 1, D("50.03")), (day(29), 1, 7, 1, None), (day(31), 1, 7, 1, D("50.00"))]
    lines += [(day(32), 2, 7, 1, D("1.00")), (None, 1, 7, 1, D("999")), (day(3), None, 7, 1, D("999"))]
    assert_same_rows(alerts.store_revenue_alerts(spark.createDataFrame(lines, STAGED)), [
        (1, day(28), D("50.03"), D("10.005"), "high"), (1, day(29), D(0), D("10.010"), "low"),
        (1, day(30), D(0), D("10.005"), "low"), (1, day(32), D(0), D("10.005"), "low")])
    assert alerts.store_revenue_alerts(spark.createDataFrame([], STAGED)).count() == 0


def assert_settled(profiles, found, k):
    """Every store is nearest to the mean of its own segment, and no segment is empty."""
    members = {}
    for store, (segment, _) in found.items():
        members.setdefault(segment, []).append(store)
    assert sorted(members) == list(range(1, min(k, len(set(profiles.values()))) + 1))
    assert [min(members[s]) for s in sorted(members)] == sorted(min(m) for m in members.values())
    centres = {s: [math.fsum(c) / len(m) for c in zip(*(profiles[x] for x in m))] for s, m in members.items()}
    for store, (segment, distance) in found.items():
        own = math.dist(profiles[store], centres[segment])
        assert distance == pytest.approx(own, abs=1e-9)
        assert own <= min(math.dist(profiles[store], c) for c in centres.values()) + 1e-6


def test_stores_lie_nearest_to_their_own_segment(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        sales, products = jobs.clean_sales(spark, folder), jobs.clean_products(spark, folder)
        profiles = {r.store_id: tuple(r.profile) for r in segments.store_profiles(sales, products).collect()}
        first, second = ({r.store_id: (r.segment, r.distance) for r in jobs.store_segments(spark, folder).collect()}
                         for _ in range(2))
        assert first == second and set(first) == set(profiles)
        assert_settled(profiles, first, 5)


def test_few_profiles_are_segments_of_their_own(spark):
    products = spark.createDataFrame([(1, "a", "toys", "b"), (2, "a", "food", "b")], schemas.TABLES["staging.products_stg"])
    lines = [(FIRST, 9, 1, 1, None), (FIRST, 4, 1, 5, None), (FIRST, 5, 2, 1, None), (FIRST, 6, 1, 2, None),
             (FIRST, 6, 2, 2, None), (FIRST, 7, None, 1, None), (FIRST, 8, 77, 3, None), (FIRST, 3, 1, 0, None),
             (FIRST, None, 1, 1, None)]
    assert_same_rows(segments.store_segments(spark.createDataFrame(lines, STAGED), products),
                     [(4, 1, 0.0), (9, 1, 0.0), (5, 2, 0.0), (6, 3, 0.0), (7, 4, 0.0), (8, 4, 0.0)])
    assert segments.store_segments(spark.createDataFrame([], STAGED), products).count() == 0


CSV = """date,sku,store,qty,price
2024-03-01,SKU-00010,store_1,2,1.50
2024-03-01,SKU-00010,store_1,2,1.50
02.03.2024,SKU-77,store_8,-3,"2,00"
2024-03-01,sku-10,store_1,2,1.50
2024-03-01,SKU-10 ,store_1,2,1.50
2024-03-01,SKU-99999999999999999999,store_1,2,1.50
2024-03-01,SKU-10,store_1,2000000000,9999999999
2024-03-01,SKU-10,store_1,two,1.50
2024-03-01,SKU-10,store_00000000000000000000000000000000000001,1,1.00
"""


def test_csv_files_are_loaded_once(spark, monkeypatch):
    wh = Warehouse(spark, new_location(spark), retail_feeds(spark))
    wh.attach(["dwh.dim_product", "dwh.dim_store", "dwh.dim_date"])
    other = "h\n2024-03-05,SKU-10,store_1,1,7\n"
    files = spark.createDataFrame([(3, CSV), (2, CSV), (4, ""), (5, None), (6, "date,sku\n")], "id bigint, data string")
    expected = [(day(60), 1, 10, 2, D("3.00"))] * 2 + [(day(61), 8, 77, -3, D("-6.00")), (day(60), 1, 10, 1, D("1.00"))]

    with monkeypatch.context() as patch:       # members are written, then the load stops
        patch.setattr(Warehouse, "put", lambda self, table, *args, put=Warehouse.put, **kw:
                      1 / 0 if table == "dwh.fct_sales" else put(self, table, *args, **kw))
        with pytest.raises(ZeroDivisionError):
            csv_sales.load_csv_sales(wh, files, "first")
    assert csv_sales.load_csv_sales(wh, files, "second") == 4
    assert csv_sales.load_csv_sales(wh, files, "second") == csv_sales.load_csv_sales(wh, files, "third") == 0
    assert_same_rows(wh.read("dwh.fct_sales"), expected)
    refused = wh.read_load("staging.csv_quarantine", "second").select("id", "pos")
    assert_same_rows(refused, [(2, pos) for pos in (3, 4, 5, 6, 7)])
    assert_same_rows(wh.read("dwh.dim_product"), [(10, "old Bag", "Old", "Old"), (99, "Gone", "Old", "Old"),
                                                  (77, "Unknown", "Unknown", "Unknown")])
    assert {r.store_id for r in wh.read("dwh.dim_store").collect()} == {1, 8} and wh.count("dwh.dim_date") == 3
    more = files.union(spark.createDataFrame([(1, CSV), (9, other)], files.schema))
    assert csv_sales.load_csv_sales(wh, more, "fourth") == 1
    assert_same_rows(wh.read("dwh.fct_sales"), expected + [(day(64), 1, 10, 1, D("7.00"))])


def test_csv_sales_equal_the_typed_records(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        texts = {}
        for row in spark.read.parquet(f"{folder}/raw_sales.parquet").select("id", "data").collect():
            texts[row.data] = min(row.id, texts.get(row.data, row.id))
        expected = []
        for r in jobs.parse_csv_sales_records(spark, folder).where(f"id in ({','.join(map(str, texts.values()))})").collect():
            sku, product, store, number = r.sku[:4], r.sku[4:], r.store[:6], r.store[6:]
            if sku == "SKU-" and store == "store_" and all(x.isascii() and x.isdigit() and int(x) < 2**63 for x in (product, number)):
                expected.append((r.sale_date, int(number), int(product), r.qty, r.qty * r.price))
        assert_same_rows(jobs.csv_sales_to_warehouse(spark, folder), expected)
