"""CSV text splitting, validation and staging; JSON payload parsing."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailhouse.config import new_location
from retailhouse.operators.analytics import sku_summary
from retailhouse.plans.csv_path import load_csv, publish_sku_summary
from retailhouse.plans.warehouse import Warehouse
from retailhouse.sources import csv_text
from retailhouse.sources.files import read_whole_files
from tests.conftest import assert_same_rows

HEADER = "sale_date,sku,store,qty,price,note\n"


def test_split_records_rules():
    text = HEADER + 'a,b\n\n"x\ny","q""z"\r\nlast'
    assert csv_text.split_records(text) == [["sale_date", "sku", "store", "qty", "price", "note"], ["a", "b"], [],
                                            ["x\ny", 'q"z'], ["last"]]
    assert csv_text.split_records("") == []
    assert csv_text.split_records("h\n") == [["h"]]
    assert csv_text.split_records("﻿h\r\n1,\r\n") == [["﻿h"], ["1", ""]]
    assert csv_text.split_records("h\n,\n") == [["h"], ["", ""]]


def test_both_ways_to_split_agree():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(["a", '"', ",", "\n", "\r\n", " ", "\0", "\u2028"], k=rng.randrange(1, 12)))
        assert csv_text.split_records(text) == csv_text.split_characters(text), text
    assert csv_text.split_records("a\rb,c\nd") == [["a\rb", "c"], ["d"]]
    assert csv_text.split_records("x" * 200_000 + ",y") == [["x" * 200_000, "y"]]      # beyond the reader's usual limit


def test_split_csv_records_keeps_order_and_blank_records(spark):
    files = spark.createDataFrame([(1, HEADER + "".join(f"r{i}\n" for i in range(12))), (2, HEADER + "a\nb\n"),
                                   (3, HEADER), (4, ""), (5, None),
                                   (6, HEADER + '\n"multi\nline",x\n')], "id bigint, data string")
    out = csv_text.split_csv_records(files)
    counts = {r["id"]: r["count"] for r in out.groupBy("id").count().collect()}
    assert counts == {1: 12, 2: 2, 6: 2}
    rows = {(r.id, r.pos): r.fields for r in out.where("id = 6").collect()}
    assert rows == {(6, 0): [], (6, 1): ["multi\nline", "x"]}


def test_validate_sale_records(spark):
    recs = [(1, 0, ["2024-03-01", "sku_a", "s1", "2", "10.50"]),
            (1, 1, ["01.03.2024", "sku_b", "s1", "-1", "3,25", "promo"]),
            (1, 2, ["2024-02-30", "sku_c", "s1", "1", "1.00"]),       # no such day
            (1, 3, ["2024-03-01", "", "s1", "1", "1.00"]),            # empty sku
            (1, 4, ["2024-03-01", "sku_d", "s1", "1.5", "1.00"]),     # qty not an integer
            (1, 5, ["2024-03-01", "sku_e", "s1", "99999999999", "1.00"]),
            (1, 6, ["2024-03-01", "sku_f", "s1", "1", "12345678901.00"]),
            (1, 7, []),
            (1, 8, ["2024-03-01", "sku_g", "s1", "1", "2.005", ""]),
            (1, 9, ["2024-03-01", "sku_h", "s1", "1"])]
    df = spark.createDataFrame(recs, "id bigint, pos int, fields array<string>")
    valid, quarantine = csv_text.validate_sale_records(df)
    assert_same_rows(valid, [(1, 0, dt.date(2024, 3, 1), "sku_a", "s1", 2, D("10.50"), None),
                             (1, 1, dt.date(2024, 3, 1), "sku_b", "s1", -1, D("3.25"), "promo"),
                             (1, 8, dt.date(2024, 3, 1), "sku_g", "s1", 1, D("2.01"), None)])
    assert sorted(r.pos for r in quarantine.collect()) == [2, 3, 4, 5, 6, 7, 9]


def test_load_csv_lands_and_stages_five_rows_per_file(spark):
    wh = Warehouse(spark, new_location(spark))
    files = spark.createDataFrame([("t1", HEADER + "".join(f"r{i}\n" for i in range(12))),
                                   ("t1", HEADER + "a\nb\n"), ("t2", HEADER), ("t2", "")], "source string, data string")
    ts = dt.datetime(2025, 5, 1, 12)
    staged = load_csv(wh, files, None, ts)
    assert staged.count() == 7
    assert sorted((r.sku, r.qty) for r in staged.collect()) == sorted(
        [(f"sku_{i}", i + 1) for i in range(5)] + [("sku_0", 1), ("sku_1", 2)])
    landed = wh.read("raw.raw_sales").collect()
    assert len(landed) == 4 and len({r.id for r in landed}) == 4
    assert {r.created_at.replace(tzinfo=None) for r in landed} == {ts}
    staged_rows = staged.collect()
    assert len({r.id for r in staged_rows}) == 7 and {r.price for r in staged_rows} == {D("9.99")}
    # the same load again replaces its own rows; a later load continues the ids
    load_csv(wh, files, None, ts)
    assert wh.count("raw.raw_sales") == 4
    later = load_csv(wh, files, None, dt.datetime(2025, 5, 2))
    assert min(r.id for r in later.collect()) > max(r.id for r in staged_rows)
    summary = {r.sku: (r.total_qty, r.avg_price) for r in sku_summary(wh.read("staging.sales")).collect()}
    assert summary["sku_0"] == (4, 9.99)
    view = publish_sku_summary(wh)
    assert view.count() == 5
    load_csv(wh, files, None, dt.datetime(2025, 5, 3))
    reread = spark.table("analytics.sku_summary")          # a later read sees the staging table as it is now
    assert {r.sku: r.total_qty for r in reread.collect()}["sku_0"] == 6


def test_sku_summary_is_an_unweighted_mean(spark):
    sales = spark.createDataFrame([("a", 1, D("10.00")), ("a", 9, D("20.00")), ("a", None, None),
                                   (None, 2, None)], "sku string, qty int, price decimal(12,2)")
    assert_same_rows(sku_summary(sales), [("a", 10, 15.0), (None, 2, None)])


def test_landing_folder_reads_empty_files_and_keeps_bytes(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    texts = {"a.csv": "", "b.csv": "﻿h\r\nx", "c.csv": "h\n", "d.csv": "h\n"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    rows = read_whole_files(spark, folder).collect()
    assert sorted(r.data for r in rows) == sorted(texts.values())


def _payload_rows(spark, bodies):
    fetched = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i + 1, feed, fetched, body) for i, (feed, body) in enumerate(bodies)],
                                 "payload_id bigint, feed string, fetched_at timestamp, body string")


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_csv_and_payload_jobs_run_on_given_tables(spark, data_root, folder_name):
    from retailhouse.plans import jobs

    folder = os.path.join(data_root, folder_name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {folder_name} folder")
    records = jobs.split_csv_records(spark, folder)
    raw = spark.read.parquet(f"{folder}/raw_sales.parquet")
    expected = sum(max(len(csv_text.split_records(r.data)) - 1, 0) for r in raw.collect())
    assert records.count() == expected
    valid = jobs.parse_csv_sales_records(spark, folder)
    assert valid.where(F.col("price").isNull() | F.col("sale_date").isNull()).count() == 0
    staged = jobs.csv_landing_load(spark, folder)
    per_file = [min(max(len(csv_text.split_records(r.data)) - 1, 0), 5) for r in raw.collect()]
    assert staged.count() == sum(per_file)
    summary = {r.sku: (r.total_qty, r.avg_price) for r in jobs.sku_summary(spark, folder).collect()}
    expected_summary = {f"sku_{i}": ((i + 1) * sum(1 for n in per_file if n > i), 9.99)
                        for i in range(5) if any(n > i for n in per_file)}
    assert summary == expected_summary
    health = jobs.payload_health_report(spark, folder)
    assert health.count() == spark.read.parquet(f"{folder}/api_payloads.parquet").count()
