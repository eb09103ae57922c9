"""CSV splitting and validation against independent plain-Python versions, on the landed files."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from retailhouse.plans import jobs
from retailhouse.sources.csv_text import split_records
from tests.conftest import assert_same_rows


def stdlib_records(text: str) -> list[list[str]]:
    return list(csv.reader(io.StringIO(text, newline="")))


def valid_sale(fields: list[str]):
    """The validation rules, written out with the standard library."""
    if len(fields) not in (5, 6):
        return None
    day, sku, store, qty, price = fields[:5]
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}", day):
            sale_date = dt.date(int(day[:4]), int(day[5:7]), int(day[8:10]))
        elif re.fullmatch(r"\d{2}\.\d{2}\.\d{4}", day):
            sale_date = dt.date(int(day[6:10]), int(day[3:5]), int(day[:2]))
        else:
            return None
    except ValueError:
        return None
    if not sku or not store or not re.fullmatch(r"[+-]?\d+", qty) or not -2**31 <= int(qty) < 2**31:
        return None
    if not re.fullmatch(r"[+-]?(\d+([.,]\d*)?|[.,]\d+)", price):
        return None
    try:
        amount = Decimal(price.replace(",", ".")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(amount) >= Decimal("1e10"):
        return None
    note = fields[5] if len(fields) == 6 and fields[5] != "" else None
    return sale_date, sku, store, int(qty), amount, note


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_split_matches_stdlib_csv(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    rows = spark.read.parquet(f"{folder}/raw_sales.parquet").collect()
    compared = 0
    for r in rows:
        text = r.data or ""
        if re.search(r"\r(?!\n)", text):
            continue          # a lone CR ends a record only for the stdlib reader
        assert split_records(text) == stdlib_records(text), r.id
        compared += 1
    assert compared > 0
    got = jobs.split_csv_records(spark, folder)
    want = [(r.id, pos, rec) for r in rows for pos, rec in enumerate(split_records(r.data or "")[1:])]
    assert_same_rows(got, want)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_parsed_sales_match_plain_python(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    want = []
    for r in spark.read.parquet(f"{folder}/raw_sales.parquet").collect():
        for pos, rec in enumerate(stdlib_records(r.data or "")[1:]):
            parsed = valid_sale(rec)
            if parsed is not None:
                want.append((r.id, pos) + parsed)
    assert want
    assert_same_rows(jobs.parse_csv_sales_records(spark, folder), want)


def test_preview_returns_rows_of_the_table(spark, small_dir):
    got = [tuple(r) for r in jobs.preview_table(spark, small_dir).collect()]
    table = [tuple(r) for r in spark.read.parquet(f"{small_dir}/sales_generated.parquet").collect()]
    assert len(got) == 5
    for row in set(got):
        assert got.count(row) <= table.count(row)
