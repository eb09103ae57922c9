"""Key merges, id assignment and integrity checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.operators import facts, merge, quality
from tests.conftest import assert_same_rows, plan_of

DIM = schemas.TABLES["dwh.dim_product"]


def test_insert_if_absent_target_wins_and_keeps_one_new_row(spark):
    target = spark.createDataFrame([(1, "old", "A", "x"), (3, "old", "C", "z")], DIM)
    batch = spark.createDataFrame([(1, "new", "A", "x"), (2, "new", "B", "y"), (2, "newer", "B", "y")], DIM)
    out = merge.insert_if_absent(target, batch, ["product_id"])
    rows = {r.product_id: r.product_name for r in out.collect()}
    assert rows[1] == "old" and rows[3] == "old" and rows[2] in ("new", "newer")
    assert out.count() == 3
    again = merge.insert_if_absent(out, batch, ["product_id"])
    assert_same_rows(again, [tuple(r) for r in out.collect()])


def test_upsert_batch_wins_and_repeated_key_is_refused(spark):
    target = spark.createDataFrame([(1, "old", "Unknown", "x"), (3, "old", "C", "z")], DIM)
    batch = spark.createDataFrame([(1, "new", None, "x"), (2, "new", "B", "y")], DIM)
    assert_same_rows(merge.upsert(target, batch, ["product_id"]),
                     [(1, "new", None, "x"), (2, "new", "B", "y"), (3, "old", "C", "z")])
    twice = spark.createDataFrame([(2, "a", "B", "y"), (2, "b", "B", "y")], DIM)
    with pytest.raises(merge.DuplicateKeyError):
        merge.require_unique(twice, ["product_id"])


def test_assign_ids_are_gapless_and_unique_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    out = merge.assign_ids(df, "row_id", 101).collect()
    ids = sorted(r.row_id for r in out)
    assert ids == list(range(101, 1101))
    assert sorted(r.v for r in out) == list(range(1000))


def test_one_row_per_key_is_deterministic(spark):
    rows = [(1, "b", None, None), (1, "a", "z", None), (1, None, None, None), (2, "c", "c", "c")]
    df = spark.createDataFrame(rows, DIM)
    first = sorted(tuple(r) for r in merge.one_row_per_key(df, ["product_id"]).collect())
    again = sorted(tuple(r) for r in merge.one_row_per_key(df.repartition(3), ["product_id"]).collect())
    assert first == again and len(first) == 2


def test_check_primary_key_reasons(spark):
    promos = schemas.TABLES["raw.promotions_api"]
    day = dt.date(2024, 1, 1)
    batch = spark.createDataFrame([(None, 1, day, day, D("5"), "a"), (None, 1, day, day, D("5"), "b"),
                                   (7, 1, day, day, D("5"), "c"), (7, 2, day, day, D("5"), "d"),
                                   (8, 1, day, day, D("5"), "e"), (9, 1, day, day, D("5"), "f")], promos)
    target = spark.createDataFrame([(7, 1, day, day, D("1"), "old"), (9, 1, day, day, D("1"), "old")], promos)
    assert_same_rows(quality.check_primary_key(batch, ["promo_id"], target),
                     [(None, "null", 2), (7, "repeated", 2), (7, "exists", 2), (9, "exists", 1)])


def test_check_foreign_keys_lets_null_pass(spark):
    batch = spark.createDataFrame([(1,), (2,), (2,), (None,)], "store_id bigint")
    dim = spark.createDataFrame([(1, "a", "r")], schemas.TABLES["dwh.dim_store"])
    assert_same_rows(quality.check_foreign_keys(batch, [("store_id", dim, "store_id")]), [("store_id", "2", 2)])


def test_missing_keys_are_found_without_a_row_per_line_and_key(spark):
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    sales = spark.createDataFrame([(days[0], 1, 10), (days[1], 2, 10), (days[1], 2, None), (None, None, 11)],
                                  "sale_date date, store_id bigint, product_id bigint")
    dates = spark.createDataFrame([(days[0],)], "date_id date")
    stores = spark.createDataFrame([(1,), (1,), (None,)], "store_id bigint")
    products = spark.createDataFrame([(11,)], "product_id bigint")
    orphans = facts.sales_orphans(sales, dates, stores, products)
    assert_same_rows(orphans, [("sale_date", "2024-01-02"), ("store_id", "2"), ("product_id", "10")], ["column", "value"])
    assert "Generate" not in plan_of(orphans)


def test_conform_schema_fails_on_overlong_text_and_overflow(spark):
    ok = spark.createDataFrame([(dt.date(2025, 1, 1), "sku_1", "store_1", 1, D("9.99"))],
                               "sale_date date, sku string, store_id string, qty int, price decimal(18,2)")
    out = quality.conform_schema(ok, "staging.sales")
    assert out.columns == schemas.columns("staging.sales")
    assert out.collect()[0].id is None
    long_sku = ok.withColumn("sku", F.lit("s" * 129))
    with pytest.raises(PySparkException):
        quality.conform_schema(long_sku, "staging.sales").collect()
    big = ok.withColumn("price", F.lit(D("12345678901.00")).cast("decimal(18,2)"))
    with pytest.raises(PySparkException):
        quality.conform_schema(big, "staging.sales").collect()
    with pytest.raises(quality.ConstraintError):
        quality.conform_schema(ok.withColumn("extra", F.lit(1)), "staging.sales")
    currency = spark.createDataFrame([(dt.date(2025, 1, 1), "ABCDEFGHIJK", D("1"))],
                                     "rate_date date, currency string, rate decimal(18,6)")
    with pytest.raises(PySparkException):
        quality.conform_schema(currency, "staging.currency_stg").collect()


def test_conform_schema_fails_on_overflow_without_ansi(spark):
    big = spark.createDataFrame([(dt.date(2025, 1, 1), "sku", "s", 1, D("12345678901.00"))],
                                "sale_date date, sku string, store_id string, qty int, price decimal(18,2)")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            quality.conform_schema(big, "staging.sales").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
