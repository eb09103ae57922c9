"""Dimension next states: edge cases and reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException

from retailhouse import schemas
from retailhouse.operators import dimensions
from retailhouse.plans import jobs
from tests.conftest import assert_matches_sql, assert_same_rows

DIM = schemas.TABLES["dwh.dim_product"]


def test_insert_and_upsert_differ(spark):
    target = spark.createDataFrame([(1, "old", "Unknown", "o"), (3, "old", "C", "o")], DIM)
    batch = spark.createDataFrame([(1, "new", None, "n"), (2, "new", "B", "n")], DIM)
    assert_same_rows(dimensions.dim_product_insert(target, batch),
                     [(1, "old", "Unknown", "o"), (2, "new", "B", "n"), (3, "old", "C", "o")])
    assert_same_rows(dimensions.dim_product_upsert(target, batch),
                     [(1, "new", None, "n"), (2, "new", "B", "n"), (3, "old", "C", "o")])


def test_upsert_accepts_identical_repeats_but_not_conflicts(spark):
    target = spark.createDataFrame([], DIM)
    same = spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", "c")], DIM)
    assert dimensions.dim_product_upsert(target, same).count() == 1
    conflict = spark.createDataFrame([(1, "a", "b", "c"), (1, "a", "b", "d")], DIM)
    with pytest.raises(ValueError):
        dimensions.dim_product_upsert(target, conflict)


def test_infer_adds_unknown_members_and_skips_null(spark):
    dim = spark.createDataFrame([(1, "Bag", "C", "B")], DIM)
    sales = spark.createDataFrame([(41,), (None,), (1,)], "product_id bigint")
    promos = spark.createDataFrame([(41,), (42,)], "product_id bigint")
    assert_same_rows(dimensions.dim_product_infer(dim, [sales, promos]),
                     [(1, "Bag", "C", "B"), (41, "Unknown", "Unknown", "Unknown"),
                      (42, "Unknown", "Unknown", "Unknown")])


def test_store_infer_keeps_named_stores_and_fails_on_null(spark):
    dim = spark.createDataFrame([(1, "Store A", "North")], schemas.TABLES["dwh.dim_store"])
    sales = spark.createDataFrame([(1,), (5,), (5,)], "store_id bigint")
    assert_same_rows(dimensions.dim_store_infer(dim, sales), [(1, "Store A", "North"), (5, "Unknown", "Unknown")])
    with pytest.raises(PySparkException):
        dimensions.dim_store_infer(dim, spark.createDataFrame([(None,)], "store_id bigint")).collect()


def test_date_parts_use_iso_week_with_calendar_year(spark):
    dim = spark.createDataFrame([(dt.date(2024, 1, 1), 2024, 1, 1, 1, True)], schemas.TABLES["dwh.dim_date"])
    sales = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2021, 1, 1),), (dt.date(2024, 1, 1),)],
                                  "sale_date date")
    assert_same_rows(dimensions.dim_date_from_sales(dim, sales),
                     [(dt.date(2024, 1, 1), 2024, 1, 1, 1, True), (dt.date(2024, 12, 30), 2024, 12, 1, 30, False),
                      (dt.date(2021, 1, 1), 2021, 1, 53, 1, False)])
    with pytest.raises(PySparkException):
        dimensions.dim_date_from_sales(dim, spark.createDataFrame([(None,)], "sale_date date")).collect()


def test_date_from_all_takes_only_promotion_ends(spark):
    empty = spark.createDataFrame([], schemas.TABLES["dwh.dim_date"])
    none_sales = spark.createDataFrame([], "sale_date date")
    none_checks = spark.createDataFrame([], "check_date date")
    none_rates = spark.createDataFrame([], "rate_date date")
    promo = spark.createDataFrame([(1, 1, dt.date(2024, 3, 1), dt.date(2024, 3, 10), D("5"), "x")],
                                  schemas.TABLES["raw.promotions_api"])
    out = dimensions.dim_date_from_all(empty, none_sales, none_checks, none_rates, promo)
    assert sorted(r.date_id for r in out.collect()) == [dt.date(2024, 3, 1), dt.date(2024, 3, 10)]


@pytest.mark.parametrize("name", ["dim_product_insert", "dim_product_upsert", "dim_product_infer_members",
                                  "dim_store_infer_members", "dim_date_from_sales", "dim_date_from_all_feeds"])
def test_dimension_jobs_match_reference_sql(spark, small_dir, name):
    assert_matches_sql(getattr(jobs, name)(spark, small_dir), small_dir, getattr(dimensions, name.upper() + "_SQL"))
