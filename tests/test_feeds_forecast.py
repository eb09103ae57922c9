"""Feed pricing formulas and the demand forecast (held-out accuracy)."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.operators import feeds, profiling
from retailhouse.plans import jobs
from tests.conftest import assert_matches_sql, assert_same_rows

ELEMENTS = "payload_id bigint, pos int, id bigint, title string, price decimal(18,2)"
NOON = dt.datetime(2024, 1, 1, 12)


def test_sales_are_priced_from_their_own_fetch_and_rounded_once(spark):
    elements = spark.createDataFrame([(1, 3, 7, "Late", D("99.00")), (1, 0, 7, "Bag", D("10.00")),
                                      (2, 0, 7, "Bag", D("50.00")), (1, 1, 8, "Free", None)], ELEMENTS)
    draws = spark.createDataFrame(
        [(1, 1, NOON, 4, 7, 3, D("0.335")), (2, 2, None, None, 7, 1, D("-60")), (3, 1, NOON, 4, 9, 1, D("1")),
         (4, 1, NOON, 4, 8, 1, D("1")), (5, 1, NOON, 4, 7, None, D("1")), (6, 3, NOON, 4, 7, 1, D("1")),
         (7, 1, NOON, 4, 7, 1, None), (8, 1, NOON, 4, 7, 3, D("0.335"))], schemas.schema("raw.sale_draws"))
    rows, rejected = feeds.price_sales(feeds.with_listing(draws, elements))
    assert_same_rows(rows, [(NOON, 4, 7, 3, D("31.01"))] * 2 + [(None, None, 7, 1, D("-10.00"))])
    assert sorted(r.line_id for r in rejected.collect()) == [3, 4, 5, 6, 7]


def test_quotes_and_promotions(spark):
    elements = spark.createDataFrame([(1, 0, 7, "Bag", D("2.05")), (1, 1, 8, None, None)], ELEMENTS)
    quotes = spark.createDataFrame([(1, 1, NOON, "StoreX ", 7, D("0.5")), (2, 1, NOON, None, 8, D("1")),
                                    (3, 1, NOON, None, 7, None)], schemas.schema("raw.quote_draws"))
    rows, rejected = feeds.price_competitor_quotes(feeds.with_listing(quotes, elements))
    assert_same_rows(rows, [(NOON, "StoreX ", 7, D("1.03"))])
    assert sorted(r.quote_id for r in rejected.collect()) == [2, 3]

    day = dt.date(2024, 3, 10)
    plans = spark.createDataFrame([(1, 1, 7, day, 2, 5, D("12.345")), (2, 1, 8, day, None, 5, None),
                                   (3, 1, 9, day, 0, 5, D("5"))], schemas.schema("raw.promotion_plans"))
    rows, rejected = feeds.build_promotions(feeds.with_listing(plans, elements), 100)
    assert_same_rows(rows.drop("promo_id"), [(7, dt.date(2024, 3, 8), dt.date(2024, 3, 13), D("12.35"), "Скидка на Bag"),
                                             (8, None, None, None, None)])
    assert sorted(r.promo_id for r in rows.collect()) == [100, 101]
    assert [r.plan_id for r in rejected.collect()] == [3]


def test_landing_calendar_shows_missed_days_and_repeats(spark):
    rows = [(dt.datetime(2024, 1, 1, 5), 1), (dt.datetime(2024, 1, 1, 5), 1), (dt.datetime(2024, 1, 1, 5), None),
            (dt.datetime(2024, 1, 4), 1), (None, 1)]
    found = profiling.feed_landing_calendar({"sales": spark.createDataFrame(rows, "date timestamp_ntz, qty int")})
    assert_same_rows(found, [("sales", dt.date(2024, 1, 1), 3, 1, None), ("sales", dt.date(2024, 1, 2), 0, 0, 3.0),
                             ("sales", dt.date(2024, 1, 3), 0, 0, 1.5), ("sales", dt.date(2024, 1, 4), 1, 0, 1.0)])


@pytest.mark.parametrize("job, sql", [(jobs.price_sales, feeds.PRICE_SALES_SQL),
                                      (jobs.price_competitor_quotes, feeds.PRICE_COMPETITOR_QUOTES_SQL),
                                      (jobs.feed_landing_calendar, profiling.FEED_LANDING_CALENDAR_SQL)])
def test_jobs_match_reference_sql(spark, small_dir, job, sql):
    assert_matches_sql(job(spark, small_dir), small_dir, sql)


def test_new_promotions_follow_the_landed_ones(spark, small_dir):
    rows = jobs.build_promotions(spark, small_dir)
    top = spark.read.parquet(f"{small_dir}/promotions_api.parquet").agg(F.max("promo_id")).first()[0]
    found = rows.agg(F.min("promo_id"), F.count("*"), F.count_distinct("promo_id")).first()
    assert found[0] == top + 1 and found[1] == found[2] > 0
