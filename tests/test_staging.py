"""Raw-to-staging cleaning and copies: edge cases and reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from retailhouse import schemas
from retailhouse.operators import staging
from retailhouse.plans import jobs
from tests.conftest import assert_matches_sql, assert_same_rows

SALES = schemas.TABLES["raw.sales_generated"]
COMP = schemas.TABLES["raw.competitors_api"]


def test_clean_sales_collapses_day_grain_repeats(spark):
    rows = [(dt.datetime(2024, 3, 1, 9), 1, 7, 2, D("10.00")),
            (dt.datetime(2024, 3, 1, 12), 1, 7, 2, D("10.00")),   # same line later that day
            (dt.datetime(2024, 3, 2, 9), 1, 7, 2, D("10.00")),    # another day stays
            (dt.datetime(2024, 3, 1, 9), 1, 7, None, None),
            (dt.datetime(2024, 3, 1, 9), 1, 7, None, None),       # equal NULLs collapse
            (None, 2, None, 1, D("-5.00")),
            (None, 2, None, 1, D("-5.00"))]
    raw = spark.createDataFrame(rows, SALES)
    assert_same_rows(staging.clean_sales(raw), [
        (dt.date(2024, 3, 1), 1, 7, 2, D("10.00")), (dt.date(2024, 3, 2), 1, 7, 2, D("10.00")),
        (dt.date(2024, 3, 1), 1, 7, None, None), (None, 2, None, 1, D("-5.00"))])
    assert staging.copy_sales(raw).count() == len(rows)


def test_clean_competitors_strips_spaces_not_tabs(spark):
    ts = dt.datetime(2024, 1, 5, 8)
    raw = spark.createDataFrame([(ts, "StoreX", 1, D("9.99")), (ts, "StoreX ", 1, D("9.99")),
                                 (ts, " StoreX", 1, D("9.99")), (ts, "StoreX\t", 1, D("9.99")),
                                 (ts, "STOREX", 1, D("9.99")), (ts, None, 1, D("9.99"))], COMP)
    got = sorted(r.competitor or "" for r in staging.clean_competitor_prices(raw).collect())
    assert got == ["", "STOREX", "StoreX", "StoreX\t"]
    copied = sorted(r.competitor or "" for r in staging.copy_competitor_prices(raw).collect())
    assert copied == ["", " StoreX", "STOREX", "StoreX", "StoreX\t", "StoreX "]


def test_clean_currency_keeps_distinct_rates_of_one_day(spark):
    d = dt.date(2024, 2, 1)
    raw = spark.createDataFrame([(d, "USD", D("80.25")), (d, "USD", D("80.250000")), (d, "USD", D("80"))],
                                schemas.TABLES["raw.currency_rates"])
    assert staging.clean_currency_rates(raw).count() == 2


def test_clean_products_fills_category_and_trims(spark):
    raw = spark.createDataFrame([(1, "Bag ", None, None), (2, "Cap", "", " B"), (3, " Hat\t", None, "Unknown")],
                                schemas.TABLES["raw.products_catalog"])
    assert_same_rows(staging.clean_products(raw), [(1, "Bag", "Unknown", None), (2, "Cap", "", " B"),
                                                   (3, "Hat\t", "Unknown", "Unknown")])


def test_clean_promotions_keeps_suffix(spark):
    raw = spark.createDataFrame([(1, 5, dt.date(2024, 1, 1), dt.date(2023, 12, 1), D("150.00"), "Скидка !!!")],
                                schemas.TABLES["raw.promotions_api"])
    assert staging.clean_promotions(raw).collect()[0].description == "Скидка !!!"


QUERIES = ["clean_sales", "clean_competitor_prices", "clean_currency_rates", "clean_products", "clean_promotions",
           "copy_sales_to_staging", "copy_competitor_prices_to_staging", "copy_currency_rates_to_staging",
           "copy_products_to_staging", "copy_promotions_to_staging"]


@pytest.mark.parametrize("name", QUERIES)
def test_staging_jobs_match_reference_sql(spark, small_dir, odd_dir, name):
    sql_name = {"copy_sales_to_staging": "COPY_SALES_SQL",
                "copy_competitor_prices_to_staging": "COPY_COMPETITOR_PRICES_SQL",
                "copy_currency_rates_to_staging": "COPY_CURRENCY_RATES_SQL",
                "copy_products_to_staging": "COPY_PRODUCTS_SQL",
                "copy_promotions_to_staging": "COPY_PROMOTIONS_SQL"}.get(name, name.upper() + "_SQL")
    for folder in (small_dir, odd_dir):
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, getattr(staging, sql_name))
