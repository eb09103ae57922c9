"""Jobs over the loaded warehouse and the key reports, against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from retailhouse.plans import jobs, reference_sql
from tests.conftest import assert_matches_sql

CASES = {
    "fct_sales_append": reference_sql.FCT_SALES_AFTER_FULL_LOAD_SQL,
    "fct_competitors_append": reference_sql.FCT_COMPETITORS_AFTER_FULL_LOAD_SQL,
    "fct_currency_append": reference_sql.FCT_CURRENCY_AFTER_FULL_LOAD_SQL,
    "fct_promotions_upsert": reference_sql.PROMOTIONS_UPSERTED_SQL,
    "fct_promotions_insert": reference_sql.PROMOTIONS_INSERTED_SQL,
    "sales_star_view": reference_sql.SALES_STAR_VIEW_SQL,
    "revenue_by_category_month": reference_sql.REVENUE_BY_CATEGORY_MONTH_SQL,
    "revenue_by_region_week": reference_sql.REVENUE_BY_REGION_WEEK_SQL,
    "daily_store_product_sales": reference_sql.DAILY_STORE_PRODUCT_SALES_SQL,
    "top_products_by_month": reference_sql.TOP_PRODUCTS_BY_MONTH_SQL,
    "latest_sales_snapshot": reference_sql.LATEST_SALES_SNAPSHOT_SQL,
    "full_reload": reference_sql.FULL_RELOAD_SQL,
    "full_reload_rerun": reference_sql.FULL_RELOAD_RERUN_SQL,
    "warehouse_integrity_audit": reference_sql.WAREHOUSE_INTEGRITY_AUDIT_SQL,
    "daily_staging_refresh": reference_sql.DAILY_STAGING_REFRESH_SQL,
    "daily_warehouse_load": reference_sql.DAILY_WAREHOUSE_LOAD_SQL,
    "check_primary_key": reference_sql.CHECK_PRIMARY_KEY_SQL,
    "check_foreign_keys": reference_sql.CHECK_FOREIGN_KEYS_SQL,
    "quarantine_invalid_sales": reference_sql.QUARANTINE_INVALID_SALES_SQL,
    "raw_feed_profile": reference_sql.RAW_FEED_PROFILE_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name):
    for folder in (small_dir, odd_dir):
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, CASES[name])


@pytest.mark.parametrize("name", ["dim_store_infer_members", "dim_date_from_sales", "dim_date_from_all_feeds"])
def test_null_keys_fail_dimension_steps(spark, odd_dir, name):
    # the odd tables hold sales with NULL store ids and NULL dates
    with pytest.raises(PySparkException):
        getattr(jobs, name)(spark, odd_dir).collect()
