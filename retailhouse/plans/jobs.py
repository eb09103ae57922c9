"""Runnable jobs: each reads a folder of landed tables and returns its result.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.
``data_dir`` holds one Parquet table per feed (``sales_generated``,
``competitors_api``, ``currency_rates``, ``products_catalog``,
``promotions_api``, ``raw_sales``, ``api_payloads``) and the prior state of
``dim_product``, ``dim_store``, ``dim_date`` and ``fct_promotions``.
Jobs that write build a fresh warehouse below the session's
``spark.checkpoint.dir`` and return the written table as read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.config import new_location
from retailhouse.operators import (
    abc_classes,
    alerts,
    analytics,
    approx,
    dimensions,
    facts,
    pricing,
    profiling,
    promotions,
    replays,
    segments,
    staging,
)
from retailhouse.operators.merge import DuplicateKeyError, require_unique
from retailhouse.operators.quality import check_foreign_keys as foreign_key_report
from retailhouse.operators.quality import check_primary_key as primary_key_report
from retailhouse.operators.quality import conform_schema as conform_to_table
from retailhouse.operators.quality import has_rows
from retailhouse.plans import backup, csv_sales, incremental, landing, loads
from retailhouse.plans.warehouse import Warehouse, load_id_of
from retailhouse.sources import csv_text, payloads
from retailhouse.sources.feeds import Feeds

# Load times used by the jobs that stamp rows; a caller running a real load
# passes its own clock reading to the pipeline functions instead.
LOAD_TS = dt.datetime(2026, 1, 1, 0, 0, 0)
RERUN_TS = dt.datetime(2026, 1, 2, 0, 0, 0)


def _warehouse(spark: SparkSession, data_dir: str, tables: list[str] | None = None,
               seed: list[str] | None = None) -> Warehouse:
    wh = Warehouse(spark, new_location(spark), data_dir)
    wh.create(tables)
    if seed:
        wh.attach(seed)
    return wh


# -- staging --------------------------------------------------------------------
def _stage(spark: SparkSession, data_dir: str, table: str, rows: DataFrame) -> DataFrame:
    wh = Warehouse(spark, new_location(spark), data_dir)
    wh.replace(table, rows)
    return wh.read(table)


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning of sales lines into staging.sales_stg."""
    return _stage(spark, data_dir, "staging.sales_stg", staging.clean_sales(Feeds(spark, data_dir).sales_generated))


def clean_competitor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning of competitor price checks into staging.competitors_stg."""
    return _stage(spark, data_dir, "staging.competitors_stg",
                  staging.clean_competitor_prices(Feeds(spark, data_dir).competitors_api))


def clean_currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning of exchange rates into staging.currency_stg."""
    return _stage(spark, data_dir, "staging.currency_stg",
                  staging.clean_currency_rates(Feeds(spark, data_dir).currency_rates))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning of the product catalog into staging.products_stg."""
    return _stage(spark, data_dir, "staging.products_stg",
                  staging.clean_products(Feeds(spark, data_dir).products_catalog))


def clean_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning of landed promotions into staging.promotions_stg."""
    return _stage(spark, data_dir, "staging.promotions_stg",
                  staging.clean_promotions(Feeds(spark, data_dir).promotions_api))


def copy_sales_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load copy of every sales line into staging.sales_stg."""
    return _stage(spark, data_dir, "staging.sales_stg", staging.copy_sales(Feeds(spark, data_dir).sales_generated))


def copy_competitor_prices_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load copy of every price check into staging.competitors_stg."""
    return _stage(spark, data_dir, "staging.competitors_stg",
                  staging.copy_competitor_prices(Feeds(spark, data_dir).competitors_api))


def copy_currency_rates_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load copy of every rate row into staging.currency_stg."""
    return _stage(spark, data_dir, "staging.currency_stg",
                  staging.copy_currency_rates(Feeds(spark, data_dir).currency_rates))


def copy_products_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load copy of the catalog into staging.products_stg."""
    return _stage(spark, data_dir, "staging.products_stg",
                  staging.copy_products(Feeds(spark, data_dir).products_catalog))


def copy_promotions_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load copy of every promotion into staging.promotions_stg."""
    return _stage(spark, data_dir, "staging.promotions_stg",
                  staging.copy_promotions(Feeds(spark, data_dir).promotions_api))


# -- dimensions -------------------------------------------------------------------
def _next_state(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    wh.replace(table, rows)
    return wh.read(table)


def dim_product_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily product dimension: add cleaned catalog products with new ids."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product"], ["dwh.dim_product"])
    feeds = Feeds(spark, data_dir)
    return _next_state(wh, "dwh.dim_product", dimensions.dim_product_insert(
        wh.read("dwh.dim_product"), staging.clean_products(feeds.products_catalog)))


def _upserted_products(wh: Warehouse, feeds: Feeds) -> DataFrame:
    return dimensions.dim_product_upsert(wh.read("dwh.dim_product"), staging.copy_products(feeds.products_catalog))


def dim_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load product dimension: upsert the uncleaned catalog copy."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product"], ["dwh.dim_product"])
    return _next_state(wh, "dwh.dim_product", _upserted_products(wh, Feeds(spark, data_dir)))


def _inferred_products(wh: Warehouse, feeds: Feeds) -> DataFrame:
    return dimensions.dim_product_infer(_upserted_products(wh, feeds),
                                        [feeds.sales_generated, feeds.competitors_api, feeds.promotions_api])


def dim_product_infer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load product dimension with placeholders for every used product id."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product"], ["dwh.dim_product"])
    return _next_state(wh, "dwh.dim_product", _inferred_products(wh, Feeds(spark, data_dir)))


def dim_store_infer_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load store dimension with placeholders for selling stores it lacks."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_store"], ["dwh.dim_store"])
    return _next_state(wh, "dwh.dim_store", dimensions.dim_store_infer(
        wh.read("dwh.dim_store"), Feeds(spark, data_dir).sales_generated))


def dim_date_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily date dimension: new sale dates of the cleaned sales."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_date"], ["dwh.dim_date"])
    return _next_state(wh, "dwh.dim_date", dimensions.dim_date_from_sales(
        wh.read("dwh.dim_date"), staging.clean_sales(Feeds(spark, data_dir).sales_generated)))


def dim_date_from_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load date dimension: every date used by sales, checks, rates and promotion ends."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_date"], ["dwh.dim_date"])
    f = Feeds(spark, data_dir)
    return _next_state(wh, "dwh.dim_date", dimensions.dim_date_from_all(
        wh.read("dwh.dim_date"), staging.copy_sales(f.sales_generated),
        staging.copy_competitor_prices(f.competitors_api), staging.copy_currency_rates(f.currency_rates),
        staging.copy_promotions(f.promotions_api)))


# -- facts and pipelines ---------------------------------------------------------
def _full_reloaded(spark: SparkSession, data_dir: str, only: Iterable[str] = loads.WAREHOUSE_TABLES,
                   runs: tuple[dt.datetime, ...] = (LOAD_TS,)) -> Warehouse:
    """A new warehouse after full loads of the folder, with the steps that the named tables need."""
    wh = loads.prepare_warehouse(spark, new_location(spark), data_dir)
    for ts in runs:
        loads.full_load(wh, ts, strict=True, only=only)
    return wh


def fct_sales_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact after a full load: staged sales appended after the key checks."""
    return _full_reloaded(spark, data_dir, ["fct_sales"]).read("dwh.fct_sales")


def fct_sales_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales history after a full load: one snapshot with new ids and one load time."""
    return _full_reloaded(spark, data_dir, ["fct_sales_history"]).read("dwh.fct_sales_history")


def fct_competitors_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor fact after a full load."""
    return _full_reloaded(spark, data_dir, ["fct_competitors"]).read("dwh.fct_competitors")


def fct_currency_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency fact after a full load."""
    return _full_reloaded(spark, data_dir, ["fct_currency"]).read("dwh.fct_currency")


def fct_promotions_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily promotion load into the given fact, products checked against the inferred dimension."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product", "dwh.fct_promotions"],
                    ["dwh.dim_product", "dwh.fct_promotions"])
    feeds = Feeds(spark, data_dir)
    wh.replace("dwh.dim_product", _inferred_products(wh, feeds))
    current = wh.read("dwh.fct_promotions")
    new = facts.promotions_to_insert(current, staging.clean_promotions(feeds.promotions_api))
    if has_rows(facts.promotion_orphans(new, wh.read("dwh.dim_product"))):
        return current
    return _next_state(wh, "dwh.fct_promotions", current.unionByName(new))


def fct_promotions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-load promotion upsert; a repeated id or an orphan product leaves the fact unchanged."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product", "dwh.fct_promotions"],
                    ["dwh.dim_product", "dwh.fct_promotions"])
    feeds = Feeds(spark, data_dir)
    wh.replace("dwh.dim_product", _inferred_products(wh, feeds))
    current = wh.read("dwh.fct_promotions")
    batch = staging.copy_promotions(feeds.promotions_api)
    try:
        require_unique(batch, ["promo_id"])
    except DuplicateKeyError:
        return current
    if has_rows(facts.promotion_orphans(batch, wh.read("dwh.dim_product"))):
        return current
    return _next_state(wh, "dwh.fct_promotions", facts.promotions_upserted(current, batch))


def daily_staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five staging tables, cleaned; report rows per table."""
    wh = _warehouse(spark, data_dir)
    return loads.refresh_staging(wh, strict=True)


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily refresh then the daily warehouse load; report per written table."""
    wh = loads.prepare_warehouse(spark, new_location(spark), data_dir)
    return loads.daily_run(wh, LOAD_TS, strict=True)[1]


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manual full load over the given warehouse state; report per written table."""
    wh = loads.prepare_warehouse(spark, new_location(spark), data_dir)
    return loads.full_load(wh, LOAD_TS, strict=True)


def full_reload_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table sizes after two full loads on unchanged raw data."""
    return loads.table_sizes(_full_reloaded(spark, data_dir, runs=(LOAD_TS, RERUN_TS)))


END_TO_END_LAYERS = ("raw", "staging", "dwh")


def daily_end_to_end_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's run over all layers: land five feeds, rebuild staging, load the warehouse; report per table."""
    wh = loads.prepare_warehouse(spark, new_location(spark), data_dir)
    landed = landing.land_feeds(wh, load_id_of(LOAD_TS), strict=True)
    reports = [landed, *loads.daily_run(wh, LOAD_TS, strict=True)]
    out = None
    for layer, report in zip(END_TO_END_LAYERS, reports):
        part = report.select(F.lit(layer).alias("layer"), "table", "rows_written", "status")
        out = part if out is None else out.unionByName(part)
    return out


def incremental_staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging kept by day, after one more load of sales, price checks and rates: the days that it rewrote."""
    wh = Warehouse(spark, new_location(spark), data_dir)
    incremental.stage_all_by_day(wh)
    for feed in ("sales", "competitors", "rates"):
        landing.land_feed(wh, feed, load_id_of(LOAD_TS))
    return incremental.refresh_staging_days(wh)


def restated_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose sales differ between two full loads, after lines landed late in between."""
    wh = loads.prepare_warehouse(spark, new_location(spark), data_dir)
    history = "dwh.fct_sales_history"
    loads.full_load(wh, LOAD_TS, strict=True, only=["fct_sales_history"])
    landing.land_feed(wh, "sales", f"late-{load_id_of(LOAD_TS)}")
    loads.full_load(wh, RERUN_TS, strict=True, only=["fct_sales_history"])
    if len(wh.loads(history)) < 2:
        return analytics.restated_days(wh.read(history).limit(0), wh.read(history).limit(0))
    return analytics.restated_days(*[wh.read_load(history, load_id_of(ts)) for ts in (LOAD_TS, RERUN_TS)])


def rebuild_inflated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the facts that two full loads filled twice: one copy of the present staging each."""
    wh = _full_reloaded(spark, data_dir, runs=(LOAD_TS, RERUN_TS))
    return loads.rebuild_facts(wh, RERUN_TS, strict=True)


def warehouse_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up a loaded warehouse, load it again, restore it, and compare each table with its backup."""
    wh = _full_reloaded(spark, data_dir)
    tables = [f"dwh.{t}" for t in loads.WAREHOUSE_TABLES]
    saved = backup.back_up(wh, new_location(spark, "backup"), tables)
    loads.full_load(wh, RERUN_TS, strict=True)
    later = {t: wh.count(t) for t in tables}
    backup.restore(wh, saved)
    rows = []
    for t in tables:
        backed_up, restored, differing = backup.compare(backup.read(wh, saved, t), wh.read(t))
        rows.append((t.split(".")[1], backed_up, later[t], restored, differing))
    return spark.createDataFrame(rows, "table string, rows_backed_up bigint, rows_before_restore bigint, "
                                       "rows_restored bigint, differing_rows bigint")


def sales_history_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, quantity, revenue and id range per load after two full loads."""
    wh = _full_reloaded(spark, data_dir, ["fct_sales_history"], (LOAD_TS, RERUN_TS))
    return analytics.sales_history_by_load(wh.read("dwh.fct_sales_history"))


def latest_sales_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest load's rows of the sales history after two full loads."""
    wh = _full_reloaded(spark, data_dir, ["fct_sales_history"], (LOAD_TS, RERUN_TS))
    loaded = wh.loads("dwh.fct_sales_history")
    if not loaded:
        return analytics.latest_snapshot(wh.read("dwh.fct_sales_history"))
    # the newest load is the newest partition: only its files are read
    return analytics.latest_snapshot(wh.read_load("dwh.fct_sales_history", loaded[-1]))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every declared key after a full load."""
    from retailhouse import schemas

    wh = _full_reloaded(spark, data_dir)
    tables = {t: wh.read(f"dwh.{t}") for t in loads.WAREHOUSE_TABLES}
    pks = {t.split(".")[1]: k for t, k in schemas.PRIMARY_KEYS.items()
           if t in ("dwh.dim_product", "dwh.dim_store", "dwh.dim_date", "dwh.fct_promotions",
                    "dwh.fct_sales_history")}
    fks = {t.split(".")[1]: [(c, d.split(".")[1], k) for c, d, k in cols]
           for t, cols in schemas.FOREIGN_KEYS.items()}
    return profiling.integrity_audit(tables, pks, fks)


# -- star schema analytics ----------------------------------------------------------
def _star(spark: SparkSession, data_dir: str) -> Warehouse:
    return _full_reloaded(spark, data_dir, ["fct_sales"])


def sales_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales fact with date, store and product attributes, registered as view ``sales_star``."""
    wh = _star(spark, data_dir)
    view = analytics.star_view(wh.read("dwh.fct_sales"), wh.read("dwh.dim_date"), wh.read("dwh.dim_store"),
                               wh.read("dwh.dim_product"))
    view.createOrReplaceTempView("sales_star")
    return spark.table("sales_star")


def revenue_by_category_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and lines per month and product category."""
    wh = _star(spark, data_dir)
    return analytics.revenue_by_category_month(wh.read("dwh.fct_sales"), wh.read("dwh.dim_date"),
                                               wh.read("dwh.dim_product"))


def revenue_by_region_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and lines per stored year, ISO week and store region."""
    wh = _star(spark, data_dir)
    return analytics.revenue_by_region_week(wh.read("dwh.fct_sales"), wh.read("dwh.dim_date"),
                                            wh.read("dwh.dim_store"))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue per calendar month."""
    return analytics.top_products_by_month(_star(spark, data_dir).read("dwh.fct_sales"))


def daily_store_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity, revenue and lines per day, store and product from the sales fact."""
    return analytics.daily_store_product_sales(_star(spark, data_dir).read("dwh.fct_sales"))


# -- queries over the raw feeds ---------------------------------------------------
def competitor_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor price range against our realised unit price per product and day."""
    f = Feeds(spark, data_dir)
    return analytics.competitor_price_gap(staging.clean_competitor_prices(f.competitors_api),
                                          staging.clean_sales(f.sales_generated))


def competitor_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index of each competitor against our realised unit prices."""
    f = Feeds(spark, data_dir)
    return analytics.competitor_price_index(staging.clean_competitor_prices(f.competitors_api),
                                            staging.clean_sales(f.sales_generated))


def price_elasticity_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each product's daily quantity responds to its own unit price."""
    return pricing.price_elasticity_by_product(staging.clean_sales(Feeds(spark, data_dir).sales_generated))


def revenue_converted_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue converted by the latest known USD, EUR and GBP rates."""
    f = Feeds(spark, data_dir)
    return analytics.revenue_converted_asof(staging.clean_sales(f.sales_generated),
                                            staging.clean_currency_rates(f.currency_rates))


def active_promotions_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions running per day and product, with the highest discount."""
    return promotions.active_promotions_by_day(staging.clean_promotions(Feeds(spark, data_dir).promotions_api))


def promotion_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of promotions of one product whose date ranges overlap."""
    return promotions.promotion_overlaps(staging.clean_promotions(Feeds(spark, data_dir).promotions_api))


def promotion_sales_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, sales on promoted days against other days."""
    f = Feeds(spark, data_dir)
    active = promotions.active_promotions_by_day(staging.clean_promotions(f.promotions_api))
    return promotions.promotion_sales_split(staging.clean_sales(f.sales_generated), active)


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every column of the raw landing tables."""
    f = Feeds(spark, data_dir)
    names = ["sales_generated", "competitors_api", "currency_rates", "products_catalog", "promotions_api",
             "raw_sales", "api_payloads"]
    return profiling.raw_feed_profile({n: getattr(f, n) for n in names})


def remove_replayed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines without landings that were delivered again; genuine equal sales stay."""
    return replays.remove_replayed_sales(Feeds(spark, data_dir).sales_generated)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products in classes A, B and C by their share of revenue."""
    return abc_classes.product_abc_classes(staging.clean_sales(Feeds(spark, data_dir).sales_generated))


def store_revenue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store days with revenue far above or below the store's recent level."""
    return alerts.store_revenue_alerts(staging.clean_sales(Feeds(spark, data_dir).sales_generated))


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores in five segments by the categories they sell."""
    f = Feeds(spark, data_dir)
    return segments.store_segments(staging.clean_sales(f.sales_generated), staging.clean_products(f.products_catalog))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and cleaned rows of the keyless raw feeds."""
    f = Feeds(spark, data_dir)
    return profiling.duplicate_rows_report({
        "sales_generated": (f.sales_generated, staging.clean_sales(f.sales_generated)),
        "competitors_api": (f.competitors_api, staging.clean_competitor_prices(f.competitors_api)),
        "currency_rates": (f.currency_rates, staging.clean_currency_rates(f.currency_rates)),
    })


def feed_landing_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows landed per daily feed and calendar day beside the feed's recent average."""
    f = Feeds(spark, data_dir)
    return profiling.feed_landing_calendar(
        {name: getattr(f, name) for name in ("sales_generated", "competitors_api", "currency_rates")})


def currency_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which one currency carries several rates."""
    return profiling.currency_rate_conflicts(Feeds(spark, data_dir).currency_rates)


def competitor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competitor names spelled several ways."""
    return profiling.competitor_name_variants(Feeds(spark, data_dir).competitors_api)


def product_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products the cleaned catalog would add, change or leave, against the dimension."""
    f = Feeds(spark, data_dir)
    return profiling.product_change_report(f.dim_product, staging.clean_products(f.products_catalog))


def quarantine_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged sales line with the reason it cannot load; writes quarantine and loadable lines."""
    wh = _warehouse(spark, data_dir, ["dwh.dim_product", "staging.sales_quarantine", "staging.sales_stg"],
                    ["dwh.dim_product"])
    f = Feeds(spark, data_dir)
    wh.replace("dwh.dim_product", dimensions.dim_product_insert(wh.read("dwh.dim_product"),
                                                                staging.clean_products(f.products_catalog)))
    checked = wh.materialize(profiling.quarantine_reasons(staging.copy_sales(f.sales_generated), f.dim_store,
                                                         wh.read("dwh.dim_product")), "checked-sales")
    wh.replace("staging.sales_quarantine", checked.where(F.col("reason").isNotNull()))
    wh.replace("staging.sales_stg", checked.where(F.col("reason").isNull()).drop("reason"))
    return checked


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key problems of the landed promotions against the promotion fact."""
    f = Feeds(spark, data_dir)
    return primary_key_report(f.promotions_api, ["promo_id"], f.fct_promotions)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan key values of the daily staged facts against the given dimensions."""
    f = Feeds(spark, data_dir)
    sales = staging.clean_sales(f.sales_generated)
    sales_fks = [("sale_date", f.dim_date, "date_id"), ("store_id", f.dim_store, "store_id"),
                 ("product_id", f.dim_product, "product_id")]
    # both sales facts load the same staged batch: check it once, report it for each
    sales_facts = F.explode(F.array(F.lit("fct_sales"), F.lit("fct_sales_history"))).alias("fact")
    out = foreign_key_report(sales, sales_fks).select(sales_facts, "column", "value", "n")
    parts = [("fct_competitors", staging.clean_competitor_prices(f.competitors_api),
              [("check_date", f.dim_date, "date_id"), ("product_id", f.dim_product, "product_id")]),
             ("fct_currency", staging.clean_currency_rates(f.currency_rates), [("rate_date", f.dim_date, "date_id")]),
             ("fct_promotions", staging.clean_promotions(f.promotions_api),
              [("product_id", f.dim_product, "product_id")])]
    for fact, batch, fks in parts:
        out = out.unionByName(foreign_key_report(batch, fks).select(F.lit(fact).alias("fact"), "column", "value", "n"))
    return out


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the sales feed."""
    return analytics.preview_table(Feeds(spark, data_dir).sales_generated, 5)


def approx_distinct_products_by_store_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per store and month."""
    return approx.approx_distinct_products_by_store_month(Feeds(spark, data_dir).sales_generated)


def approx_unit_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile unit price per product."""
    return approx.approx_unit_price_quantiles(Feeds(spark, data_dir).sales_generated)


# -- CSV side path --------------------------------------------------------------
def split_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record after the header of every landed CSV file."""
    return csv_text.split_csv_records(Feeds(spark, data_dir).raw_sales)


def parse_csv_sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sale records of the landed CSV files; invalid records go to the quarantine table."""
    wh = _warehouse(spark, data_dir, ["staging.csv_quarantine"])
    valid, quarantine = csv_text.validate_sale_records(
        csv_text.split_csv_records(Feeds(spark, data_dir).raw_sales))
    wh.replace("staging.csv_quarantine", quarantine)
    return valid


def csv_sales_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after the landed CSV files were loaded, behind the dimension members they need."""
    wh = _warehouse(spark, data_dir, ["dwh.fct_sales"], seed=["dwh.dim_product", "dwh.dim_store", "dwh.dim_date"])
    csv_sales.load_csv_sales(wh, Feeds(spark, data_dir).raw_sales, load_id_of(LOAD_TS))
    return wh.read("dwh.fct_sales")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed CSV sale rows conformed to the SKU staging table; overlong text fails the batch."""
    valid, _ = csv_text.validate_sale_records(csv_text.split_csv_records(Feeds(spark, data_dir).raw_sales))
    batch = valid.select("sale_date", "sku", F.col("store").alias("store_id"), "qty", "price")
    return conform_to_table(batch, "staging.sales")


def _csv_loaded(spark: SparkSession, data_dir: str) -> tuple[Warehouse, DataFrame]:
    from retailhouse.plans.csv_path import load_csv

    wh = _warehouse(spark, data_dir, ["raw.raw_sales", "staging.sales"])
    staged = load_csv(wh, Feeds(spark, data_dir).raw_sales.select("source", "data"), None, LOAD_TS)
    return wh, staged


def csv_landing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every CSV file and stage up to five placeholder SKU rows per file."""
    return _csv_loaded(spark, data_dir)[1]


def sku_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity and plain mean price per SKU of the staged CSV sales."""
    wh, _ = _csv_loaded(spark, data_dir)
    return analytics.sku_summary(wh.read("staging.sales"))


def publish_sku_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish analytics.sku_summary over the SKU staging table and read it."""
    from retailhouse.plans.csv_path import publish_sku_summary

    wh, _ = _csv_loaded(spark, data_dir)
    return publish_sku_summary(wh)


# -- JSON payloads ----------------------------------------------------------------
def parse_catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog payload elements; payloads that do not parse are quarantined."""
    wh = _warehouse(spark, data_dir, ["raw.payload_quarantine"])
    rows, quarantine = payloads.parse_catalog(Feeds(spark, data_dir).api_payloads)
    wh.append("raw.payload_quarantine", quarantine, "catalog")
    return rows


def build_products_from_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw catalog rows built from the parsed catalog payloads."""
    rows, _ = payloads.parse_catalog(Feeds(spark, data_dir).api_payloads)
    return payloads.build_products(rows, "Unknown")


def ingest_catalog_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog after landing every parsable catalog payload."""
    wh = Warehouse(spark, new_location(spark), data_dir)
    landing.land_feed(wh, "catalog", load_id_of(LOAD_TS))
    return wh.read("raw.products_catalog")


def _landed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The rows that one feed's landing adds to its raw table."""
    wh = Warehouse(spark, new_location(spark), data_dir)
    load_id = load_id_of(LOAD_TS)
    table = landing.land_feed(wh, feed, load_id)[0]
    return wh.read_load(table, load_id)


def ingest_rate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """USD, EUR and GBP rates of every good rates payload, appended to raw rates."""
    return _landed(spark, data_dir, "rates")


def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn sale lines priced from their own catalog fetch and appended to raw sales."""
    return _landed(spark, data_dir, "sales")


def price_competitor_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn competitor quotes priced from their own catalog fetch and appended to raw price checks."""
    return _landed(spark, data_dir, "competitors")


def build_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotions built from plans, with new ids, appended to raw promotions."""
    return _landed(spark, data_dir, "promotions")


def payload_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status, element count and missing currency codes of every payload."""
    return payloads.payload_health(Feeds(spark, data_dir).api_payloads)


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity forecast per product and store for the four weeks after the last sale."""
    from retailhouse.operators import forecast

    f = Feeds(spark, data_dir)
    active = promotions.active_promotions_by_day(staging.clean_promotions(f.promotions_api))
    holidays = f.dim_date.where(F.col("is_holiday")).select("date_id")
    return forecast.product_demand_forecast(staging.clean_sales(f.sales_generated), active.select("day", "product_id"),
                                            holidays)


NAMED_TABLES = [
    "raw.sales_generated", "raw.competitors_api", "raw.currency_rates", "raw.products_catalog", "raw.promotions_api",
    "raw.raw_sales", "staging.sales_stg", "staging.competitors_stg", "staging.currency_stg", "staging.products_stg",
    "staging.promotions_stg", "staging.sales", *[f"dwh.{table}" for table in loads.WAREHOUSE_TABLES],
]


def warehouse_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name every table of a loaded warehouse in SQL, and count its rows under that name."""
    from retailhouse.plans.csv_path import load_csv

    wh = _full_reloaded(spark, data_dir)
    wh.create(["raw.raw_sales"])
    wh.create()
    load_csv(wh, Feeds(spark, data_dir).raw_sales.select("source", "data"), None, LOAD_TS)
    wh.register(NAMED_TABLES)
    return spark.sql(" UNION ALL ".join(f"SELECT '{t}' AS table, count(*) AS row_count FROM {t}" for t in NAMED_TABLES))
