"""Fact rows built from staged batches.

Facts keep the staged grain: nothing is summed or looked up.  Checks and
writes are the warehouse's job (``plans``); these functions only shape
the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.operators.merge import new_rows, stamp_load_time, upsert
from retailhouse.operators.quality import missing_keys

PROMOTION_COLUMNS = ["promo_id", "product_id", "start_date", "end_date", "discount", "description"]


def sales_fact_rows(sales_stg: DataFrame) -> DataFrame:
    """Staged sales as fact rows: ``sale_date`` becomes ``date_id``."""
    return sales_stg.select(F.col("sale_date").alias("date_id"), "store_id", "product_id", "qty", "revenue")


def sales_history_rows(sales_stg: DataFrame, load_ts: dt.datetime, first_id: int) -> DataFrame:
    """A full snapshot of staged sales, each row with a new id from ``first_id`` on and the load time.

    The ids increase with gaps between partitions, which spares the history,
    the largest table, a numbering pass of its own.
    """
    rows = stamp_load_time(sales_fact_rows(sales_stg), "load_timestamp", load_ts)
    return rows.select((F.lit(first_id) + F.monotonically_increasing_id()).alias("history_id"), "*")


def competitor_fact_rows(competitors_stg: DataFrame) -> DataFrame:
    return competitors_stg.select("check_date", "competitor", "product_id", "price")


def currency_fact_rows(currency_stg: DataFrame) -> DataFrame:
    return currency_stg.select("rate_date", "currency", "rate")


def sales_orphans(sales_stg: DataFrame, dim_date: DataFrame, dim_store: DataFrame,
                  dim_product: DataFrame) -> DataFrame:
    """Sale dates, stores and products missing from their dimensions."""
    return missing_keys(sales_stg, [("sale_date", dim_date, "date_id"), ("store_id", dim_store, "store_id"),
                                    ("product_id", dim_product, "product_id")])


def competitor_orphans(competitors_stg: DataFrame, dim_date: DataFrame, dim_product: DataFrame) -> DataFrame:
    return missing_keys(competitors_stg, [("check_date", dim_date, "date_id"),
                                          ("product_id", dim_product, "product_id")])


def currency_orphans(currency_stg: DataFrame, dim_date: DataFrame) -> DataFrame:
    return missing_keys(currency_stg, [("rate_date", dim_date, "date_id")])


def promotion_orphans(promotions: DataFrame, dim_product: DataFrame) -> DataFrame:
    return missing_keys(promotions, [("product_id", dim_product, "product_id")])


def promotions_to_insert(fact: DataFrame, promotions_stg: DataFrame) -> DataFrame:
    """Staged promotions whose id the fact does not hold yet."""
    return new_rows(fact.select(*PROMOTION_COLUMNS), promotions_stg.select(*PROMOTION_COLUMNS), ["promo_id"])


def promotions_upserted(fact: DataFrame, promotions_stg: DataFrame) -> DataFrame:
    """Next state of the promotion fact with every staged row written over it."""
    return upsert(fact.select(*PROMOTION_COLUMNS), promotions_stg.select(*PROMOTION_COLUMNS), ["promo_id"])
