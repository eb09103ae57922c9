"""The CSV side path: land files as text, stage placeholder SKU rows, publish the summary view.

Each landed file becomes one ``raw.raw_sales`` row (new id, source tag,
text unchanged, load time).  The text is split into CSV records after the
header and the first five records of each file give one staged row each in
``staging.sales``; the record's cells are not used.  The SKU summary is
published as a view in the ``analytics`` database, so reading it always
reflects the staging table at that moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.operators.analytics import SKU_SUMMARY_VIEW_SQL
from retailhouse.plans.warehouse import Warehouse, load_id_of
from retailhouse.sources.csv_text import split_csv_records, stage_sku_rows
from retailhouse.sources.files import land_files

ANALYTICS_DATABASE = "analytics"


def load_csv(wh: Warehouse, files: DataFrame, source: str | None, load_ts: dt.datetime,
             limit: int | None = 5, load_id: str | None = None) -> DataFrame:
    """Land files and stage SKU rows; returns the staged rows.

    ``files`` has ``data`` (and ``source`` when ``source`` is None).  Ids
    continue after those of earlier loads in each table.  Both writes go to
    the load's own partition, so a rerun of the same load replaces its rows
    instead of landing the files twice.
    """
    load_id = load_id or load_id_of(load_ts)
    first_file_id = wh.next_id("raw.raw_sales", load_id)
    wh.append("raw.raw_sales", land_files(files, source, load_ts, first_file_id), load_id)
    landed = wh.read_load("raw.raw_sales", load_id)
    first_row_id = wh.next_id("staging.sales", load_id)
    staged = stage_sku_rows(split_csv_records(landed), load_ts, first_row_id, limit=limit)
    wh.append("staging.sales", staged, load_id)
    return wh.read_load("staging.sales", load_id)


def publish_view(spark, sql: str, name: str, database: str = ANALYTICS_DATABASE) -> DataFrame:
    """Create or replace the view ``database.name`` defined by ``sql``; returns it.

    A view is not materialised: every read runs ``sql`` against the tables
    as they are at that moment.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}")
    return spark.table(f"{database}.{name}")


def publish_sku_summary(wh: Warehouse, name: str = "sku_summary") -> DataFrame:
    """Create or replace ``analytics.<name>`` over the SKU staging table; returns the view."""
    wh.register(["staging.sales"])
    view = publish_view(wh.spark, SKU_SUMMARY_VIEW_SQL.format(sales="staging.sales"), name)
    return view.select("sku", F.col("total_qty").cast("bigint").alias("total_qty"), "avg_price")
