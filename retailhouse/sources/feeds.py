"""Read the landed raw feeds and the prior warehouse state from a folder.

A folder holds one Parquet table per feed, named ``<table>.parquet`` (a file
or a directory of part files).  Columns are cast to the warehouse's types,
which is a no-op when the files already carry them, and only the declared
columns are read, so the scan prunes everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse import schemas

# Table name in the folder -> warehouse table whose layout it has.
FEED_LAYOUTS = {
    "sales_generated": "raw.sales_generated",
    "competitors_api": "raw.competitors_api",
    "currency_rates": "raw.currency_rates",
    "products_catalog": "raw.products_catalog",
    "promotions_api": "raw.promotions_api",
    "raw_sales": "raw.raw_sales",
    "api_payloads": "raw.api_payloads",
    "sale_draws": "raw.sale_draws",
    "quote_draws": "raw.quote_draws",
    "promotion_plans": "raw.promotion_plans",
    "dim_product": "dwh.dim_product",
    "dim_store": "dwh.dim_store",
    "dim_date": "dwh.dim_date",
    "fct_promotions": "dwh.fct_promotions",
}


def feed_path(folder: str, name: str) -> str:
    base = folder.rstrip("/")
    if "://" not in base and not os.path.exists(f"{base}/{name}.parquet") and os.path.exists(f"{base}/{name}"):
        return f"{base}/{name}"
    return f"{base}/{name}.parquet"


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One feed of the folder, with the warehouse's column names and types."""
    layout = schemas.schema(FEED_LAYOUTS[name])
    df = spark.read.parquet(feed_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in layout.fields])


class Feeds:
    """Lazy access to every feed of one folder: ``Feeds(spark, path).sales_generated``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_LAYOUTS:
            return read_feed(self.spark, self.folder, name)
        raise AttributeError(name)
