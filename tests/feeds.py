"""Build small feeds folders for tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from retailhouse import schemas
from retailhouse.sources.feeds import FEED_LAYOUTS


def write_feeds(spark, **tables) -> str:
    """Write each given table (name -> list of rows) as <name>.parquet in a new folder.

    Tables not given are written empty, so every feed exists.
    """
    folder = tempfile.mkdtemp(prefix="feeds-")
    for name, layout in FEED_LAYOUTS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schemas.TABLES[layout]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def retail_feeds(spark, extra_sales=()) -> str:
    """A small, consistent retail folder with a little of every kind of dirt."""
    t = dt.datetime
    d = dt.date
    sales = [(t(2024, 3, 1, 9), 1, 10, 2, D("20.00")), (t(2024, 3, 1, 12), 1, 10, 2, D("20.00")),
             (t(2024, 3, 2, 9), 2, 11, 1, D("5.50")), (t(2024, 3, 2, 9), 2, 11, 1, D("5.50")),
             (t(2024, 3, 3, 9), 1, 41, None, None)] + list(extra_sales)
    competitors = [(t(2024, 3, 1, 8), "StoreX", 10, D("19.00")), (t(2024, 3, 1, 8), "StoreX ", 10, D("19.00")),
                   (t(2024, 3, 2, 8), "StoreY", 11, D("6.00"))]
    rates = [(d(2024, 3, 1), "USD", D("80.25")), (d(2024, 3, 1), "USD", D("80"))]
    products = [(10, "Bag ", None, "Brand1"), (11, "Cap", "Hats", "Unknown")]
    promotions = [(1, 10, d(2024, 3, 1), d(2024, 3, 5), D("10.00"), "Скидка Bag !!!"),
                  (2, 12, d(2024, 3, 4), d(2024, 3, 6), D("5.00"), "Скидка X")]
    dim_product = [(10, "old Bag", "Old", "Old"), (99, "Gone", "Old", "Old")]
    dim_store = [(1, "Store 1", "North")]
    dim_date = [(d(2024, 1, 1), 2024, 1, 1, 1, True)]
    fct_promotions = [(1, 10, d(2024, 3, 1), d(2024, 3, 1), D("1.00"), "old"),
                      (7, 10, d(2024, 2, 1), d(2024, 2, 1), D("1.00"), "old")]
    return write_feeds(spark, sales_generated=sales, competitors_api=competitors, currency_rates=rates,
                       products_catalog=products, promotions_api=promotions, dim_product=dim_product,
                       dim_store=dim_store, dim_date=dim_date, fct_promotions=fct_promotions)
