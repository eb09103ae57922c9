"""Sales of landed CSV files into the warehouse's sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.operators.merge import absent_from
from retailhouse.plans.star import append_sales_with_members
from retailhouse.plans.warehouse import Warehouse
from retailhouse.sources.csv_text import split_csv_records, validate_sale_records

FACT, LOADED_FILES, QUARANTINE = "dwh.fct_sales", "staging.loaded_csv_files", "staging.csv_quarantine"


def _number_after(column: str, prefix: str) -> Column:
    """The bigint after a prefix; NULL where the text has another form or the number does not fit."""
    digits = F.substring(F.col(column), len(prefix) + 1, 2147483647)
    return F.when(F.col(column).rlike(rf"^{prefix}[0-9]+\z"), digits.try_cast("bigint"))


def sale_fact_lines(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed CSV sales as rows of the sales fact, and (id, pos) of those that it cannot hold.

    ``SKU-00012`` is product 12 and ``store_3`` store 3.  Revenue is quantity
    times price, exact.
    """
    revenue = F.col("qty").cast("decimal(10,0)") * F.col("price")
    lines = sales.select("id", "pos", F.col("sale_date").alias("date_id"), _number_after("store", "store_").alias("store_id"),
                         _number_after("sku", "SKU-").alias("product_id"), "qty",
                         revenue.try_cast("decimal(18,2)").alias("revenue"))
    fits = F.col("store_id").isNotNull() & F.col("product_id").isNotNull() & F.col("revenue").isNotNull()
    return lines.where(fits).drop("id", "pos"), lines.where(~fits).select("id", "pos")


def load_csv_sales(wh: Warehouse, files: DataFrame, load_id: str) -> int:
    """Append the sales of files (id, data) whose text was not loaded before; returns how many lines.

    Of files with equal text the one with the smallest id is read; equal
    records within a file all count.  Records that are no valid sale, or that
    the fact cannot hold, go to ``staging.csv_quarantine``.

    A file counts as loaded once the load that read it has committed its
    lines.  A load that stops midway therefore leaves its files to the next
    one, under the same or another ``load_id``.  A finished ``load_id`` adds
    nothing when it runs again.
    """
    finished = wh.state(FACT)["runs"]
    if load_id in finished:
        return 0
    logs = wh.state(LOADED_FILES)["parts"]
    loaded = wh.read_parts(LOADED_FILES, [part for load, part in logs.items() if load in finished])
    texts = (files.where("data is not null").groupBy(F.sha2("data", 256).alias("sha256"))
             .agg(F.min("id").alias("id")))
    wh.append(LOADED_FILES, absent_from(texts, loaded, ["sha256"]), load_id)
    fresh = files.join(wh.read_load(LOADED_FILES, load_id).select("id"), "id", "left_semi")
    records = wh.materialize(split_csv_records(fresh), load_id)
    sales, invalid = validate_sale_records(records)
    lines, refused = sale_fact_lines(sales)
    wh.append(QUARANTINE, invalid.unionByName(records.join(refused, ["id", "pos"], "left_semi")), load_id)
    added = append_sales_with_members(wh, lines, load_id, run=load_id)
    wh.discard(load_id)
    return added
