"""Sales lines into the star schema, behind the dimension members they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailhouse.operators import dimensions
from retailhouse.plans.concurrency import run_concurrently
from retailhouse.plans.warehouse import Warehouse


def append_sales_with_members(wh: Warehouse, lines: DataFrame, part: str, **notes) -> int:
    """Append lines to ``dwh.fct_sales`` after the products, stores and days they name; returns how many.

    A key that its dimension lacks gets an 'Unknown' member, a missing day its
    calendar row; NULL keys add none, and known members never change.  The
    lines are stored once and unseen, then the members they need are added,
    and only then do the lines become visible.  The same ``part`` again finds
    its members present and puts its lines in place of the earlier attempt's,
    so nothing is lost or doubled wherever a run stopped.  One load at a time
    may write the dimensions.  ``notes`` are committed together with the lines.
    """
    written = wh.write("dwh.fct_sales", lines)
    stored = wh.read_parts("dwh.fct_sales", [written])
    members = {
        "dwh.dim_product": lambda dim: dimensions.unknown_products(dim, [stored]),
        "dwh.dim_store": lambda dim: dimensions.unknown_stores(dim, stored.where("store_id is not null")),
        "dwh.dim_date": lambda dim: dimensions.new_dates(dim, stored.select("date_id").where("date_id is not null")),
    }
    run_concurrently([(dim, lambda dim=dim, new=new: wh.append(dim, new(wh.read(dim))))
                      for dim, new in members.items()])
    wh.put("dwh.fct_sales", {part: written}, written=written["rows"], **notes)
    return written["rows"]
