"""Landing of the day's fetches in the raw tables, each feed on its own.

The landed history is read where it lies and never copied: a landing only
adds its own rows beside it.  What cannot be landed (a payload that does not
parse, a drawn row whose product its fetch does not list) goes to a
quarantine table.  Both writes carry the load's id, so a repeated landing
replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.operators import feeds
from retailhouse.operators.merge import new_rows
from retailhouse.plans.concurrency import run_concurrently
from retailhouse.plans.loads import finish_report, run_step
from retailhouse.plans.warehouse import Warehouse
from retailhouse.sources import payloads


def _land_drawn(wh: Warehouse, table: str, draws: str, complete: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                load_id: str) -> int:
    """Drawn rows completed from their own catalog fetch; the ids of the others go to ``raw.draw_quarantine``."""
    feed, listed = table.split(".")[1], f"listed-{table}-{load_id}"
    elements, _ = payloads.parse_catalog(wh.read("raw.api_payloads"))
    rows, rejected = complete(wh.materialize(feeds.with_listing(wh.read(draws), elements), listed))
    wh.append("raw.draw_quarantine", rejected.select(F.lit(feed).alias("feed"), F.col(rejected.columns[0]).alias("id")),
              f"{feed}-{load_id}")
    written = wh.append(table, rows, load_id)
    wh.discard(listed)
    return written


def land_sales(wh: Warehouse, load_id: str) -> int:
    """Drawn sale lines, priced."""
    return _land_drawn(wh, "raw.sales_generated", "raw.sale_draws", feeds.price_sales, load_id)


def land_competitors(wh: Warehouse, load_id: str) -> int:
    """Drawn competitor quotes, priced."""
    return _land_drawn(wh, "raw.competitors_api", "raw.quote_draws", feeds.price_competitor_quotes, load_id)


def land_promotions(wh: Warehouse, load_id: str) -> int:
    """Promotion plans with dates, titles and new ids."""
    first_id = wh.next_id("raw.promotions_api", load_id)
    return _land_drawn(wh, "raw.promotions_api", "raw.promotion_plans",
                       lambda listed: feeds.build_promotions(listed, first_id), load_id)


def land_rates(wh: Warehouse, load_id: str) -> int:
    """USD, EUR and GBP of every rates payload that parses and holds all three."""
    rows, quarantine = payloads.extract_rates(wh.read("raw.api_payloads"))
    wh.append("raw.payload_quarantine", quarantine, f"rates-{load_id}")
    return wh.append("raw.currency_rates", rows.select("date", "currency", "rate"), load_id)


def land_catalog(wh: Warehouse, load_id: str) -> int:
    """Products of the catalog payloads that the raw catalog lacks."""
    rows, quarantine = payloads.parse_catalog(wh.read("raw.api_payloads"))
    wh.append("raw.payload_quarantine", quarantine, f"catalog-{load_id}")
    known = wh.read_other_loads("raw.products_catalog", load_id)
    return wh.append("raw.products_catalog", new_rows(known, payloads.build_products(rows, "Unknown"), ["product_id"]),
                     load_id)


# Feed -> (raw table it adds to, its landing).
FEEDS: dict[str, tuple[str, Callable[[Warehouse, str], int]]] = {
    "sales": ("raw.sales_generated", land_sales),
    "competitors": ("raw.competitors_api", land_competitors),
    "rates": ("raw.currency_rates", land_rates),
    "catalog": ("raw.products_catalog", land_catalog),
    "promotions": ("raw.promotions_api", land_promotions),
}


def land_feed(wh: Warehouse, feed: str, load_id: str) -> tuple[str, int]:
    """Land one feed; returns its raw table and the rows added."""
    table, land = FEEDS[feed]
    return table, land(wh, load_id)


def land_feeds(wh: Warehouse, load_id: str, strict: bool = False) -> DataFrame:
    """Land all five feeds; report ``table, rows_written, status`` per raw table.

    A feed that fails leaves its table as it was and stops no other.
    ``strict`` raises an error that is no fault of the data, after all feeds
    were tried.
    """
    unexpected: list[Exception] = []
    attempt = partial(run_step, unexpected)
    done = run_concurrently([(table, lambda table=table, land=land: attempt(table, lambda: land(wh, load_id)))
                             for table, land in FEEDS.values()])
    return finish_report(wh, [(table.split(".")[1],) + done[table] for table, _ in FEEDS.values()], unexpected, strict)
