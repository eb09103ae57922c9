"""The load pipelines: daily refresh, daily warehouse load and full load.

Each pipeline runs the operators in order against a ``Warehouse`` and
returns a report with one row per written table: ``table, rows_written,
status``.  Status is 'ok', 'refused' (a foreign-key orphan refused the
batch whole), 'failed' (another error) or 'skipped' (a dimension it needs
was not written).  A refused, failed or skipped table is left unchanged.

The full load is resumable.  Each write commits, together with its rows,
that the run has written the table; the run's id derives from its load time.
Running it again with the same load time skips those tables and does the
others, so the warehouse ends as after one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.operators import dimensions as dims
from retailhouse.operators import facts, staging
from retailhouse.operators.merge import DuplicateKeyError, new_rows, require_unique, upsert
from retailhouse.operators.quality import ConstraintError, has_rows
from retailhouse.plans.concurrency import run_concurrently
from retailhouse.plans.warehouse import WHOLE, Warehouse, load_id_of

log = logging.getLogger(__name__)

REPORT_SCHEMA = "table string, rows_written bigint, status string"

# Staging table -> (raw feed, daily cleaning, full-load copy).
STAGING_STEPS = {
    "sales_stg": ("raw.sales_generated", staging.clean_sales, staging.copy_sales),
    "competitors_stg": ("raw.competitors_api", staging.clean_competitor_prices, staging.copy_competitor_prices),
    "currency_stg": ("raw.currency_rates", staging.clean_currency_rates, staging.copy_currency_rates),
    "products_stg": ("raw.products_catalog", staging.clean_products, staging.copy_products),
    "promotions_stg": ("raw.promotions_api", staging.clean_promotions, staging.copy_promotions),
}


class LoadInterrupted(RuntimeError):
    """Raised by a step hook to stop a load part-way; the load can be resumed."""


class Refused(Exception):
    """A batch holds a foreign key missing from its dimension."""


Hook = Callable[[str, str], None]


def report(spark: SparkSession, rows: list[tuple[str, int, str]]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def is_data_fault(error: Exception) -> bool:
    """Whether a step failed because of its rows: a NULL or repeated key, or a value its column refuses."""
    return isinstance(error, (DuplicateKeyError, ConstraintError)) or "USER_RAISED_EXCEPTION" in str(error)


def run_step(unexpected: list[Exception], name: str, fn: Callable[[], int]) -> tuple[int, str]:
    """Run one step; map its outcome to (rows_written, status), and remember errors that are no fault of the data."""
    try:
        return int(fn()), "ok"
    except LoadInterrupted:
        raise
    except Refused as e:
        log.warning("%s refused: %s", name, e)
        return 0, "refused"
    except Exception as e:  # a failed table must not stop the others
        log.warning("%s failed: %s", name, e)
        if not is_data_fault(e):
            unexpected.append(e)
        return 0, "failed"


# -- daily path ---------------------------------------------------------------
def finish_report(wh: Warehouse, rows: list[tuple[str, int, str]], unexpected: list[Exception], strict: bool) -> DataFrame:
    """The report; a strict caller gets the first unexpected error instead."""
    if strict and unexpected:
        raise unexpected[0]
    return report(wh.spark, rows)


def refresh_staging(wh: Warehouse, strict: bool = False) -> DataFrame:
    """Rebuild the five staging tables from all raw rows, cleaned and deduplicated.

    Each table is emptied and refilled, so an empty feed leaves it empty.
    Staging never reads itself, so a failed write is repaired by running
    the refresh again.  ``strict`` raises an error that is no fault of the
    data, after all tables were tried.
    """
    unexpected: list[Exception] = []
    attempt = partial(run_step, unexpected)
    done = run_concurrently([
        (table, lambda raw=raw, clean=clean, table=table: attempt(table, lambda: wh.replace(
            f"staging.{table}", clean(wh.read(raw)))))
        for table, (raw, clean, _copy) in STAGING_STEPS.items()])
    return finish_report(wh, [(table,) + done[table] for table in STAGING_STEPS], unexpected, strict)


DAILY_TABLES = ["dim_product", "dim_date", "fct_sales", "fct_sales_history", "fct_competitors", "fct_currency",
                "fct_promotions"]


def daily_run(wh: Warehouse, load_ts: dt.datetime, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """The daily chain: rebuild staging, and load the warehouse only if all five staging tables succeeded.

    Returns both reports.  Otherwise the warehouse tables are 'skipped' and
    stay as they are.
    """
    staged = refresh_staging(wh, strict)
    if any(row.status != "ok" for row in staged.collect()):
        return staged, report(wh.spark, [(table, 0, "skipped") for table in DAILY_TABLES])
    return staged, load_warehouse(wh, load_ts, strict=strict)


class OrphanCheck:
    """A foreign-key check evaluated at most once, however many facts share it."""

    def __init__(self, orphans: DataFrame):
        self.orphans = orphans
        self._found: bool | None = None
        self._lock = threading.Lock()

    def found(self) -> bool:
        with self._lock:
            if self._found is None:
                self._found = has_rows(self.orphans)
            return self._found


# How a load writes the sales, competitor and currency facts: 'append' adds
# this load's rows to earlier loads' rows; 'replace' keeps only this load's.
# The sales history always appends.
FACT_MODES = ("append", "replace")
APPENDED_FACTS = ["fct_sales", "fct_sales_history", "fct_competitors", "fct_currency"]


def _append_fact(wh: Warehouse, table: str, orphans: OrphanCheck | DataFrame, rows: Callable[[], DataFrame],
                 load_id: str, hook: Hook | None = None, mode: str = "append", **notes) -> int:
    """Check a batch's keys, then write it; ``rows`` is built only for a batch that is not refused."""
    if isinstance(orphans, DataFrame):
        orphans = OrphanCheck(orphans)
    if orphans.found():
        raise Refused(f"{table} holds keys missing from their dimensions")
    return wh.append(table, rows(), load_id, hook, whole=mode == "replace", **notes)


def _keys_in_target(batch: DataFrame, target: DataFrame, key: str) -> int:
    """Batch rows whose key the target holds; raises if a key repeats in the batch.

    One aggregate job answers both questions.
    """
    known = target.select(key).distinct().withColumn("__known", F.lit(1))
    per_key = batch.groupBy(key).count().join(known, key, "left")
    top, updated = per_key.agg(F.max("count"), F.coalesce(F.sum(F.when(F.col("__known") == 1, F.col("count"))),
                                                          F.lit(0))).collect()[0]
    if top is not None and top > 1:
        raise DuplicateKeyError(f"a {key} occurs {top} times in the batch")
    return int(updated)


class StagedFacts:
    """The append-only facts of the present staging: their key checks and their rows.

    Both sales facts load the same batch, so its keys are checked once.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.sales, self.competitors, self.currency = (
            wh.read(f"staging.{t}") for t in ("sales_stg", "competitors_stg", "currency_stg"))
        self.products = wh.read("dwh.dim_product")
        dates, stores = wh.read("dwh.dim_date"), wh.read("dwh.dim_store")
        sales_orphans = OrphanCheck(facts.sales_orphans(self.sales, dates, stores, self.products))
        self.orphans = {
            "fct_sales": sales_orphans,
            "fct_sales_history": sales_orphans,
            "fct_competitors": OrphanCheck(facts.competitor_orphans(self.competitors, dates, self.products)),
            "fct_currency": OrphanCheck(facts.currency_orphans(self.currency, dates)),
        }

    def rows(self, fact: str, load_ts: dt.datetime) -> DataFrame:
        if fact == "fct_sales":
            return facts.sales_fact_rows(self.sales)
        if fact == "fct_sales_history":
            first = self.wh.next_id("dwh.fct_sales_history", load_id_of(load_ts))
            return facts.sales_history_rows(self.sales, load_ts, first)
        return (facts.competitor_fact_rows(self.competitors) if fact == "fct_competitors"
                else facts.currency_fact_rows(self.currency))

    def append(self, fact: str, load_ts: dt.datetime, hook: Hook | None = None, mode: str = "append", **notes) -> int:
        return _append_fact(self.wh, f"dwh.{fact}", self.orphans[fact], lambda: self.rows(fact, load_ts),
                            load_id_of(load_ts), hook, "append" if fact == "fct_sales_history" else mode, **notes)


def load_warehouse(wh: Warehouse, load_ts: dt.datetime, infer_members: bool = False,
                   fact_mode: str = "append", strict: bool = False) -> DataFrame:
    """Daily staging-to-warehouse load.

    Step 1 inserts new products and new sale dates (existing members win).
    Step 2 loads each fact on its own: the four append-only facts and the
    insert-only promotions, each refused whole on an orphan key.
    ``infer_members`` also adds placeholder products, stores and dates for
    keys the staged facts use, so that nothing is refused.  ``fact_mode``
    'replace' makes the sales, competitor and currency facts hold only this
    load's rows instead of adding them to earlier loads'.
    """
    if fact_mode not in FACT_MODES:
        raise ValueError(f"fact_mode must be one of {FACT_MODES}")
    unexpected: list[Exception] = []
    attempt = partial(run_step, unexpected)

    def read(*tables: str) -> list[DataFrame]:
        return [wh.read(f"staging.{t}") for t in tables]

    def add(dim: str, members: Callable[[DataFrame], DataFrame]) -> tuple[str, Callable[[], tuple[int, str]]]:
        """A step that adds the members a dimension lacks; a repeated step finds nothing left to add."""
        return dim, lambda: attempt(dim, lambda: wh.append(f"dwh.{dim}", members(wh.read(f"dwh.{dim}"))))

    step1 = run_concurrently([
        add("dim_product", lambda dim: new_rows(dim, read("products_stg")[0], ["product_id"])),
        add("dim_date", lambda dim: dims.new_dates(dim, dims.sale_dates(read("sales_stg")[0]))),
    ])
    rows = [("dim_product",) + step1["dim_product"], ("dim_date",) + step1["dim_date"]]
    dims_ok = all(status == "ok" for _, status in step1.values())
    if infer_members and dims_ok:
        run_concurrently([
            add("dim_product", lambda dim: dims.unknown_products(
                dim, read("sales_stg", "competitors_stg", "promotions_stg"))),
            add("dim_store", lambda dim: dims.unknown_stores(dim, read("sales_stg")[0])),
            add("dim_date", lambda dim: dims.new_dates(dim, dims.used_dates(
                *read("sales_stg", "competitors_stg", "currency_stg", "promotions_stg")))),
        ])
    fact_tables = [*APPENDED_FACTS, "fct_promotions"]
    if not dims_ok:
        return finish_report(wh, rows + [(t, 0, "skipped") for t in fact_tables], unexpected, strict)
    staged = StagedFacts(wh)

    def insert_promotions() -> int:
        new = facts.promotions_to_insert(wh.read("dwh.fct_promotions"), wh.read("staging.promotions_stg"))
        if has_rows(facts.promotion_orphans(new, staged.products)):
            raise Refused("new promotions name unknown products")
        return wh.append("dwh.fct_promotions", new)

    loaded = run_concurrently([
        *[(fact, lambda fact=fact: attempt(fact, lambda: staged.append(fact, load_ts, mode=fact_mode)))
          for fact in APPENDED_FACTS],
        ("fct_promotions", lambda: attempt("fct_promotions", insert_promotions)),
    ])
    return finish_report(wh, rows + [(t,) + loaded[t] for t in fact_tables], unexpected, strict)


REBUILT_FACTS = ["fct_sales", "fct_competitors", "fct_currency"]


def rebuild_facts(wh: Warehouse, load_ts: dt.datetime, strict: bool = False) -> DataFrame:
    """Replace the facts that every repeated load adds to by one copy of the present staging.

    Each fact is checked against its dimensions and written first, and then
    switched at once: whenever the job stops, a fact holds its old rows or
    its new ones, and a second run gives the same rows.  An orphan key refuses
    a fact and another error fails it; both leave its old rows.  Returns
    ``table, rows_before, rows_after, status``.
    """
    unexpected: list[Exception] = []
    staged = StagedFacts(wh)
    before = {fact: wh.rows(f"dwh.{fact}") for fact in REBUILT_FACTS}
    done = run_concurrently([
        (fact, lambda fact=fact: run_step(unexpected, fact, lambda: staged.append(fact, load_ts, mode="replace")))
        for fact in REBUILT_FACTS])
    if strict and unexpected:
        raise unexpected[0]
    rows = [(fact, before[fact], wh.rows(f"dwh.{fact}"), done[fact][1]) for fact in REBUILT_FACTS]
    return wh.spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint, status string")


# -- full load ----------------------------------------------------------------
FULL_LOAD_TABLES = [*STAGING_STEPS, "dim_product", "dim_store", "dim_date", *APPENDED_FACTS, "fct_promotions"]

# What each step needs written before it may run.
STEP_NEEDS = {
    "dim_product": tuple(STAGING_STEPS),
    "dim_store": ("sales_stg",),
    "dim_date": ("sales_stg", "competitors_stg", "currency_stg", "promotions_stg"),
    "fct_sales": ("sales_stg", "dim_product", "dim_store", "dim_date"),
    "fct_sales_history": ("sales_stg", "dim_product", "dim_store", "dim_date"),
    "fct_competitors": ("competitors_stg", "dim_product", "dim_store", "dim_date"),
    "fct_currency": ("currency_stg", "dim_date"),
    "fct_promotions": ("promotions_stg", "dim_product", "dim_date"),
}


def full_load(wh: Warehouse, load_ts: dt.datetime, hook: Hook | None = None, fact_mode: str = "append",
              strict: bool = False, only: Iterable[str] = FULL_LOAD_TABLES) -> DataFrame:
    """Manual full load: raw copied to staging, dimensions upserted and inferred, facts loaded.

    Staging is replaced by uncleaned copies; ``dim_product`` is upserted
    from the catalog and then given placeholders for every product the
    feeds use, as one step; placeholder stores and every date the feeds use
    are added; then four facts are appended and promotions upserted.
    ``rows_written`` counts rows inserted plus rows updated.

    Calling it again with the same ``load_ts`` resumes an interrupted run.
    ``hook(step, phase)`` is called at phase 'start' of each step and at
    'before_publish' of each write; raising ``LoadInterrupted`` from it stops
    the load there.  ``fact_mode`` is as in ``load_warehouse``.  A step whose
    needs were not written is skipped, and a resumed run makes up for it.  ``only`` names the tables that the caller reads: other
    steps run only if these need them.
    """
    if fact_mode not in FACT_MODES:
        raise ValueError(f"fact_mode must be one of {FACT_MODES}")
    run = f"full-{load_id_of(load_ts)}"
    results: dict[str, tuple[int, str]] = {}
    unexpected: list[Exception] = []
    wanted: set[str] = set()
    for name in reversed(FULL_LOAD_TABLES):
        if name in only or any(name in STEP_NEEDS.get(user, ()) for user in wanted):
            wanted.add(name)

    def step(name: str, fn: Callable[[], int]) -> tuple[str, Callable[[], None]]:
        def take() -> None:
            if name not in wanted:
                return
            written = wh.done(f"{'staging' if name in STAGING_STEPS else 'dwh'}.{name}", run)
            if written is not None:
                results[name] = (written, "ok")
            elif any(results[need][1] != "ok" for need in STEP_NEEDS.get(name, ())):
                results[name] = (0, "skipped")
            else:
                if hook is not None:
                    hook(name, "start")
                results[name] = run_step(unexpected, name, fn)
        return name, take

    def read(*tables: str) -> list[DataFrame]:
        return [wh.read(f"staging.{t}") for t in tables]

    def put_whole(table: str, rows: DataFrame, written: Callable[[int], int]) -> int:
        """Replace a table; ``written`` turns its new row count into the rows inserted plus updated."""
        part = wh.write(table, rows)
        if hook is not None:
            hook(table, "before_publish")
        n = written(part["rows"])
        wh.put(table, {WHOLE: part}, whole=True, run=run, written=n)
        return n

    def product_step() -> int:
        current, (batch,) = wh.read("dwh.dim_product"), read("products_stg")
        before, batch = wh.rows("dwh.dim_product"), batch.distinct()
        updated = _keys_in_target(batch, current, "product_id")
        rows = dims.dim_product_infer(upsert(current, batch, ["product_id"]),
                                      read("sales_stg", "competitors_stg", "promotions_stg"))
        return put_whole("dwh.dim_product", rows, lambda after: after - before + updated)

    def upsert_promotions() -> int:
        (batch,) = read("promotions_stg")
        require_unique(batch, ["promo_id"])
        if has_rows(facts.promotion_orphans(batch, wh.read("dwh.dim_product"))):
            raise Refused("promotions name unknown products")
        return put_whole("dwh.fct_promotions", facts.promotions_upserted(wh.read("dwh.fct_promotions"), batch),
                         lambda _: wh.rows("staging.promotions_stg"))

    run_concurrently([
        step(table, lambda raw=raw, copy=copy, table=table: wh.replace(
            f"staging.{table}", copy(wh.read(raw)), hook, run=run))
        for table, (raw, _clean, copy) in STAGING_STEPS.items()])
    run_concurrently([
        step("dim_product", product_step),
        step("dim_store", lambda: wh.append("dwh.dim_store", dims.unknown_stores(
            wh.read("dwh.dim_store"), *read("sales_stg")), None, hook, run=run)),
        step("dim_date", lambda: wh.append("dwh.dim_date", dims.new_dates(wh.read("dwh.dim_date"), dims.used_dates(
            *read("sales_stg", "competitors_stg", "currency_stg", "promotions_stg"))), None, hook, run=run)),
    ])
    staged = StagedFacts(wh)
    run_concurrently([
        *[step(fact, lambda fact=fact: staged.append(fact, load_ts, hook, fact_mode, run=run)) for fact in APPENDED_FACTS],
        step("fct_promotions", upsert_promotions),
    ])
    return finish_report(wh, [(t,) + results[t] for t in FULL_LOAD_TABLES if t in wanted], unexpected, strict)


WAREHOUSE_TABLES = ["dim_product", "dim_store", "dim_date", *APPENDED_FACTS, "fct_promotions"]


def table_sizes(wh: Warehouse) -> DataFrame:
    """Row count of each warehouse table: (table, row_count)."""
    rows = [(t, wh.count(f"dwh.{t}")) for t in WAREHOUSE_TABLES]
    return wh.spark.createDataFrame(rows, "table string, row_count bigint")


def prepare_warehouse(spark: SparkSession, location: str, feeds: str) -> Warehouse:
    """A new warehouse over a feeds folder, holding the folder's prior dimension and promotion state."""
    wh = Warehouse(spark, location, feeds)
    wh.attach(["dwh.dim_product", "dwh.dim_store", "dwh.dim_date", "dwh.fct_promotions"])
    return wh


__all__ = ["DuplicateKeyError", "LoadInterrupted", "Refused", "full_load", "load_warehouse", "prepare_warehouse",
           "refresh_staging", "table_sizes"]
