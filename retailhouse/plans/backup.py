"""Backups of warehouse tables, each restorable as often as needed.

A backup folder holds, per table, its manifest with the parts it had and a copy of
each part's rows.  Parts never change once written, so a further backup into
the same folder copies only the parts that it does not hold yet, whatever
the size of the warehouse.  A restore brings back the manifest; parts that the
warehouse still has are used where they are, and lost ones are copied back.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.functions import rows_differ
from retailhouse.plans.concurrency import run_concurrently
from retailhouse.plans.warehouse import COMPRESSION, Warehouse


def back_up(wh: Warehouse, folder: str, tables: Iterable[str]) -> str:
    """Copy the tables' present rows to ``folder``; returns the path of the backup, which ``restore`` takes.

    The backup counts only once its manifests are written, after all copies.
    """
    folder = folder.rstrip("/")

    def save(table: str) -> dict:
        state = wh.state(table)
        for part in state["parts"].values():
            source = wh.folder(table, part)
            # a landed file may be exchanged under its name, so it is copied for every backup
            copy = uuid.uuid4().hex if "feed" in part else hashlib.sha256(source.encode()).hexdigest()[:32]
            target = f"{folder}/{table}/{copy}"
            if not wh.exists(f"{target}/_SUCCESS"):
                wh.read_parts(table, [part]).write.mode("overwrite").parquet(target, compression=COMPRESSION)
            part["copy"] = f"{table}/{copy}"
        return state

    states = run_concurrently([(table, lambda table=table: save(table)) for table in tables])
    backup = f"{folder}/{uuid.uuid4().hex}.json"
    wh.write_json(backup, states)
    return backup


def read(wh: Warehouse, backup: str, table: str) -> DataFrame:
    """The rows of a table as backed up."""
    root = backup.rsplit("/", 1)[0]
    copies = [f"{root}/{part['copy']}" for part in wh.read_json(backup)[table]["parts"].values()]
    if not copies:
        return wh.read_parts(table, [])
    return wh.spark.read.schema(schemas.schema(table)).parquet(*copies)


def restore(wh: Warehouse, backup: str, tables: Iterable[str] | None = None) -> None:
    """Make the tables (all of the backup by default) what they were; each switches at once.

    Rows that later loads added are no longer part of the tables, nor is the
    record of those loads, so they can be run again.  Ids given after the
    restore stay above every restored one.
    """
    root, saved = backup.rsplit("/", 1)[0], wh.read_json(backup)

    def bring_back(table: str) -> None:
        state, parts = saved[table], {}
        for name, part in state["parts"].items():
            if "folder" in part and wh.exists(wh.folder(table, part)):
                parts[name] = {key: value for key, value in part.items() if key != "copy"}
            else:
                copy = wh.spark.read.schema(schemas.schema(table)).parquet(f"{root}/{part['copy']}")
                parts[name] = wh.write(table, copy)
        wh.commit(table, lambda now: (now.clear(), now.update(state, parts=parts)))

    run_concurrently([(table, lambda table=table: bring_back(table)) for table in tables or saved])


def compare(one: DataFrame, other: DataFrame) -> tuple[int, int, int]:
    """The row counts of two tables, and their ``differing_rows``; equal tables are read once for all three."""
    marked = one.withColumn("__n", F.lit(1)).unionByName(other.withColumn("__n", F.lit(-1)))
    differ, *rows = marked.agg(rows_differ(one.columns, F.col("__n")), F.count_if(F.col("__n") == 1),
                               F.count_if(F.col("__n") == -1)).first()
    if not differ:
        return *rows, 0  # the usual case, found without moving the rows
    surplus = marked.groupBy(*one.columns).agg(F.abs(F.sum("__n")).alias("n"))
    return *rows, int(surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def differing_rows(one: DataFrame, other: DataFrame) -> int:
    """Rows, counted with repeats and with NULLs equal, that only one of two tables holds."""
    return compare(one, other)[2]
