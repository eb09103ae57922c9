"""Key-based merges of a batch into a table's current state.

Plain Parquet has no ``MERGE``; each merge here returns the *next state* of
the target as a DataFrame, which the warehouse then writes (see
``plans.warehouse``).  All of them are joins and aggregates, never windows
over a whole table, so a hot key is handled by partial aggregation and
adaptive skew splitting instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.config import new_location
from retailhouse.functions import ts_literal


class DuplicateKeyError(ValueError):
    """A batch holds one key in two or more rows where that is not allowed."""


def one_row_per_key(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep exactly one row per key: the smallest by the other columns.

    A ``min`` over a struct is an ordinary aggregate, so it combines map-side
    and a key repeated millions of times never gathers in one task.
    """
    keys = list(keys)
    others = [c for c in batch.columns if c not in keys]
    if not others:
        return batch.distinct()
    picked = batch.groupBy(*keys).agg(F.min(F.struct(*others)).alias("__row"))
    return picked.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*batch.columns)


def absent_from(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``other`` (a NULL key never occurs).

    Written as a left join with a match marker rather than a left-anti
    join: the optimizer pushes an anti join below a preceding aggregate,
    which would send every raw row's key through the join instead of the
    aggregated distinct keys.  This form keeps "aggregate, then join".
    """
    keys = list(keys)
    marked = other.select(*keys).withColumn("__found", F.lit(True))
    return df.join(marked, keys, "left").where(F.col("__found").isNull()).drop("__found")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the target wins.

    Batch rows whose key is already in the target are dropped; of several
    batch rows with one new key, one is kept.  Returns the next state.
    """
    return target.unionByName(new_rows(target, batch, keys))


def new_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The batch rows ``insert_if_absent`` would add."""
    return absent_from(one_row_per_key(batch.select(*target.columns), keys), target, keys)


def repeated_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on two or more rows of the batch, with their counts."""
    return batch.groupBy(*keys).count().where(F.col("count") > 1)


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE``: the batch wins.

    Batch rows replace target rows with the same key, new keys are added,
    other target rows stay.  The caller must first make sure no key repeats
    in the batch (``require_unique``); the result is lazy.
    """
    keys = list(keys)
    batch = batch.select(*target.columns)
    return target.join(batch.select(*keys), keys, "left_anti").unionByName(batch)


def require_unique(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` when a key repeats in the batch."""
    dup = repeated_keys(batch, keys).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {[dup[0][k] for k in keys]} occurs {dup[0]['count']} times in the batch")


def stamp_load_time(batch: DataFrame, column: str, load_ts: dt.datetime, ntz: bool = True) -> DataFrame:
    """One timestamp, read once per load, shared by every row."""
    return batch.withColumn(column, ts_literal(load_ts, ntz=ntz))


def assign_ids(batch: DataFrame, id_col: str, start: int) -> DataFrame:
    """Number the batch ``start, start+1, ...`` without gaps, in parallel.

    The rows are first stored below the shared work folder, each with its
    partition and its position there.  Each partition is then offset by the
    row counts of the partitions before it.  Counting and numbering read the
    same stored columns, so no row is lost or numbered twice however the
    table is split when it is read again.  Only one count per partition
    reaches the driver.
    """
    path = new_location(batch.sparkSession, "numbered")
    (batch.withColumn("__part", F.spark_partition_id()).withColumn("__mono", F.monotonically_increasing_id())
     .write.parquet(path))
    tagged = batch.sparkSession.read.parquet(path)
    counts = sorted((r[0], r[1]) for r in tagged.groupBy("__part").count().collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return batch.withColumn(id_col, F.lit(None).cast("bigint")).select(id_col, *batch.columns)
    spark = batch.sparkSession
    offset_df = spark.createDataFrame(offsets, "__part int, __offset bigint")
    numbered = tagged.join(F.broadcast(offset_df), "__part").withColumn(
        id_col, F.lit(start) + F.col("__offset") + F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33))
    return numbered.select(id_col, *batch.columns)
