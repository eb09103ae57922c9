"""Gapless numbers within groups, without putting a whole group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE = 5_000


def number_within(df: DataFrame, group: str, keys: list[str], name: str, largest_group: int) -> DataFrame:
    """Add `name`, which counts the rows of each non-null `group` from 0.

    Each group is cut into slices by a hash of `keys`; rows are numbered
    within their slice and moved on by the rows of the slices before it.  The
    given table is read twice, so it should be stored.
    """
    slices = largest_group // ROWS_PER_SLICE + 1
    keyed = df.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(slices)))
    counts = keyed.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).agg(F.count("*").alias("_n"))
    before = counts.select("_group", "_part", (F.sum("_n").over(Window.partitionBy("_group").orderBy("_part"))
                                               - F.col("_n")).alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*keys))
    return (keyed.withColumn("_place", place)
            .join(before, (F.col(group) == F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .select(*df.columns, (F.col("_before") + F.col("_place") - 1).alias(name)))
