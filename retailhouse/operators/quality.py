"""Integrity checks that run before a write.

Each check returns the problems it finds as a DataFrame, so a load can
refuse a batch, report it, or quarantine single lines.  The checks
aggregate first (one row per distinct key) and only then join to the
dimension, so a hot key costs one row in the join, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse import schemas
from retailhouse.operators.merge import absent_from


class ConstraintError(ValueError):
    """A batch breaks a key or a column limit and is refused whole."""


def check_primary_key(batch: DataFrame, keys: Sequence[str], target: DataFrame | None = None) -> DataFrame:
    """Key problems of a batch: one row per (key, reason) with n batch rows.

    reason 'null': a NULL key part; 'repeated': a key on two or more rows;
    'exists': a key already in the target.
    """
    keys = list(keys)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    counted = batch.select(*keys).groupBy(*keys).count()
    nulls = (counted.where(any_null).groupBy().agg(F.sum("count").alias("n"))
             .where(F.col("n").isNotNull())
             .select(*[F.lit(None).cast(batch.schema[k].dataType).alias(k) for k in keys],
                     F.lit("null").alias("reason"), "n"))
    keyed = counted.where(~any_null)
    repeated = keyed.where(F.col("count") > 1).select(*keys, F.lit("repeated").alias("reason"),
                                                      F.col("count").alias("n"))
    parts = [nulls, repeated]
    if target is not None:
        exists = keyed.join(target.select(*keys).distinct(), keys, "left_semi").select(
            *keys, F.lit("exists").alias("reason"), F.col("count").alias("n"))
        parts.append(exists)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(batch: DataFrame, constraints: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Orphan values of a batch: one row per (column, value) with n batch rows.

    ``constraints`` lists (batch column, dimension DataFrame, dimension key).
    NULL values pass.  Values are compared and reported as text (dates as
    yyyy-mm-dd), so that one pass over the batch serves all its keys.
    """
    pairs = F.array(*[F.struct(F.lit(column).alias("column"), F.col(column).cast("string").alias("value"))
                      for column, _, _ in constraints])
    values = (batch.select(F.explode(pairs).alias("pair")).select("pair.*").where("value is not null")
              .groupBy("column", "value").agg(F.count("*").alias("n")))
    keys = None
    for column, dim, dim_key in constraints:
        known = dim.select(F.lit(column).alias("column"), F.col(dim_key).cast("string").alias("value"))
        keys = known if keys is None else keys.unionByName(known)
    return absent_from(values, keys.where("value is not null"), ["column", "value"])


def missing_keys(batch: DataFrame, constraints: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """The orphan values of ``check_foreign_keys`` without their row counts: (column, value).

    Each column is made distinct by itself and in its own type, and only the
    orphans become text.  For a stored batch this reads one narrow column at
    a time; a batch that is yet to be computed would be computed per column.
    """
    out = None
    for column, dim, dim_key in constraints:
        used = batch.select(F.col(column).alias(dim_key)).where(F.col(dim_key).isNotNull()).distinct()
        missing = absent_from(used, dim, [dim_key]).select(F.lit(column).alias("column"),
                                                           F.col(dim_key).cast("string").alias("value"))
        out = missing if out is None else out.unionByName(missing)
    return out


def has_rows(df: DataFrame) -> bool:
    """True when the DataFrame holds at least one row (reads at most one)."""
    return len(df.limit(1).collect()) > 0


def conform_schema(batch: DataFrame, table: str) -> DataFrame:
    """Order and cast a batch to a table's columns, as an insert would.

    Omitted columns become NULL; a column the table lacks is an error.  A
    value that does not fit its column type (numeric overflow) and text
    longer than the table's limit fail the whole batch when it is
    returned, whatever the session's ANSI setting; text is never
    truncated.  The batch is checked before this returns, so that no later
    step can leave the check out.
    """
    target = schemas.schema(table)
    names = {f.name for f in target.fields}
    unknown = [c for c in batch.columns if c not in names]
    if unknown:
        raise ConstraintError(f"columns {unknown} do not exist in {table}")
    limits = schemas.MAX_LENGTHS.get(table, {})
    cols = []
    for field in target.fields:
        if field.name in batch.columns:
            source = F.col(field.name)
            converted = source.try_cast(field.dataType)
            c = F.when(source.isNotNull() & converted.isNull(),
                       F.raise_error(F.concat(F.lit(f"{table}.{field.name} does not fit {field.dataType.simpleString()}: "),
                                              source.cast("string")))).otherwise(converted)
        else:
            c = F.lit(None).cast(field.dataType)
        if field.name in limits:
            limit = limits[field.name]
            c = F.when(F.char_length(c) > limit,
                       F.raise_error(F.concat(F.lit(f"{table}.{field.name} longer than {limit}: "),
                                              F.substring(c, 1, 40)))
                       ).otherwise(c).cast(field.dataType)
        cols.append(c.alias(field.name))
    conformed = batch.select(cols)
    conformed.agg(*[F.count(c) for c in conformed.columns]).collect()  # reads every value
    return conformed
