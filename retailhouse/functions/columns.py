"""Scalar column helpers.

Every helper returns a Column built from Spark built-ins, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (U+0020) only.

    Tabs, other white space and inner spaces stay, as SQL ``TRIM`` does.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col)


def strip_white_space(col: Column | str) -> Column:
    """Remove all leading and trailing white space, Unicode spaces included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\s\p{Z}\x{0085}\x{FEFF}]+|[\s\p{Z}\x{0085}\x{FEFF}]+$", "")


def capitalize_first(col: Column | str) -> Column:
    """First character upper-cased, every other character lower-cased.

    ``men's CLOTHING`` gives ``Men's clothing``; ``initcap`` would raise every
    word instead.  NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def date_parts(date_col: Column | str) -> list[Column]:
    """Calendar year, month, ISO 8601 week and day of month of a date.

    Year and ISO week are not reconciled: 2024-12-30 is year 2024, week 1.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    return [F.year(d).alias("year"), F.month(d).alias("month"),
            F.weekofyear(d).alias("week"), F.dayofmonth(d).alias("day")]


def utc_day(ts_col: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def ts_literal(value: dt.datetime | str, ntz: bool = True) -> Column:
    """A timestamp literal that does not depend on the Python or session zone.

    Naive datetimes are wall-clock UTC.  ``ntz`` gives ``timestamp_ntz``,
    otherwise an instant (``timestamp``).
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if ntz:
        return F.lit(text).cast("timestamp_ntz")
    return F.lit(text + "+00:00").cast("timestamp")


def rows_differ(columns: Sequence[str], sign: Column) -> Column:
    """Aggregate: whether two sets of rows, marked by a ``sign`` of 1 and -1, differ; repeats count and NULLs are equal.

    Compares sums of two 64-bit hashes per row, so that rows need not be
    brought together.  Equal sets never differ; different ones pass as equal by a
    chance of about 1 in 2^128.
    """
    nulls = sum((F.col(c).isNull().cast("long") * 2 ** i for i, c in enumerate(columns)), F.lit(0))  # hashes skip NULLs
    differ = F.lit(False)
    for seed in ("first", "second"):
        row = F.xxhash64(F.lit(seed), nulls, *columns)
        for half in (F.shiftright(row, 32), F.shiftright(F.shiftleft(row, 32), 32)):  # sums of halves do not overflow
            differ = differ | (F.coalesce(F.sum(half * sign), F.lit(0)) != 0)
    return differ
