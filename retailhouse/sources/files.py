"""Land whole files as rows of text.

Spark's file formats (``text``, ``binaryFile``) skip zero-length files, but
an empty landed file must still give a row, so files are read with the
``landing_folder`` data source (``sources.landing``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailhouse.functions import ts_literal
from retailhouse.operators.merge import assign_ids


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of the folder: (path, data, size) with the text unchanged.

    Line endings and a byte-order mark are kept; text is decoded as UTF-8.
    """
    from retailhouse.sources.landing import register

    register(spark)
    return spark.read.format("landing_folder").load(folder)


def land_files(files: DataFrame, source: str | None, load_ts: dt.datetime, first_id: int) -> DataFrame:
    """Rows for the raw landing table: new id, source tag, text, load time.

    No deduplication: equal texts give separate rows.  ``files`` has a
    ``data`` column (and optionally ``source``, used when ``source`` is None).
    """
    src = F.lit(source).cast("string") if source is not None else F.col("source")
    rows = files.select(src.alias("source"), F.col("data"), ts_literal(load_ts, ntz=False).alias("created_at"))
    return assign_ids(rows, "id", first_id).select("id", "source", "data", "created_at")
