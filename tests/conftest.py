"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from retailhouse.config import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    os.environ.setdefault("TZ", "UTC")
    checkpoints = tempfile.mkdtemp(prefix="retailhouse-tests-")
    session = build_session("local[4]", app_name="retailhouse-tests",
                            extra={"spark.sql.shuffle.partitions": "8",
                                   "spark.checkpoint.dir": checkpoints,
                                   "spark.default.parallelism": "4"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_root, "odd")):
        path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the test data")
    return path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of the folder registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_rows(df, expected_rows, columns=None):
    got = bag(tuple(r) for r in df.collect())
    want = bag(expected_rows)
    if columns is not None:
        assert df.columns == list(columns)
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra {list(extra.items())[:5]} missing {list(missing.items())[:5]}"


def assert_matches_sql(df, data_dir: str, sql: str):
    rel = duck(data_dir).sql(sql)
    assert df.columns == list(rel.columns)
    assert_same_rows(df, rel.fetchall())


def plan_of(df) -> str:
    """The physical plan as it stands before the DataFrame runs."""
    return df._jdf.queryExecution().executedPlan().toString()
