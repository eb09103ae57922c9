"""Properties on generated rows: idempotence, partition independence, unique ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailhouse import schemas
from retailhouse.operators import merge, staging
from tests.conftest import bag

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

sale = st.tuples(
    st.one_of(st.none(), st.datetimes(min_value=dt.datetime(2024, 1, 1), max_value=dt.datetime(2024, 1, 4))),
    st.one_of(st.none(), st.integers(1, 3)),
    st.one_of(st.none(), st.integers(1, 4)),
    st.one_of(st.none(), st.integers(-1, 3)),
    st.one_of(st.none(), st.sampled_from([Decimal("1.00"), Decimal("2.50"), Decimal("-1.00")])))

product = st.tuples(st.integers(1, 6), st.sampled_from(["a", "b", None]), st.sampled_from(["x", None]),
                    st.sampled_from(["Unknown", "B"]))


def rows_of(df):
    return bag(tuple(r) for r in df.collect())


@SETTINGS
@given(st.lists(sale, max_size=40), st.integers(1, 5))
def test_clean_sales_ignores_partitioning_and_repeats(spark, rows, parts):
    landed = rows + rows[:5]          # some lines landed twice
    raw = spark.createDataFrame(landed, schemas.TABLES["raw.sales_generated"])
    once = rows_of(staging.clean_sales(raw))
    assert once == rows_of(staging.clean_sales(raw.repartition(parts)))
    assert all(n == 1 for n in once.values())
    assert sum(once.values()) <= len(landed)
    assert sum(rows_of(staging.copy_sales(raw)).values()) == len(landed)


@SETTINGS
@given(st.lists(product, max_size=12), st.lists(product, max_size=12))
def test_insert_if_absent_is_idempotent_and_target_wins(spark, target_rows, batch_rows):
    layout = schemas.TABLES["dwh.dim_product"]
    target_rows = list({r[0]: r for r in target_rows}.values())
    target = spark.createDataFrame(target_rows, layout)
    batch = spark.createDataFrame(batch_rows, layout)
    once = merge.insert_if_absent(target, batch, ["product_id"])
    twice = merge.insert_if_absent(once, batch, ["product_id"])
    assert rows_of(once) == rows_of(twice)
    got = {r.product_id: tuple(r) for r in once.collect()}
    assert len(got) == once.count()
    for r in target_rows:
        assert got[r[0]] == r
    assert set(got) == {r[0] for r in target_rows} | {r[0] for r in batch_rows}


@SETTINGS
@given(st.lists(product, max_size=12), st.lists(product, max_size=12))
def test_upsert_is_idempotent_and_batch_wins(spark, target_rows, batch_rows):
    layout = schemas.TABLES["dwh.dim_product"]
    target = spark.createDataFrame(list({r[0]: r for r in target_rows}.values()), layout)
    batch_rows = list({r[0]: r for r in batch_rows}.values())
    batch = spark.createDataFrame(batch_rows, layout)
    once = merge.upsert(target, batch, ["product_id"])
    assert rows_of(merge.upsert(once, batch, ["product_id"])) == rows_of(once)
    got = {r.product_id: tuple(r) for r in once.collect()}
    for r in batch_rows:
        assert got[r[0]] == r


@SETTINGS
@given(st.integers(0, 300), st.integers(1, 9), st.integers(1, 10**12))
def test_assign_ids_unique_gapless_for_any_partitioning(spark, n, parts, start):
    df = spark.range(0, n, numPartitions=parts)
    ids = sorted(r.row_id for r in merge.assign_ids(df, "row_id", start).collect())
    assert ids == list(range(start, start + n))
