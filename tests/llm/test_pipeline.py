"""The whole corpus pipeline on documents with odd rows."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_odd_rows_and_keeps_the_columns(spark, odd_docs, labels):
    folder = tempfile.mkdtemp(prefix="corpus-")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    docs, kept = odd_docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert docs.columns == odd_docs.columns
        kept[name] = {row.doc_id for row in docs.collect()}
    # missing, empty and short texts go; of the equal texts 1 and 2 and their near copy 3, the first stays
    assert not kept["quality_rules"] & {4, 5, 6, 7, 9, 11} and {1, 2, 3} <= kept["quality_rules"]
    assert kept["near_duplicates"] & {1, 2, 3} == {1} and kept["personal_data"] == kept["near_duplicates"]
    packed = corpus_pipeline.run(spark, folder)
    assert packed.where("sequence_id is null").isEmpty()
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == kept["mixing"]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
