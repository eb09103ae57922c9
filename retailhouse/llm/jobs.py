"""Runnable jobs: each takes (spark, data_dir), a folder with the tables `documents`, `labels` and `pages`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailhouse.llm import (
    fingerprints,
    infilling,
    main_text,
    mixing,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    quality_rules,
    sharding,
    spelling,
    token_counts,
    toxicity,
)


# Rows that a task hands to Python at once, in place of Spark's default.  Texts may be long, and a worker keeps the
# memory of its largest batch for all later stages.
BATCH_SETTING, SPARK_DEFAULT, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder; the session then sends texts to Python in small batches, unless it sets a size itself."""
    if spark.conf.get(BATCH_SETTING) == SPARK_DEFAULT:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names; executors read the same path."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def classify_by_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents read like trusted text of their language."""
    return perplexity.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract_pages(table(spark, data_dir, "pages"))


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and which one of each group to keep."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of fixed length."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of words and unigram tokens of every document."""
    return token_counts.token_counts(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, now and with one more shard."""
    return sharding.shard_documents(table(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.personal_data_report(table(spark, data_dir, "documents"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.fingerprint_edits(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with target weights takes from every document."""
    return mixing.mix_report(table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality statistics and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    return quality_rules.quality_report(docs, quality_rules.fit(docs, table(spark, data_dir, "labels")))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that never saw the held-out labels."""
    return toxicity.toxicity_report(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def group_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every frequent word with its near words and its usual form."""
    return spelling.variants(table(spark, data_dir, "documents"))


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into three parts with the middle at the end, and checked for exact restoration."""
    return infilling.infilling_report(table(spark, data_dir, "documents"))
