"""Quality rules: boosted trees over statistics of each document.

The trees are fitted on labelled documents and flattened into arrays, which
every task scores whole batches with.  More symbols, repeated lines,
repeated words or shouting can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.llm import boosting
from retailhouse.llm.boosting import Trees
from retailhouse.llm.text import text_or_empty

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "duplicate_lines", "repeated_words", "upper_case", "exclamations",
            "digits", "distinct_words", "words_per_line"]
# Features that may only count against a document.
FALLING = {FEATURES.index(name): -1
           for name in ("symbols", "duplicate_lines", "repeated_words", "upper_case", "exclamations")}
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TRAINING_ROWS = 20_000

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, quality double, kept boolean")


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs at least twice."""
    if len(words) < 4:
        return 0
    ids = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).astype(np.uint64)
    windows = (ids[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ ids[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ ids[2:]
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    found = count[place] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i:i + len(found)] |= found
    return int(covered.sum())


def statistics(text: str) -> tuple[list[int], list[float]]:
    """The counts of a text, and the features that the trees see."""
    raw = text.encode()
    words = raw.split()
    n = len(words)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    n_bytes = sum(map(len, words))
    counts = [n, len(text) - (len(raw) - n_bytes), len(raw) - len(raw.translate(None, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(words)]
    many = max(n, 1)
    letters = len(raw) - len(raw.translate(None, LETTERS))
    upper = len(raw) - len(raw.translate(None, UPPER))
    return counts, [np.log1p(n), counts[1] / many, counts[2] / many, counts[3] / max(len(lines), 1),
                    counts[4] / many, upper / max(letters, 1), raw.count(b"!") / many,
                    (len(raw) - len(raw.translate(None, b"0123456789"))) / many, len(set(words)) / many,
                    n / max(len(lines), 1)]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _features(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: statistics(text)[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most `rows` labelled documents, chosen by a hash of their id.

    Labels without a quality, or without a document, are ignored.  With
    nothing to learn from, only the fixed rules decide.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    # at most `rows` pairs of numbers, so the broadcast is bounded
    seen = (docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")
            .select("doc_id", _features("text").alias("features"), "quality").orderBy("doc_id", "quality").collect())
    table = np.array([row.features for row in seen], dtype=float).reshape(-1, len(FEATURES))
    return boosting.fit(table, np.array([row.quality for row in seen], dtype=float), monotone=FALLING)


def judge(text: Column | str, trees: Trees, min_quality: float = 0.5) -> Column:
    """Per text, a struct of its counts, whether it fails the fixed rules, its quality (0 to 1), and the verdict.

    A text fails the fixed rules with fewer than 50 words, or with more than
    half of its words in repeated three-word windows; so an empty or missing
    text always fails.  Other texts are kept if the trees give them at least
    `min_quality`.
    """
    @F.pandas_udf(RESULT)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [statistics(text) for text in texts]
            counts = np.array([x[0] for x in found], dtype=np.int64).reshape(-1, len(COUNTS))
            features = np.array([x[1] for x in found]).reshape(-1, len(FEATURES))
            out = pd.DataFrame(counts, columns=COUNTS)
            out["base_failed"] = ((out.n_words < MIN_WORDS)
                                  | (100 * out.n_repeat_words > MAX_REPEATED_PERCENT * out.n_words))
            out["quality"] = trees.probability(features)
            out["kept"] = ~out.base_failed & (out.quality >= min_quality)
            yield out

    return verdict(text_or_empty(text))


def quality_report(docs: DataFrame, trees: Trees) -> DataFrame:
    """One row per document: its id, counts, quality and verdict."""
    return docs.select("doc_id", judge("text", trees).alias("found")).select("doc_id", "found.*")


def keep_good(docs: DataFrame, trees: Trees) -> DataFrame:
    """The documents that pass, with all their columns."""
    return docs.where(judge("text", trees)["kept"])
