"""Toxicity: a linear classifier over character n-grams, scaled by how much more often toxic texts hold them.

For every n-gram the naive Bayes log-count ratio tells in how many more toxic
than other texts it occurs, for their numbers.  A text is the set of its
n-grams, each counting with its ratio, and a logistic regression on these
values gives the score.  The ratios let rare but telling n-grams weigh much
from the start, so few labelled texts suffice.

Labels of every third document (by a hash of its id) are held out: they are
never learned from, and ``held_out`` marks those documents, so that the scores
of these show how good the classifier is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.llm.text import stored, text_or_empty

WIDTHS = (3, 4, 5, 6)
# Labelled texts to learn from at most, and n-grams that the model keeps at most.
TRAINING_ROWS = 20_000
KEPT_NGRAMS = 6_000
MIN_TEXTS = 3
TOXIC_FROM = 0.7
SMOOTHING = 1.0
SPREAD = np.uint64(0x9E3779B97F4A7C15)
PENALTY = 10.0
NEWTON_STEPS, GRADIENT_STEPS = 8, 15


def ngrams(text: str) -> list[np.ndarray]:
    """The hashes of a text's n-grams, one array for each width; letters lower-cased, all white space alike, ends marked."""
    letters = np.frombuffer((" " + " ".join(text.lower().split()) + " ").encode("utf-32-le"), np.uint32).astype(np.uint64)
    found, run = [], letters
    for width in range(2, min(max(WIDTHS), len(letters)) + 1):
        run = run[:len(letters) - width + 1] * SPREAD + letters[width - 1:]
        if width in WIDTHS:
            found.append((run + np.uint64(width)) * SPREAD)
    return found


@dataclass
class Model:
    hashes: np.ndarray    # sorted
    weights: np.ndarray   # of each n-gram's presence: its log-count ratio times its coefficient
    base: float           # log-odds of a text without any of them

    def __post_init__(self) -> None:
        self.starts = np.zeros(1 << 20, bool)
        self.starts[self.hashes >> np.uint64(44)] = True

    def places(self, text: str) -> np.ndarray:
        """Which of the model's n-grams a text holds."""
        # nearly all n-grams are foreign to the model and drop out by their first 20 bits
        known = [run[self.starts[run >> np.uint64(44)]] for run in ngrams(text)]
        found = np.unique(np.concatenate(known)) if known else self.hashes[:0]
        at = np.searchsorted(self.hashes, found)
        return at[self.hashes[np.minimum(at, len(self.hashes) - 1)] == found] if len(found) else at

    def score(self, text: str) -> float:
        """How likely the text is toxic, from 0 to 1."""
        return float(1 / (1 + np.exp(-(self.base + self.weights[self.places(text)].sum()))))


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document's label is kept for judging the classifier; a missing id counts as an empty one."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % 3 == 1


@F.pandas_udf(T.ArrayType(T.LongType()))
def _ngrams(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: np.unique(np.concatenate([*ngrams(text), np.zeros(0, np.uint64)])).view(np.int64))


def log_count_ratios(texts: DataFrame, kept: int = KEPT_NGRAMS) -> DataFrame:
    """The `kept` most telling n-grams of labelled texts and the ratio of each.

    ``texts`` has text and toxic.  How telling an n-gram is, is the gain in
    log-likelihood from counting it by label; one seen in fewer than MIN_TEXTS
    texts is left out.
    """
    toxic, others = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    counts = (texts.select("toxic", F.explode(_ngrams("text")).alias("hash")).groupBy("hash")
              .agg(F.sum("toxic").cast("double").alias("p"), F.sum(1 - F.col("toxic")).cast("double").alias("q"))
              .where(F.col("p") + F.col("q") >= MIN_TEXTS))

    def surprise(seen: Column, of: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (of * share))).otherwise(0.0)

    both, share = F.col("p") + F.col("q"), max(toxic or 0, 1) / max((toxic or 0) + (others or 0), 1)
    gain = surprise(F.col("p"), both, share) + surprise(F.col("q"), both, max(1 - share, 1e-9))
    ratio = (F.log((F.col("p") + SMOOTHING) / ((toxic or 0) + 2 * SMOOTHING))
             - F.log((F.col("q") + SMOOTHING) / ((others or 0) + 2 * SMOOTHING)))
    return counts.select("hash", ratio.alias("ratio"), gain.alias("gain")).orderBy(F.desc("gain"), "hash").limit(kept)


def regress(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Coefficients and base of a logistic regression on scaled presences, by Newton steps.

    ``rows`` lists which n-grams each text holds.  Both labels weigh the same
    in total, however rare toxic texts are.  Each step is solved by conjugate
    gradients, which need no matrix of all pairs of n-grams.
    """
    at, of = np.concatenate(rows), np.repeat(np.arange(len(rows), dtype=np.int32), [len(row) for row in rows])
    scale, share = ratios[at], labels.mean()
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    penalty = np.append(np.full(len(ratios), PENALTY), 1e-6)

    def odds(beta: np.ndarray) -> np.ndarray:
        return beta[-1] + np.bincount(of, scale * beta[at], len(rows))

    def back(miss: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(at, scale * miss[of], len(ratios)), miss.sum())

    beta = np.zeros(len(ratios) + 1)
    for _ in range(NEWTON_STEPS):
        p = 1 / (1 + np.exp(-odds(beta)))
        slope, curvature = back(weight * (p - labels)) + penalty * beta, weight * p * (1 - p) + 1e-9
        step, rest = np.zeros_like(beta), -slope
        towards, size = rest.copy(), rest @ rest
        for _ in range(GRADIENT_STEPS):
            if size <= 1e-8 * (slope @ slope):
                break
            bent = back(curvature * odds(towards)) + penalty * towards
            length = size / (towards @ bent)
            step, rest = step + length * towards, rest - length * bent
            towards, size = rest + (rest @ rest) / size * towards, rest @ rest
        beta = beta + step
    return beta[:-1], float(beta[-1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn from at most `rows` labelled documents that are not held out, chosen by a hash of their id.

    Labels without a value, or without a document, are ignored.  Without
    both toxic and other texts there is nothing to learn, and every text
    gets the score 0.
    """
    chosen = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().where(~held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    # at most `rows` pairs of numbers, so the broadcast is bounded
    texts = stored(docs.select("doc_id", text_or_empty("text").alias("text")).join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic"), "labelled")
    known = sorted((row.hash, row.ratio) for row in log_count_ratios(texts).collect())
    hashes = np.array([row[0] for row in known], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    model = Model(hashes[order], np.array([row[1] for row in known], float)[order], 0.0)

    @F.pandas_udf(T.BinaryType())  # packed numbers: lists of them would take ten times the driver's memory
    def places(batch: pd.Series) -> pd.Series:
        return batch.map(lambda text: model.places(text).astype(np.int32).tobytes())

    seen = texts.select("toxic", places("text").alias("places")).collect()
    toxic = np.array([row.toxic for row in seen], float)
    if not len(toxic) or toxic.min() == toxic.max():
        return Model(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    beta, base = regress([np.frombuffer(row.places, np.int32) for row in seen], toxic, model.weights)
    return Model(model.hashes, beta * model.weights, base)


def toxicity(text: Column | str, model: Model) -> Column:
    """The score of each whole text; a missing text counts as empty."""
    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score(text_or_empty(text))


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted (1 from a score of TOXIC_FROM on)."""
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", fit(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
