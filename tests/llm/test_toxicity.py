"""The toxicity classifier on labels it never saw."""

from __future__ import annotations

import random
import zlib

from retailhouse.llm import toxicity
from tests.llm.conftest import prose

# Made-up insults for the test.
INSULTS = ["blockhead", "nitwit", "dunce"]


def documents(spark, n=240):
    rng, docs, labels = random.Random(3), [], []
    for i in range(n):
        words, toxic = prose(i, 40 + 7 * (i % 60)).split(" "), i % 3 == 0
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return (spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
            spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_texts_are_told_apart(spark):
    docs, labels = documents(spark)
    found = toxicity.toxicity_report(docs, labels).join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    unseen = [r for r in found if r.held_out]
    assert len(found) == 240 and len(unseen) > 50
    assert all(r.predicted == r.toxic for r in unseen)


def test_held_out_labels_change_no_score(spark):
    docs, labels = documents(spark, 120)
    flipped = labels.selectExpr("doc_id", "CASE WHEN crc32(string(doc_id)) % 3 = 1 THEN 1 - toxic ELSE toxic END AS toxic")
    scores = [{r.doc_id: round(r.score, 6) for r in toxicity.toxicity_report(docs, x).collect()} for x in (labels, flipped)]
    assert scores[0] == scores[1]


def test_without_both_labels_nothing_is_toxic(spark, odd_docs):
    for rows in ([], [(100, 1), (102, 1)], [(100, None)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        found = toxicity.toxicity_report(odd_docs, labels).collect()
        assert len(found) == odd_docs.count() and all(r.score == 0 and r.predicted == 0 for r in found)
