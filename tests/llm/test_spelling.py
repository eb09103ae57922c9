"""Spelling variants against a comparison of all words with all."""

from __future__ import annotations

import random
from collections import Counter

from retailhouse.llm import spelling
from tests.conftest import plan_of


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows):
    counts = Counter()
    for doc_id, text in rows:
        counts += spelling.runs_of("" if doc_id is None else str(doc_id), text or "")
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_neighbours_and_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(5, 8))) for _ in range(150)]
    words += ["a" * n for n in (6, 7, 38, 39, 40, 41, 42, 300)] + ["b" * 20 + "a" * 20, "b" * 20 + "a" * 21, "x" * 90 + "y", "x" * 91]
    rows = [(i if i % 9 else None, " ".join(rng.choices(words, [3 ** (k % 6) for k in range(len(words))], k=300)).upper().replace("É", "é"))
            for i in range(60)]
    rows += [(1, None), (2, ""), (3, "12 _ 34")] + [(4, ", ".join(words[150:] * 6))] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r.word: tuple(r)[1:] for r in spelling.variants(docs).collect()} == expected(rows)


def test_a_letter_is_missing_from_every_199th_word_of_a_document():
    found = Counter()
    for doc_id in range(4000):
        found += spelling.runs_of(str(doc_id), "Straßen")
    assert found["straßen"] + sum(n for w, n in found.items() if len(w) == 6) == 4000
    assert 5 < 4000 - found["straßen"] < 45


def test_chains_of_forms_end_at_the_last(spark):
    forms = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(11)], "word string, form string")
    assert {r.root for r in spelling.roots(forms).collect()} == {"w11"}
    assert spelling.roots(forms.limit(0)).collect() == []


def test_tables_of_words_are_not_broadcast(spark, monkeypatch):
    plans, stored = [], spelling.stored

    def noted(df, name):
        plans.append(plan_of(df))
        return stored(df, name)

    monkeypatch.setattr(spelling, "stored", noted)
    text = "garden " * 30 + "gardan " * 5 + "gardens " * 6 + ("x" * 45 + " ") * 5
    out = spelling.variants(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    assert not [plan for plan in [*plans, plan_of(out)] if "Broadcast" in plan]
    assert {(r.word, r.form) for r in out.collect()} >= {("gardan", "garden"), ("gardens", "garden"), ("garden", None)}
