from __future__ import annotations

import random

import numpy as np

from retailhouse.llm import near_duplicates
from retailhouse.llm.components import connected_components
from retailhouse.llm.text import shingles


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_components(rows):
    sets = {doc_id: word_sets(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    return component, sets


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    rows = [(1, None), (2, ""), (3, "Only Three words"), (4, "only three WORDS"), (5, "only three words more")]
    for family in range(12):
        words = [f"f{family}x{rng.randrange(400)}" for _ in range(rng.choice([12, 80, 300]))]
        rows += [(100 * family + 10 + i, edited(rng, words, rng.randrange(0, max(2, len(words) // 18))))
                 for i in range(12)]
    rng.shuffle(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    component, sets = expected_components(rows)
    assert {r.doc_id: r.component_id for r in found} == component
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.component_id == r.doc_id) for r in found)


def test_members_too_far_from_their_family_still_find_each_other(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = [(i, edited(rng, words, rng.randrange(4, 14))) for i in range(40)]
    for branch in range(6):        # copies of a distant copy, and shortened ones, are alike among themselves
        distant = edited(rng, words, 12).split()
        rows += [(100 + 10 * branch + i, edited(rng, distant, 3)) for i in range(3)]
        rows += [(200 + 10 * branch + i, " ".join(words[20 * branch:20 * branch + 170 + 9 * i])) for i in range(3)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    component, _ = expected_components(rows)
    assert len(set(component.values())) > 5
    assert {r.doc_id: r.component_id for r in found} == component


def test_a_chain_of_edits_is_one_group_though_its_ends_differ(spark):
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(40):
        rows.append((i, " ".join(words)))
        words[10 * i:10 * i + 6] = [f"n{i}x{j}" for j in range(6)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0}


def test_estimates_are_near_the_true_similarity():
    rng = np.random.default_rng(5)
    for shared, left, right in [(900, 50, 50), (600, 100, 300), (300, 500, 20), (0, 400, 400)]:
        values = rng.integers(0, 2 ** 63, shared + left + right).astype(np.uint64)
        one, two = values[:shared + left], np.concatenate([values[:shared], values[shared + left:]])
        a, b = near_duplicates.registers([one, two])
        found = near_duplicates.estimate(a[None], b[None], np.array([len(one)]), np.array([len(two)]))[0]
        assert abs(found - shared / len(values)) < 0.15


def test_registers_of_a_union_are_the_larger_ones():
    one, two = shingles("a b c d e f g h"), shingles("c d e f g h i j k")
    union = near_duplicates.registers([np.union1d(one, two)])[0]
    assert (union == np.maximum(*near_duplicates.registers([one, two]))).all()


def test_connected_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(200, 201), (7, 7), (300, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {**{i: 0 for i in range(61)}, 200: 200, 201: 200}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text, "a"), (2, text, "b"), (2, "another text", "c"), (3, text + " x", "d"), (4, "own words", "e"),
            (4, "own words", "e"), (5, None, "f"), (6, "", "g"), (None, text, "h"), (None, None, "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.kept for r in kept.collect()) == ["a", "e", "f", "g", "h", "i"]
