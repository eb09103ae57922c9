"""Small document tables with the odd rows that real corpora hold."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up sentences over a small vocabulary, some lines long."""
    rng = random.Random(seed)
    vocabulary = ["river", "stone", "garden", "walks", "quiet", "green", "the", "a", "of", "morning", "light", "été",
                  "birds", "sing", "over", "old", "town", "market", "people", "talk"]
    out = []
    for i in range(words):
        word = rng.choice(vocabulary)
        out.append(word + (".\n" if i % 40 == 39 else ". " if i % 11 == 10 else " "))
    return "".join(out).strip()


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    base = prose(1, 200)
    rows = [(1, base, "en", "web", 0), (2, base, "en", "web", 0), (3, base.replace("river", "brook", 1), "en", "news", 0),
            (4, None, None, None, None), (5, "", "en", "web", 0), (6, " \n\t ", "en", None, 3), (7, "One", "de", "news", 3),
            (8, prose(2, 30_000), "fr", "web", None), (9, "x" * 100_000, "en", "web", 9), (10, "7 " * 20_000, None, "web", 1),
            (11, "a   b\n \nc  <|endoftext|> d e f", "en", "news", 1)]
    rows += [(100 + i, prose(100 + i, 60 + i), "en", "web" if i % 3 else "books", i) for i in range(30)]
    return rows + [(100, *rows[11][1:])]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(100 + i, int(i % 4 > 0), 0) for i in range(20)] + [(5, None, None), (999, 1, 0)],
                                 "doc_id long, quality int, toxic int")
