"""Spelling variants: which words of a corpus differ by one letter, and which of them is the usual form.

Words are counted first.  Their neighbours are then found on a trie that is a
table: one row per node, which is the string that leads to it, with the pairs
of letters that continue there.  A search state (word, rest, node) says that a
word got to a node with ``rest`` still to match.  States are joined with the
node table level by level: those without an edit branch into one-edit states,
one-edit states follow two more letters at a time, and those with nothing left
to match end in a neighbour.

A search starts at the middle of its word, where few words still share a
node; edits in the first half are found the same way on the trie of the
reversed words.  Words of more than LONGEST_IN_TRIE letters, which would need
a level for every two letters, are compared by hashes of the word without one
letter instead, and so are their neighbours at the border.

Stored tables of words and nodes take many times their file size in memory.
A planner that goes by file size would broadcast them through the driver, so
every join here asks for a merge join.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.llm.text import stored, text_or_empty

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
# A form must be this many times as frequent as its variant.
FORM_RATIO = 5
# One letter is deleted from every 199th (document, word), which gives every corpus variants with known forms.
DELETED_EVERY = 199
LONGEST_IN_TRIE = 40
COUNTED_AT_ONCE = 200_000
END = "$"
STATE = "word string, rest string, node string"


def runs_of(doc_id: str, text: str) -> Counter:
    """How often each run of letters occurs in a text, A-Z lower-cased, some with one letter deleted."""
    found = Counter()
    for run, n in Counter(RUN.findall(text.encode().lower().decode())).items():
        h = zlib.crc32(f"{doc_id}:{run}".encode())
        if h % DELETED_EVERY == 0:
            at = h % len(run)
            run = run[:at] + run[at + 1:]
        found[run] += n
    return found


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) of all words that are long and frequent enough; a missing text has no words.

    Each task adds up its documents before anything is shuffled, so a word
    that fills a third of the corpus costs a row per task and not per place.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for word, n in runs_of(doc_id, text).items():
                    if len(word) >= min_length:
                        total[word] += n
                if len(total) >= COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(total), "n": list(total.values())})
                    total = Counter()
        yield pd.DataFrame({"word": pd.Series(list(total), dtype=object), "n": pd.Series(list(total.values()), dtype="int64")})

    # the id travels as text: a column of whole numbers with gaps would arrive as floats
    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                        text_or_empty("text").alias("text"))
    return (texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _letters(text: str, start: int, length: int | None = None) -> Column:
    return F.substring(text, start, length if length is not None else LONGEST_IN_TRIE + 2)


def _spelled(words: DataFrame) -> DataFrame:
    """Every word forwards and backwards: spelled, with a mark for its trie in front, its length, and where its search starts."""
    half = F.floor(F.char_length("word") / 2)
    return words.select("word", F.char_length("word").alias("length"), F.explode(F.array(
        F.struct(F.concat(F.lit(">"), "word").alias("spelled"), half.alias("start")),
        F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("spelled"), (F.char_length("word") - half).alias("start")),
    )).alias("way")).select("word", "length", "way.*")


def _places(spelled: DataFrame, start: Column) -> DataFrame:
    """One row per place in a word from ``start`` on: the node before it, and what follows with an end mark."""
    at = spelled.withColumn("at", F.explode(F.sequence(start.cast("int"), F.col("length"))))
    return at.select("word", F.expr("left(spelled, at + 1)").alias("node"),
                     F.concat(F.expr("substring(spelled, at + 2)"), F.lit(END)).alias("rest"))


def _branch(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """One-edit states: a letter replaced, added or left out, wherever the trie goes on with the next letter."""
    here = states.join(nodes.hint("merge"), "node").select("word", "rest", "node", F.explode("pairs").alias("pair"))
    first, after = F.left("pair", F.lit(1)), F.substring("pair", 2, 1)
    letter, following = F.left("rest", F.lit(1)), F.substring("rest", 2, 1)
    tail, deeper = F.expr("substring(rest, 2)"), F.concat("node", first)
    kinds = F.array(
        F.when((first != letter) & (letter != END) & (after == following), F.struct(tail.alias("rest"), deeper.alias("node"))),
        F.when(after == letter, F.struct(F.col("rest"), deeper.alias("node"))),
        F.when((letter != END) & (F.col("pair") == F.substring("rest", 2, 2)), F.struct(tail.alias("rest"), F.col("node"))),
    )
    return here.select("word", F.explode(F.filter(kinds, lambda kind: kind.isNotNull())).alias("s")).select("word", "s.*")


def _follow(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """One-edit states two letters further on; those that the trie cannot follow are gone."""
    ahead = F.left("rest", F.lit(2))
    return (states.join(nodes.hint("merge"), "node").where(F.array_contains("pairs", ahead))
            .select("word", F.when(ahead.endswith(END), F.lit(END)).otherwise(F.expr("substring(rest, 3)")).alias("rest"),
                    F.concat("node", F.rtrim(ahead, F.lit(END))).alias("node"),
                    ahead.endswith(END).alias("done")))


def trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of different words, in both orders, that one edit turns into each other."""
    spelled = _spelled(words.select("word"))
    nodes = stored(_places(spelled, F.lit(MIN_LENGTH // 2)).groupBy("node")
                   .agg(F.collect_set(F.left("rest", F.lit(2))).alias("pairs")), "trie")
    branched = _branch(_places(spelled, F.col("start")), nodes)
    # the letter after an edit is known to follow, so a state with nothing left has reached a word
    levels = [stored(branched.withColumn("done", F.col("rest") == END), "frontier")]
    while True:
        open_states = levels[-1].where("not done")
        if not open_states.take(1):
            break
        levels.append(stored(_follow(open_states, nodes), "frontier"))
    ends = levels[0]
    for level in levels[1:]:
        ends = ends.unionByName(level)
    way, near = F.left("node", F.lit(1)), F.expr("substring(node, 2)")
    return ends.where("done").select("word", F.when(way == "<", F.reverse(near)).otherwise(near).alias("near")).distinct()


@F.pandas_udf(T.ArrayType(T.LongType()))
def hashes_without_a_letter(words: pd.Series) -> pd.Series:
    """Hashes of each word as it is and without each of its letters, in time proportional to its length."""
    base = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(int(base), -1, 2 ** 64))

    def hashes(word: str) -> np.ndarray:
        letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
        powers = np.cumprod(np.full(len(letters), base))
        sums = np.cumsum(letters * powers)
        without = sums - letters * powers + (sums[-1] - sums) * inverse
        return np.unique(np.append(without, sums[-1])).view(np.int64)

    return words.map(hashes)


def long_neighbours(words: DataFrame) -> DataFrame:
    """As ``trie_neighbours``, for pairs with a word that is too long for the trie."""
    keyed = stored(words.where(F.char_length("word") >= LONGEST_IN_TRIE)
                   .select("word", F.explode(hashes_without_a_letter("word")).alias("key")), "long_words")
    pairs = keyed.join(keyed.select("key", F.col("word").alias("near")).hint("merge"), "key").where("word != near")
    return (pairs.select("word", "near").distinct()
            .where(F.greatest(F.char_length("word"), F.char_length("near")) > LONGEST_IN_TRIE)
            .where(F.levenshtein("word", "near", 1) == 1))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for all words that differ by one inserted, deleted or replaced letter."""
    return trie_neighbours(words.where(F.char_length("word") <= LONGEST_IN_TRIE)).unionByName(long_neighbours(words))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from each word ends.

    Every round doubles the steps a word looks ahead.  Forms are ever more
    frequent, so no chain is longer than the logarithm of the largest count.
    """
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(ahead.join(further.hint("merge"), "root", "left"), "roots")
        ahead = moved.select("word", F.coalesce("next", "root").alias("root"))
        if not moved.where("next is not null").take(1):
            return ahead


def variants(docs: DataFrame) -> DataFrame:
    """One row per frequent word: its usual form, where the chain of forms ends, and its counts.

    A word's form is its most frequent neighbour, if that is FORM_RATIO times
    as frequent as the word; of equal ones the first in code-point order.
    """
    words = stored(count_words(docs), "words")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")).hint("merge"), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    joined = words.join(best.hint("merge"), "word", "left")
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    formed = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                  F.when(is_form, F.col("best.near")).alias("form"),
                                  F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    ends = roots(formed.where("form is not null"))
    return formed.join(ends.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                    "form_n")
