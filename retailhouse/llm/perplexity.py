"""A quality classifier: perplexity under a word model of trusted text.

The model predicts each word from the one before it.  It is a Kneser-Ney
bigram model: p(w|v) = (n(vw) - D) / n(v) + D a(v) / n(v) * p(w), where D is
the discount, a(v) the number of different words after v, and p(w) grows with
the number of different words before w.  Its logarithm is a sum of log p(w),
of log(D a(v) / n(v)), and of log(1 + (n(vw) - D) / (D a(v) p(w))) for pairs
that trusted text holds.  The pairs of all documents are dealt out by their
second words, and each shard counts its trusted pairs.  Only a(v) spans the
shards: each one counts the words after v that it holds, the sums are taken in
buckets of words, and every shard gets back those of its own words.  No table
of counts has to fit anywhere.  Only the most frequent words, whose pairs are
spread over all shards, have their counts sent to every task.

A document is kept if its perplexity is within the range of trusted documents
in its language.  There are two models, each from half of the trusted
documents, and every document is scored by the one that has not seen it:
trusted and other documents then compare fairly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.text import mix, stored, text_or_empty, word_hashes

QUANTILE = 0.995
# This share of the probability is spread evenly over all possible words, seen in trusted text or not.
UNSEEN = 0.05
POSSIBLE_WORDS = 10_000_000
# A short text counts as if it went on with this many words of average trusted text.
PRIOR_WORDS = 20
FREQUENT_WORDS = 1_000
SAMPLED = 16  # one of so many documents
WORDS_PER_SHARD = 4_000_000
WORDS_PER_CHUNK = 2_000_000
SHARDS_PER_BUCKET = 8  # shards hold pairs, buckets only words
# Stands before the first and after the last word of a text.
EDGE = np.uint64(0x5BD1E9955BD1E995)
# Scripts written without spaces: each character counts as a word.
UNSPACED = re.compile("([฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff])")


def text_words(text: str) -> np.ndarray:
    """The hashes of a text's words, closed by the edge."""
    return np.append(word_hashes(text if text.isascii() else UNSPACED.sub(r" \1 ", text)), EDGE)


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, words in _chunks(batches):
        word, n = np.unique(np.concatenate(words), return_counts=True)
        often = n > 1  # no frequent word is missed, and most of the others stay here
        yield pd.DataFrame({"word": word[often].view(np.int64), "n": n[often]})


def _count_frequent(frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Count the given (sorted) words in each half of the trusted texts, and at place -1 all words; 2 is for other texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk, words in _chunks(batches):
            kinds = np.repeat(np.where(chunk["trusted"], chunk["half"], 2), [len(w) for w in words])
            word = np.concatenate(words)
            place = np.minimum(np.searchsorted(frequent, word), len(frequent) - 1)
            found = np.bincount((place * 3 + kinds)[frequent[place] == word], minlength=3 * len(frequent)).reshape(-1, 3)
            place, kind = np.nonzero(found)
            yield pd.DataFrame({"place": np.r_[place, [-1] * 3], "kind": np.r_[kind, range(3)],
                                "n": np.r_[found[place, kind], np.bincount(kinds, minlength=3)]})
    return count


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Rows without their texts, and the words of each, in chunks of bounded size (or of one longer text).

    A chunk goes on over batches: the more words it has, the smaller its sorted pairs are packed.
    """
    rows, words, size = [], [], 0
    for batch in batches:
        start, about = 0, batch.drop(columns="text")
        for i, text in enumerate(batch["text"], 1):
            words.append(text_words(text))
            size += len(words[-1])
            if size >= WORDS_PER_CHUNK:
                yield pd.concat([*rows, about.iloc[start:i]], ignore_index=True), words
                rows, words, size, start = [], [], 0, i
        rows.append(about.iloc[start:])
    if words:
        yield pd.concat(rows, ignore_index=True), words


def _pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte of equal weight, so that high bytes, mostly zero, take no room."""
    return pa.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, n * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


def _deal_pairs(shards: int, frequent: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Deal the distinct word pairs of each document out to the shards of their second words."""
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, (chunk, words) in enumerate(_chunks(batches)):
            kind = chunk["trusted"].to_numpy() * 2 + chunk["half"].to_numpy()
            order = np.argsort(kind, kind="stable")  # so that a document's place tells its kind
            chunk, words, docs = chunk.iloc[order], [words[i] for i in order], np.bincount(kind, minlength=4)
            lengths = np.array([len(w) for w in words])
            word = np.concatenate(words)
            context = np.roll(word, 1) >> np.uint64(32)
            # 24 bits tell the contexts of one word apart; every further byte would be shuffled for every pair
            pair = (word >> np.uint64(32) << np.uint64(32)) | (context >> np.uint64(8))
            code = np.repeat(np.arange(len(chunk), dtype=np.uint32), lengths)
            shard = (np.where(np.isin(word, frequent), mix(pair), word & np.uint64(2 ** 32 - 1))
                     % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((code, pair, shard))
            pair, code, shard, last = pair[order], code[order], shard[order], context[order].astype(np.uint8)
            new = np.flatnonzero(np.r_[True, (np.diff(pair) != 0) | (np.diff(code) != 0) | (np.diff(shard) != 0)])
            times = np.diff(np.r_[new, len(pair)]).astype(np.uint32)
            pair, code, shard, last = pair[new], code[new], shard[new], last[new]
            starts = np.flatnonzero(np.r_[True, np.diff(shard) != 0])
            about = [(list(chunk["id"]), list(chunk["lang"]), chunk["trusted"].tolist(), (lengths - 1).tolist())]
            rows = []
            for start, end in zip(starts, [*starts[1:], len(pair)], strict=True):
                ids, langs, trusted, sizes = about.pop() if about else (None,) * 4  # once for each chunk
                named = _first_trusted(pair[start:end], code[start:end], docs)
                rows.append((int(shard[start]), TaskContext.get().partitionId() << 32 | number, docs.tolist(), end - start,
                             _pack(np.diff(pair[start:end], prepend=np.uint64(0))), _pack(code[start:end]),
                             _pack(times[start:end]), _pack(last[start:end][named]), ids, langs, trusted, sizes))
            yield pd.DataFrame(rows, columns=["shard", "chunk", "docs", "n", "pairs", "codes", "times", "lasts", *ABOUT])
    return deal


ABOUT = ["ids", "langs", "trusted", "sizes"]
ABOUT_TYPES = "ids array<string>, langs array<string>, trusted array<boolean>, sizes array<long>"


def _first_trusted(pair: np.ndarray, code: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Where each pair of trusted text occurs first; there the last byte of its context is kept as well."""
    trusted = code >= docs[0] + docs[1]
    return np.flatnonzero(trusted & np.r_[True, (np.diff(pair) != 0) | ~trusted[:-1]])


class _Shard:
    """The pairs of one shard: which documents hold them, and how often each half of the trusted texts does."""

    def __init__(self, rows: pd.DataFrame, frequent: np.ndarray):
        keys, kinds, codes, firsts, lasts, start = [], [], [], [], [], 0
        for row in rows.itertuples():
            keys.append(np.cumsum(_unpack(row.pairs, row.n, np.uint64), dtype=np.uint64))
            codes.append(_unpack(row.codes, row.n, np.uint32))
            kinds.append(np.repeat(np.arange(4, dtype=np.uint8), row.docs)[codes[-1]])
            first = _first_trusted(keys[-1], codes[-1], row.docs)
            firsts.append(first + start)
            lasts.append(_unpack(row.lasts, len(first), np.uint8))
            start += row.n
        self.codes, self.kinds = codes, np.concatenate(kinds)
        self.times = np.concatenate([_unpack(p, n, np.uint32) for p, n in zip(rows["times"], rows["n"], strict=True)])
        pair, self.at = np.unique(np.concatenate(keys), return_inverse=True)
        self.word, self.word_at = np.unique(pair >> np.uint64(32), return_inverse=True)
        last = np.zeros(len(pair), np.uint64)
        last[self.at[np.concatenate(firsts)]] = np.concatenate(lasts)
        self.context = (pair & np.uint64(2 ** 32 - 1)) << np.uint64(8) | last
        self.pairs = []
        for half in (0, 1):
            seen = np.flatnonzero(self.kinds == 2 + half)
            self.pairs.append(np.bincount(self.at[seen], self.times[seen], len(pair)))
        # Words whose neighbours are counted over all shards: those after a word, and those before a frequent one.
        self.trusted = np.flatnonzero(self.pairs[0] + self.pairs[1])
        self.names = np.unique(np.concatenate([_after(self.context[self.trusted]), _after(self.word[self.word_at[self.trusted]]),
                                               _after(frequent), _before(frequent)]))


def _after(word: np.ndarray) -> np.ndarray:
    return word << np.uint64(1)


def _before(word: np.ndarray) -> np.ndarray:
    return word << np.uint64(1) | np.uint64(1)


def _count_neighbours(frequent: np.ndarray, buckets: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Count the different neighbours that a shard holds of each word, for the buckets that add them up."""
    frequent = np.unique(frequent >> np.uint64(32))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        shard, found, totals = _Shard(rows.sort_values("chunk"), frequent), [], []
        for pairs in shard.pairs:
            held = np.flatnonzero(pairs)
            word = shard.word[shard.word_at[held]]
            names = np.concatenate([_after(shard.context[held]), _before(word[np.isin(word, frequent)])])
            found.append(np.bincount(np.searchsorted(shard.names, names), minlength=len(shard.names)).astype(np.uint32))
            totals += [len(held), int((pairs == 1).sum()), int((pairs == 2).sum())]
        bucket, out = _bucket(shard.names, buckets), []
        for b in range(buckets):  # every bucket adds up the totals
            own = bucket == b
            out.append((b, rows["shard"].iloc[0], own.sum(), _pack(np.diff(shard.names[own], prepend=np.uint64(0))),
                        _pack(found[0][own]), _pack(found[1][own]), totals))
        return pd.DataFrame(out, columns=["bucket", "shard", "n", "names", "first", "second", "totals"])
    return count


def _bucket(names: np.ndarray, buckets: int) -> np.ndarray:
    return mix(names) % np.uint64(buckets)


def _sum_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    """Add up a bucket's counts over all shards, and answer each shard in the order of its names."""
    names = [np.cumsum(_unpack(p, n, np.uint64), dtype=np.uint64) for p, n in zip(rows["names"], rows["n"], strict=True)]
    _, at = np.unique(np.concatenate(names), return_inverse=True)
    ends, answers = np.cumsum(rows["n"]), {}
    for half in ("first", "second"):
        counts = np.concatenate([_unpack(p, n, np.uint32) for p, n in zip(rows[half], rows["n"], strict=True)])
        total = np.bincount(at, counts).astype(np.uint32)
        answers[half] = [_pack(total[at[end - n:end]]) for end, n in zip(ends, rows["n"], strict=True)]
    totals = np.sum(rows["totals"].tolist(), axis=0).tolist()
    return rows[["shard", "bucket", "n"]].assign(**answers, totals=[totals] * len(rows))


def discount(once: int, twice: int) -> float:
    """What is taken off the count of each pair, from the number of pairs seen once and twice."""
    return float(np.clip(once / max(once + 2 * twice, 1), 0.1, 1))


def log_probabilities(pair: np.ndarray, after_context: np.ndarray, word: np.ndarray, before_word: np.ndarray,
                      after_word: np.ndarray, total: float, off: float) -> np.ndarray:
    """What each pair adds to the log-probability of a text.

    Given are the counts of the pair and of its second word, the numbers of
    different words after its first word and before and after its second, that
    of all different pairs, and the discount.  The result is the second word's
    probability after the first, but for the share that the context leaves to
    unseen pairs, which is the second word's own: it is the next context.
    """
    p = (1 - UNSEEN) * before_word / max(total, 1) + UNSEEN / POSSIBLE_WORDS
    share = np.where(word > 0, off * after_word / np.maximum(word, 1), 1)
    return np.log(p) + np.log(share) + np.log1p(np.maximum(pair - off, 0) / (off * np.maximum(after_context, 1) * p))


def _score_shard(frequent: np.ndarray, known: np.ndarray, buckets: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Sum up what a shard's pairs add to each document."""
    order = np.argsort(frequent >> np.uint64(32))
    frequent, known = (frequent >> np.uint64(32))[order], known[order]

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        rows, answers = rows.sort_values("chunk"), answers.sort_values("bucket")
        shard, totals = _Shard(rows, np.unique(frequent)), answers["totals"].iloc[0]
        by_bucket = np.argsort(_bucket(shard.names, buckets), kind="stable")
        place = np.minimum(np.searchsorted(frequent, shard.word), len(frequent) - 1)
        is_frequent = frequent[place] == shard.word
        added = np.empty(len(shard.at))
        for half, column in enumerate(("first", "second")):  # documents of one half are scored by the trusted ones of the other
            neighbours = np.empty(len(shard.names))
            neighbours[by_bucket] = np.concatenate([_unpack(p, n, np.uint32)
                                                    for p, n in zip(answers[column], answers["n"], strict=True)])

            def of(names: np.ndarray, neighbours: np.ndarray = neighbours) -> np.ndarray:
                at = np.minimum(np.searchsorted(shard.names, names), len(shard.names) - 1)
                return np.where(shard.names[at] == names, neighbours[at], 0)

            pairs, word_at = shard.pairs[half], shard.word_at
            words = np.where(is_frequent, known[place, half], np.bincount(word_at, pairs, len(shard.word)))
            before = np.where(is_frequent, of(_before(shard.word)), np.bincount(word_at, pairs > 0, len(shard.word)))
            different, once, twice = totals[3 * half:3 * half + 3]
            logs = log_probabilities(pairs, of(_after(shard.context)), words[word_at], before[word_at],
                                     of(_after(shard.word))[word_at], different, discount(once, twice))
            own = shard.kinds & 1 == 1 - half
            added[own] = logs[shard.at[own]] * shard.times[own]
        ends = np.cumsum(rows["n"])
        sums = [np.bincount(codes, added[end - n:end], sum(docs)).astype(np.float32).tobytes()
                for codes, end, n, docs in zip(shard.codes, ends, rows["n"], rows["docs"], strict=True)]
        return rows[["chunk", *ABOUT]].assign(sums=sums)
    return score


def _sum_chunk(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(part, np.float32).astype(float) for part in rows["sums"])
    about = rows[rows["ids"].notna()].iloc[0]
    return pd.DataFrame({"id": list(about["ids"]), "lang": list(about["langs"]), "trusted": list(about["trusted"]),
                         "size": list(about["sizes"]), "total": total})


def log_likelihoods(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return doc_id, lang, trusted, size in words and total log-probability of each document."""
    marked = trusted.select(F.col("doc_id").alias("trusted_id"))
    # Only ids are broadcast, some bytes a trusted document; a shuffle would move every text.
    texts = (docs.join(F.broadcast(marked), F.col("doc_id") == F.col("trusted_id"), "left")
             .select(F.col("doc_id").cast("string").alias("id"), "lang", text_or_empty("text").alias("text"),
                     F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"),
                     F.col("trusted_id").isNotNull().alias("trusted")))
    # Some of the documents show which words are frequent: that only decides how pairs are spread.
    some = texts.where(F.pmod(F.xxhash64("id", "text"), F.lit(SAMPLED)) == 0).select("text")
    top = (some.mapInPandas(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    frequent = np.unique(np.append(np.array([r.word for r in top], dtype=np.int64).view(np.uint64), EDGE))
    counts = np.zeros((len(frequent) + 1, 3))
    for place, kind, n in (texts.select("text", "half", "trusted")
                           .mapInPandas(_count_frequent(frequent), "place int, kind int, n long")
                           .groupBy("place", "kind").agg(F.sum("n")).collect()):
        counts[place, kind] = n
    shards = int(counts[-1].sum()) // WORDS_PER_SHARD + 1
    buckets = shards // SHARDS_PER_BUCKET + 1
    pairs = texts.mapInPandas(_deal_pairs(shards, frequent),
                              "shard int, chunk long, docs array<int>, n int, pairs binary, codes binary, times binary, "
                              "lasts binary, " + ABOUT_TYPES)
    # Both uses of the pairs read the same shuffle.
    counted = pairs.groupBy("shard").applyInPandas(
        _count_neighbours(frequent, buckets),
        "bucket int, shard int, n int, names binary, first binary, second binary, totals array<long>")
    answers = counted.groupBy("bucket").applyInPandas(
        _sum_neighbours, "shard int, bucket int, n int, first binary, second binary, totals array<long>")
    sums = pairs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInPandas(
        _score_shard(frequent, counts[:-1, :2], buckets), f"chunk long, {ABOUT_TYPES}, sums binary")
    return (sums.groupBy("chunk").applyInPandas(_sum_chunk, "id string, lang string, trusted boolean, size long, total double")
            .select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "lang", "trusted", "size", "total"))


def perplexity(total: Column | str, size: Column | str, mean: float) -> Column:
    """The perplexity per word; that of average trusted text, whose log-probability is `mean`, for an empty one."""
    total, size = (F.col(c) if isinstance(c, str) else c for c in (total, size))
    return F.exp(-(F.when(size > 0, total).otherwise(0.0) + PRIOR_WORDS * mean) / (size + PRIOR_WORDS))


def classify(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Return doc_id, lang, perplexity, max_perplexity and kept for each row of doc_id, lang and text.

    Trusted documents are those labelled as good and not toxic.  A language's
    limit is the given quantile of its trusted documents' perplexity; a
    language without any (and a missing one) takes the limit over all
    languages, and without any labels everything is kept.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    scored = stored(log_likelihoods(docs, trusted), "perplexity")
    mean = scored.where("trusted and size > 0").agg(F.try_divide(F.sum("total"), F.sum("size")).alias("mean")).first()["mean"]
    mean = -float(np.log(POSSIBLE_WORDS)) if mean is None else mean
    scored = scored.withColumn("perplexity", perplexity("total", "size", mean))
    known = scored.where("trusted")
    limit = F.percentile_approx("perplexity", quantile, 10_000)
    by_lang = known.groupBy(F.col("lang").alias("known_lang")).agg(limit.alias("own"))
    overall = known.agg(limit.alias("every")).first()["every"]
    out = scored.join(by_lang, F.col("lang") == F.col("known_lang"), "left")
    return (out.withColumn("max_perplexity", F.coalesce("own", F.lit(overall).cast("double")))
            .select("doc_id", "lang", "perplexity", "max_perplexity",
                    F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(True)).alias("kept")))
