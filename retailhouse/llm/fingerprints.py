"""Document fingerprints that add up: homomorphic multiset hashes of paragraphs.

A fingerprint is the sum of vectors hashed from a text's paragraphs, each
number modulo 2**60.  The order of paragraphs does not matter, and a
paragraph is added or removed by adding or subtracting its vector.  Four
numbers sum whole hashes of paragraphs; they tell equal texts from others.
The rest count, for 120 hash bits, how many sentences set the bit.  Texts
that share sentences lean the same way in these counts, which gives a
likeness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.text import text_or_empty

MODULUS_MASK = 2 ** 60 - 1
WIDE_NUMBERS = 4
# Each packed number holds two counters of 30 bits; 30 shifts of a hash fill them with 60 of its bits.
COUNTER_BITS = 30
COUNTERS = 2
HEX_DIGITS = 15
LOW_BITS = sum(1 << (COUNTER_BITS * i) for i in range(COUNTERS))
SEEDS = 2
SENTENCE_END = r"\n|(?<=[.!?])[ \t]++"
ROWS_PER_SLICE = 2_000
MAX_SLICES = 100_000


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute a value once and use it several times in one expression."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def _total(hashes: Column, shift: int = 0, mask: int = MODULUS_MASK) -> Column:
    def add(total, one):
        return (total + F.shiftright(one, shift).bitwiseAND(F.lit(mask))).bitwiseAND(F.lit(MODULUS_MASK))

    return F.aggregate(hashes, F.lit(0).cast("long"), add)


def _rehashed(values: Column, seed: int) -> Column:
    return F.transform(values, lambda x: F.xxhash64(F.lit(seed), x))


def vector(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers: paragraph sums, the number of sentences, and counters."""
    def wide(paragraphs: Column) -> Column:
        return F.array(*[_total(_rehashed(paragraphs, seed)) for seed in range(WIDE_NUMBERS)])

    def counts(hashes: Column) -> Column:
        return F.array(*[_total(hashes, shift, LOW_BITS) for shift in range(COUNTER_BITS)])

    sentences = F.transform(F.split(text, SENTENCE_END, -1), lambda s: F.xxhash64(s))
    return F.concat(_with(F.split(text, r"\n", -1), wide), _with(sentences, lambda hashes: F.concat(
        F.array(F.size(hashes).cast("long")), counts(hashes), _with(_rehashed(hashes, 1), counts))))


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), HEX_DIGITS, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """About the share of sentences that two texts have in common, 0 to 1, from their fingerprints alone; 1 if equal."""
    def counters(vector_: Column) -> Column:
        packed = F.slice(vector_, 2 + WIDE_NUMBERS, SEEDS * COUNTER_BITS)
        return F.flatten(F.transform(packed, lambda x: F.array(
            *[F.shiftright(x, COUNTER_BITS * i).bitwiseAND(F.lit(2 ** COUNTER_BITS - 1)) for i in range(COUNTERS)])))

    def lean(count: Column, n: Column) -> Column:  # above or below what chance would set
        return (2 * count - n).cast("double")

    def add(total: Column, pair: Column) -> Column:
        return F.struct((total["ab"] + pair["a"] * pair["b"]).alias("ab"), (total["aa"] + pair["a"] * pair["a"]).alias("aa"),
                        (total["bb"] + pair["b"] * pair["b"]).alias("bb"))

    pairs = F.zip_with(counters(one), counters(other),
                       lambda x, y: F.struct(lean(x, one[WIDE_NUMBERS]).alias("a"), lean(y, other[WIDE_NUMBERS]).alias("b")))
    cosine = F.aggregate(pairs, F.struct(*[F.lit(0.0).alias(name) for name in ("ab", "aa", "bb")]), add,
                         lambda total: F.coalesce(F.try_divide(total["ab"], F.sqrt(total["aa"] * total["bb"])), F.lit(0.0)))
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def _constant(values: list, kind: str) -> Column:
    """A list of numbers as one expression, however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>") if values else F.lit(None).cast(f"array<{kind}>")


def dealt(docs: DataFrame) -> DataFrame:
    """Add slice, which falls along the order of documents, with about as many rows in each.

    Its bounds are approximate quantiles of doc_id; rows without one are dealt out by a hash of their text.
    """
    rows = docs.agg(F.count("doc_id").alias("n"), F.count_if(F.col("doc_id").isNull()).alias("nameless")).first()
    slices = min(MAX_SLICES, rows.n // ROWS_PER_SLICE + 1)
    bounds = []
    if slices > 1:
        shares = _constant([i / slices for i in range(1, slices)], "double")
        bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, max(10_000, 4 * slices))).first()[0] or []))
    listed = _constant(bounds, "long")

    def search(found: Column, step: Column) -> Column:  # binary search for the number of bounds up to doc_id
        return F.when(F.get(listed, found + step - 1) <= F.col("doc_id"), found + step).otherwise(found)

    steps = F.array(*[F.lit(2 ** i) for i in reversed(range(len(bounds).bit_length()))] or [F.lit(1)])
    last = min(MAX_SLICES, rows.nameless // ROWS_PER_SLICE + 1)
    by_text = F.least(F.floor((F.xxhash64("text") / F.lit(2.0 ** 64) + 0.5) * last), F.lit(last - 1)) - last
    return docs.withColumn("slice", F.when(F.col("doc_id").isNull(), by_text)
                           .otherwise(F.aggregate(steps, F.lit(0), search)).cast("long"))


def with_next(docs: DataFrame) -> DataFrame:
    """Add next_text and next_vector, those of the document with the next smaller doc_id, after the last the first.

    `docs` holds doc_id, text and vector.  Documents are dealt out by ranges
    of doc_id, and the first of each range also closes the range before it,
    so that only one range at a time is ordered.
    """
    docs = dealt(docs).withColumn("borrowed", F.lit(False))
    heads = docs.groupBy("slice").agg(F.max(F.struct("doc_id", F.xxhash64("text").alias("hash"))).alias("head"))
    # at most as many rows as there are ranges
    before = heads.select(F.col("head.doc_id").alias("head_id"), F.col("head.hash").alias("head_hash"),
                          F.coalesce(F.lag("slice").over(Window.orderBy(F.desc("slice"))),
                                     F.min("slice").over(Window.partitionBy())).alias("closes"))
    borrowed = (docs.join(F.broadcast(before), F.col("doc_id").eqNullSafe(F.col("head_id"))
                          & (F.xxhash64("text") == F.col("head_hash")))
                .select("doc_id", "text", "vector", F.col("closes").alias("slice"), F.lit(True).alias("borrowed")))
    order = Window.partitionBy("slice").orderBy("borrowed", F.desc_nulls_last("doc_id"), F.desc(F.xxhash64("text")))
    return (docs.unionByName(borrowed).withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_vector", F.lead("vector").over(order))
            .where("not borrowed").drop("slice", "borrowed"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy of it, whose second half is the beginning of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next.  A missing text counts as empty.  Documents
    follow each other by descending doc_id, rows without one last.
    """
    text = text_or_empty("text")
    joined = with_next(docs.select("doc_id", text.alias("text"), vector(text).alias("vector")))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = joined.select("doc_id", n.cast("long").alias("n_chars"), "vector", "next_vector", F.concat(
        F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    return (edited.withColumn("edited_vector", vector(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
                    as_text(F.col("vector")).alias("fingerprint"),
                    as_text(F.col("edited_vector")).alias("edited_fingerprint"),
                    likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
                    likeness(F.col("vector"), F.col("next_vector")).alias("near_next")))
