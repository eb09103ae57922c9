"""Near-duplicate documents by SetSketch registers over five-word shingles.

Register i of a set is floor(1 - log_b(x)), with x the smallest of
exponentially distributed hashes of its members, cut to 16 bits.  Registers
of two sets merge by maximum, and agree about as often as the sets overlap.
Bands of four registers propose pairs, a joint likelihood over all registers
drops hopeless ones, and the full shingle sets confirm the rest.

Equal sets are one node, and pairs inside a known component are never
formed: in each bucket one leader is compared with the others first.
Members that are still apart afterwards meet only where their differences
from the family's best connected member allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailhouse.llm.components import connected_components
from retailhouse.llm.text import mix, shingles, stored, text_or_empty

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
BANDS = 32
ROWS_PER_BAND = 4
REGISTERS = BANDS * ROWS_PER_BAND
BASE, RATE, TOP = 1.001, 20.0, 2 ** 16 - 1
# Estimates lie within 0.2 of the truth with a chance of error below one in a million at 128 registers.
ESTIMATE_MARGIN = 0.2
LEADER_ROUNDS = 2
BLOCK = 1 << 15
LONGS = T.ArrayType(T.LongType())


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of each non-empty set of hashes, as an array of (sets, registers)."""
    out = np.zeros((len(sets), REGISTERS), dtype=np.uint16)
    first = 0
    while first < len(sets):
        last, size = first + 1, len(sets[first])
        while last < len(sets) and size + len(sets[last]) <= BLOCK:
            size += len(sets[last])
            last += 1
        members = np.concatenate(sets[first:last])
        starts = np.cumsum([0] + [len(s) for s in sets[first:last - 1]])
        value, step = mix(members), mix(members ^ np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        least = np.empty((REGISTERS, last - first), dtype=np.uint64)
        for i in range(REGISTERS):
            least[i] = np.minimum.reduceat(value, starts)
            value += step
        exponential = -np.log1p(-(least.T.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
        out[first:last] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, TOP)
        first = last
    return out


@F.pandas_udf(T.StructType().add("n_shingles", T.LongType()).add("set_hash", T.LongType()).add("bands", LONGS))
def _sketch(texts: pd.Series) -> pd.DataFrame:
    sets = [shingles(text, SHINGLE_WORDS) for text in texts]
    full = [i for i, s in enumerate(sets) if len(s)]
    found = registers([sets[i] for i in full]).view(np.int64)
    bands: list[np.ndarray | None] = [None] * len(sets)
    for i, row in zip(full, found, strict=True):
        bands[i] = row
    return pd.DataFrame({"n_shingles": [len(s) for s in sets],
                         "set_hash": [int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets],
                         "bands": bands})


@F.pandas_udf(LONGS)
def _shingle_set(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingles(text, SHINGLE_WORDS).view(np.int64))


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of register rows, given both set sizes.

    With u and v the shares of the sizes, the left register is the larger one
    with chance p(u - vJ) and the right one with chance p(v - uJ).  The
    likelihood of J is concave, so halving finds where its slope is zero.
    """
    left_larger, right_larger = (left > right).sum(1), (left < right).sum(1)
    equal = left.shape[1] - left_larger - right_larger
    u, v = n_left / (n_left + n_right), n_right / (n_left + n_right)
    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)

    def log_likelihood(j):
        p = [-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE) for x in (u - v * j, v - u * j)]
        safe = [np.log(np.maximum(x, 1e-12)) for x in (p[0], p[1], 1 - p[0] - p[1])]
        return left_larger * safe[0] + right_larger * safe[1] + equal * safe[2]

    for _ in range(20):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rises = log_likelihood(a) < log_likelihood(b)
        low, high = np.where(rises, a, low), np.where(rises, high, b)
    return (low + high) / 2


@F.pandas_udf(T.DoubleType())
def _estimated(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for left, right, n_left, n_right in batches:
        if not len(left):
            yield pd.Series([], dtype=float)
            continue
        rows = [np.stack(x.to_numpy()).astype(np.int64).view(np.uint16) for x in (left, right)]
        yield pd.Series(estimate(*rows, n_left.to_numpy(float), n_right.to_numpy(float)))


def _leader_pairs(members: DataFrame, salt: int) -> DataFrame:
    """Each bucket's leader beside every member of another component.

    First the leader is the member with the most neighbours over all its
    buckets, which in a family of copies is the text they stem from; later
    it is a member drawn for each band.
    """
    choice = -F.col("neighbours") if not salt else F.xxhash64("node", "band", F.lit(salt))
    leaders = (members.groupBy("band", "key")
               .agg(F.min(F.struct(choice.alias("choice"), "node", "component")).alias("leader"),
                    F.min("component").alias("lowest"), F.max("component").alias("highest"))
               .where("lowest < highest").select("band", "key", F.col("leader.node").alias("other"),
                                                 F.col("leader.component").alias("other_component")))
    return members.join(leaders, ["band", "key"]).where("component != other_component").select("node", "other")


def _apart(rows: DataFrame, *keys: str) -> DataFrame:
    """The groups of rows that still hold several components."""
    return (rows.groupBy(*keys).agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
            .where("lowest < highest").select(*keys))


def _pairs_within(rows: DataFrame, keys: list[str], condition: str) -> DataFrame:
    """Pairs of rows with equal keys, different components and the given condition on both rows."""
    others = rows.select(*keys, *[F.col(name).alias(f"other_{name}") for name in rows.columns if name not in keys])
    return (rows.join(others, keys).where(f"component < other_component and {condition}")
            .select("node", F.col("other_node").alias("other")))


def _beside_hubs(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Each member's set against that of its hub, the best connected member it shares a bucket with.

    `inside` counts the shingles that the hub has too.  `rare` holds the
    shingles that the hub lacks, without as many of the last ones as any
    similar set must share beyond `inside`: two similar sets that have any of
    the hub's missing shingles in common have one of these in common.
    """
    leaders = (members.groupBy("band", "key").agg(F.min(F.struct((-F.col("neighbours")).alias("choice"), "node"))
                                                  .alias("leader")))
    hubs = (members.select("node", "component", "band", "key").join(leaders, ["band", "key"])
            .groupBy("node", "component").agg(F.min("leader").getField("node").alias("hub")))
    beyond = (hubs.join(components.select(F.col("node").alias("hub"), F.col("component").alias("hub_component")), "hub")
              .join(sets, "node")
              .join(sets.select(F.col("node").alias("hub"), F.col("members").alias("hub_members")), "hub")
              .select("node", "component", "hub", (F.col("component") == F.col("hub_component")).alias("with_hub"),
                      F.size("members").cast("long").alias("n"),
                      F.array_except("members", "hub_members").alias("beyond"))
              .withColumn("inside", F.col("n") - F.size("beyond")))
    needed = F.greatest(F.ceil(F.col("n") * MIN_SIMILARITY_PERCENT / 100) - F.col("inside"), F.lit(1))
    return beyond.select("node", "component", "hub", "with_hub", "n", "inside",
                         F.slice("beyond", F.lit(1), (F.size("beyond") - needed + 1).cast("int")).alias("rare"))


def _remaining_pairs(members: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Every pair that may still link two components.

    A large family of edited copies has many pairs that are alike, but not
    enough.  Seen from the family's hub, two members are similar only if they
    share a shingle that the hub lacks, or if what both share with the hub is
    enough by itself, which takes a member smaller than the hub.  Members of
    a bucket with different hubs are all compared.
    """
    members = stored(members.join(_apart(members, "band", "key"), ["band", "key"]), "apart")
    beside = stored(_beside_hubs(members, components, sets), "hubs")

    rare = beside.select("hub", "node", "component", F.explode("rare").alias("shingle"))
    # shingles with the same owners give the same pairs, so one of them is enough
    telling = (rare.groupBy("hub", "shingle")
               .agg(F.min("component").alias("lowest"), F.max("component").alias("highest"),
                    F.bit_xor(F.xxhash64("node")).alias("owners"), F.count("*").alias("n_owners"))
               .where("lowest < highest").groupBy("hub", "owners", "n_owners").agg(F.min("shingle").alias("shingle"))
               .select("hub", "shingle"))
    by_shingle = _pairs_within(rare.join(telling, ["hub", "shingle"]), ["hub", "shingle"], "true")

    # the largest set, times the least percentage, that can be similar on the hub's shingles alone
    whole, part = 100 + MIN_SIMILARITY_PERCENT, MIN_SIMILARITY_PERCENT
    placed = members.select("node", "band", "key").join(
        beside.select("node", "component", "hub", "with_hub", (part * F.col("n")).alias("size"),
                      (whole * F.col("inside") - part * F.col("n")).alias("reach")), "node")
    limits = (placed.groupBy("band", "key", "hub")
              .agg(F.min("size").alias("least"), F.max(F.when(~F.col("with_hub"), F.col("reach"))).alias("most"),
                   F.min("component").alias("lowest"), F.max("component").alias("highest"))
              .where("lowest < highest").select("band", "key", "hub", "least", "most"))
    small = (placed.join(limits, ["band", "key", "hub"])
             .where("if(with_hub, size <= most, reach >= least)").drop("least", "most", "with_hub"))
    by_size = _pairs_within(small, ["band", "key", "hub"], "reach >= other_size and other_reach >= size")

    several = placed.groupBy("band", "key").agg(F.min("hub").alias("a"), F.max("hub").alias("b")).where("a < b")
    across = _pairs_within(placed.select("node", "band", "key", "component", "hub")
                           .join(several.select("band", "key"), ["band", "key"]), ["band", "key"], "hub != other_hub")
    return by_shingle.unionByName(by_size).unionByName(across)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of doc_id and text.

    Two documents are linked if their sets of five-word shingles have a
    Jaccard similarity of at least 0.75.  component_id is the smallest doc_id
    that can be reached over links, and the document with that id is kept.
    An empty or missing text has no shingles and no links.  Rows that share a
    doc_id count as one document.  A row without a doc_id is linked with
    nothing: its component_id is null and it is kept.
    """
    sketches = stored(docs.select("doc_id", _sketch(text_or_empty("text")).alias("s")).select("doc_id", "s.*"),
                      "sketches")
    with_set = sketches.where("n_shingles > 0 and doc_id is not null")
    # equal sets are one node, named by their smallest doc_id
    nodes = stored(with_set.groupBy("set_hash", "n_shingles")
                   .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "sets")
    buckets = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = (buckets.groupBy("band", "key")
              .agg(F.min("node").alias("a"), F.max("node").alias("b"), F.count("*").alias("members")).where("a < b"))
    buckets = stored(buckets.join(shared.select("band", "key", "members"), ["band", "key"]), "buckets")
    neighbours = buckets.groupBy("node").agg(F.sum("members").alias("neighbours"))
    buckets = buckets.drop("members")

    in_buckets = buckets.select(F.col("node").alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", text_or_empty("text").alias("text")).join(in_buckets, "doc_id", "left_semi")
                  .select(F.col("doc_id").alias("node"), _shingle_set("text").alias("members"))
                  .dropDuplicates(["node"]), "members")

    # rows that share a doc_id but not their text are one document as well
    components = nodes.select("node", F.col("node").alias("component")).distinct()
    links = None
    for attempt in range(LEADER_ROUNDS + 1):
        members = buckets.join(components, "node").join(neighbours, "node")
        pairs = (_leader_pairs(members, attempt) if attempt < LEADER_ROUNDS
                 else _remaining_pairs(members, components, sets))
        found = stored(_confirmed(pairs, nodes, sets), "links")
        if found.isEmpty():
            if attempt < LEADER_ROUNDS:
                continue
            break
        links = found if links is None else links.unionByName(found)
        components = stored(
            nodes.select("node").distinct().join(connected_components(links, "node", "other"), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")), "components")

    classes = (nodes.join(components, "node")
               .select(F.col("set_hash").alias("hash"), F.col("n_shingles").alias("size"), "component"))
    return (sketches.join(classes, (F.col("set_hash") == F.col("hash")) & (F.col("n_shingles") == F.col("size")),
                          "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = pairs.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()
    one = nodes.select("node", F.col("bands").alias("left"), F.col("n_shingles").alias("n_left"))
    two = nodes.select(F.col("node").alias("other"), F.col("bands").alias("right"),
                       F.col("n_shingles").alias("n_right"))
    likely = (pairs.join(one, "node").join(two, "other")
              .where(_estimated("left", "right", "n_left", "n_right")
                     >= MIN_SIMILARITY_PERCENT / 100 - ESTIMATE_MARGIN)
              .select("node", "other"))
    common = F.size(F.array_intersect("members", "other_members")).cast("long")
    union = F.size("members") + F.size("other_members") - common
    return (likely.join(sets, "node")
            .join(sets.select(F.col("node").alias("other"), F.col("members").alias("other_members")), "other")
            .where(100 * common >= MIN_SIMILARITY_PERCENT * union).select("node", "other"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with all their columns, one for each group of near duplicates.

    The document with the group's smallest doc_id stays; if several rows
    carry it, one of them stays.  Rows without a doc_id all stay.
    """
    marked = stored(near_duplicates(docs).where("doc_id is not null").groupBy("doc_id")
                    .agg(F.min("kept").alias("kept"), F.count("*").alias("n_rows")).where("not kept or n_rows > 1"),
                    "marked")
    # only rows that share a doc_id are gathered; all others stay where they are
    repeated = docs.join(marked.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(marked.select("doc_id"), "doc_id", "left_anti").unionByName(repeated)
