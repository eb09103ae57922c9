"""Rendezvous sharding of records over weighted shards.

Every shard draws a score for every key, and the highest score wins.  A new
shard can only win keys over from others, so no key moves between old shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.ranks import number_within
from retailhouse.llm.text import stored, text_or_empty

SHARDS = 8
DRAWS = 2 ** 52


def shard_of(key: Column | str, weights: list[float]) -> Column:
    """The shard of a key, from 0; a shard wins keys in proportion to its weight.  All null keys share a shard."""
    def score(shard: int, weight: float) -> Column:
        draw = (F.pmod(F.xxhash64(key, F.lit(shard)), F.lit(DRAWS)) + 0.5) / DRAWS
        return F.struct((-F.lit(float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights)]
    return F.array_max(F.array(*scores))["shard"]


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Place each document by its doc_id: its size, checksum, shard, slot within the shard, and shard after growth.

    The size is that of the UTF-8 text and a separator; a missing text has
    size 1 and checksum 0.  Slots of a shard run from 0 without gaps.
    grown_shard is the shard if one more of the same weight existed: the same
    as before, or the new one.  Rows that share a doc_id share a shard.
    """
    text = text_or_empty("text")
    placed = stored(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                                F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"),
                                shard_of("doc_id", [1.0] * shards).alias("shard"),
                                shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard")), "shards")
    return (number_within(placed, "shard", ["doc_id", "text_crc32", "size"], "slot", placed.count())
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
