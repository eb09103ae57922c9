"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailhouse.llm.text import stored


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Reconnect neighbours of each node to the least node around it: the larger neighbours, or the smaller ones."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a > b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node on the larger side of a link has that link only."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up")))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where(
        "up > 1 or up = 1 and least = 0").isEmpty()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Return (node, component) for every linked node; component is the smallest node within reach.

    Alternates two steps that hang neighbours below the least node they know,
    until the graph is one star per component.  Links always lead from a
    larger node to a smaller one, so the centre of a star is its least node.
    The number of rounds grows with the logarithm of a component's size.  A
    node linked only with itself, or with null, is not returned.
    """
    links = stored(links.select(F.greatest(one, other).alias("a"), F.least(one, other).alias("b"))
                   .where(F.col(one).isNotNull() & F.col(other).isNotNull()).where("a > b").distinct(), "stars")
    while not _are_stars(links):
        links = stored(_towards_least(_towards_least(links, larger=True), larger=False), "stars")
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
