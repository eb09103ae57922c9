"""Stores grouped by what they sell."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailhouse.config import work_root
from retailhouse.operators.dimensions import UNKNOWN
from retailhouse.operators.merge import one_row_per_key

# The search ends when no centre moves further than this; a store is then nearest to its own centre within twice as much.
SETTLED = 2.5e-7


def store_profiles(sales_stg: DataFrame, products_stg: DataFrame) -> DataFrame:
    """Per store, the share of each category in its quantity: (store_id, profile), categories in order of name.

    Only lines with a store and a positive quantity count.  A product that is
    missing or not listed belongs to 'Unknown'.
    """
    sold = (sales_stg.where("store_id is not null and qty > 0").groupBy("store_id", "product_id")
            .agg(F.sum("qty").alias("qty")))
    listed = one_row_per_key(products_stg.select("product_id", "category"), ["product_id"])
    by_category = (sold.join(listed, "product_id", "left")
                   .groupBy("store_id", F.coalesce("category", F.lit(UNKNOWN)).alias("category"))
                   .agg(F.sum("qty").alias("qty")))
    held = by_category.groupBy("store_id").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "qty"))).alias("held"), F.sum("qty").alias("total")
    ).checkpoint()
    names = sorted(row[0] for row in held.select(F.explode(F.map_keys("held"))).distinct().collect())
    share = [F.coalesce(F.try_element_at("held", F.lit(name)), F.lit(0)) / F.col("total") for name in names]
    return held.select("store_id", F.array(*share).cast("array<double>").alias("profile"))


def _distance(profile: Column, centre: Column) -> Column:
    squares = F.zip_with(profile, centre, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def _with_nearest(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each store with the position of its nearest centre (the first of equal ones) and the distance to it."""
    distances = F.transform(F.lit(centres), lambda centre: _distance(F.col("profile"), centre))
    return profiles.withColumn("distances", distances).select(
        "store_id", "profile", F.array_min("distances").alias("distance"),
        (F.array_position("distances", F.array_min("distances")) - 1).cast("int").alias("nearest"))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> tuple[list[float], float]:
    """The profile that lies farthest from all centres (the smallest store_id of equal ones) and its distance."""
    row = _with_nearest(profiles, centres).agg(
        F.max_by(F.struct("profile", "distance"), F.struct("distance", -F.col("store_id")))).first()[0]
    return list(row["profile"]), row["distance"]


def _means(assigned: DataFrame) -> dict[int, list[float]]:
    """Mean profile per centre position; exact sums, so the order in which tasks finish changes nothing."""
    sums = (assigned.select("nearest", F.posexplode("profile").alias("pos", "share")).groupBy("nearest", "pos")
            .agg(F.sum(F.col("share").cast("decimal(20,18)")).alias("held"), F.count("*").alias("n")).collect())
    means: dict[int, dict[int, float]] = {}
    for row in sums:
        means.setdefault(row["nearest"], {})[row["pos"]] = float(row["held"] / Decimal(row["n"]))
    return {position: [mean[pos] for pos in sorted(mean)] for position, mean in means.items()}


def store_segments(sales_stg: DataFrame, products_stg: DataFrame, k: int = 5) -> DataFrame:
    """Stores in at most ``k`` segments with similar profiles, and each store's distance from its segment's centre.

    The first centres are profiles that lie far apart.  Each pass gives every
    store to its nearest centre and moves the centres to the mean of their
    stores, until they stay.  A centre that loses all stores starts again at
    the store farthest from every centre.  With fewer than ``k`` distinct
    profiles, each is a segment of its own.  Segments are numbered by their
    smallest store_id; a rerun gives the same ones.

    The stores stay distributed: only the centres, one number per category
    each, pass through the driver.
    """
    work_root(sales_stg.sparkSession)  # names the checkpoint folder where a local session has none
    profiles = store_profiles(sales_stg, products_stg).checkpoint()
    first = profiles.agg(F.min_by("profile", "store_id")).first()[0]
    if first is None:
        return profiles.select("store_id", F.lit(1).alias("segment"), F.lit(0.0).alias("distance"))
    centres = [list(first)]
    while len(centres) < k:
        profile, distance = _farthest(profiles, centres)
        if distance == 0:
            break
        centres.append(profile)
    while True:
        means = _means(_with_nearest(profiles, centres))
        moved = [means.get(position, centre) for position, centre in enumerate(centres)]
        lost = [position for position in range(len(centres)) if position not in means]
        if lost:
            moved[lost[0]] = _farthest(profiles, moved)[0]
        elif max(math.dist(old, new) for old, new in zip(centres, moved)) <= SETTLED:
            break
        centres = moved
    assigned = _with_nearest(profiles, centres)
    smallest = sorted((row[1], row[0]) for row in assigned.groupBy("nearest").agg(F.min("store_id")).collect())
    number = {position: i for i, (_, position) in enumerate(smallest, 1)}
    return assigned.select(
        "store_id", F.get(F.lit([number[p] for p in range(len(centres))]), F.col("nearest")).alias("segment"),
        _distance(F.col("profile"), F.get(F.lit(moved), F.col("nearest"))).alias("distance"))
