"""Sales landings that were delivered more than once, told apart from genuine equal sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE = ["store_id", "product_id", "qty", "revenue"]


def common_divisor(counts: str) -> Column:
    """The greatest number that divides every count of an array."""
    divisors = F.filter(F.sequence(F.lit(1), F.array_min(counts)), lambda k: F.forall(counts, lambda n: n % k == 0))
    return F.when(F.size(counts) == 1, F.element_at(counts, 1)).otherwise(F.array_max(divisors))


def remove_replayed_sales(sales: DataFrame) -> DataFrame:
    """Each landing's lines once, as (sale_date, store, product, quantity, revenue), repeats within it kept.

    A landing is all lines with one timestamp.  If every distinct line in it
    occurs a multiple of k times, it was delivered k times at once.  Of
    landings of one day that hold the same lines, one stays.  Lines without a
    timestamp belong to no landing and all stay.

    Lines are counted first, so that all further work is on distinct lines.
    One aggregate then tells what there is to know of a landing: its k, and sums
    of hashes of its lines by which landings are compared.  The sums take each
    line as often as it occurs, so dividing them by k gives those of one delivery.
    Counted lines are moved by timestamp only once, to meet the landings that stay.
    """
    counted = sales.where("date is not null").groupBy("date", *LINE).agg(F.count("*").alias("n"))
    nulls = [F.isnull(c) for c in LINE]    # hashes skip NULLs
    sums = {"total": F.col("n")}
    for seed in (1, 2):
        line = F.xxhash64(F.lit(seed), *LINE, *nulls)
        sums |= {f"high{seed}": F.shiftright(line, 32) * F.col("n"),    # sums of halves do not overflow
                 f"low{seed}": F.shiftright(F.shiftleft(line, 32), 32) * F.col("n")}
    # a landing has few different counts, however many lines it holds
    landings = counted.groupBy("date").agg(
        F.collect_set("n").alias("counts"), F.count("*").alias("lines"), *[F.sum(v).alias(name) for name, v in sums.items()]
    ).withColumn("times", common_divisor("counts"))
    kept = landings.groupBy(F.col("date").cast("date"), "lines", *[F.expr(f"{name} div times") for name in sums]).agg(
        F.min(F.struct("date", "times")).alias("landing")).select("landing.*")
    lines = counted.join(kept, "date").select(
        F.col("date").cast("date").alias("sale_date"), *LINE, F.explode(F.sequence(F.lit(1), F.expr("n div times"))).alias("copy"))
    undated = sales.where("date is null").select(F.col("date").cast("date").alias("sale_date"), *LINE)
    # Spark keeps column aliases below the first part of a union; there, the two uses of the count would not share a shuffle
    return undated.unionByName(lines.drop("copy"))
