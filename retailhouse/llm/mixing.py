"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words.  All its documents are taken as
often as the target holds the whole source; the rest is a sample of fixed
size, filled in the order of random odds divided by inclusion odds.
Documents that are large against this rest are settled first, up to their
share of it, so that none of them ends the sample early.  What a source gives
is described by one row, so applying a mix moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.text import WORD_PATTERN, stored, text_or_empty

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
ROWS_PER_SLICE = 5_000
DRAWS = 2 ** 52
LARGE = 20  # a document is large from this part of what its source has to give


def words(text: Column | str) -> Column:
    return F.regexp_count(text_or_empty(text), F.lit(WORD_PATTERN)).cast("long")


def draw(key: Column | str, text: Column | str) -> Column:
    """A number between 0 and 1 that a document always draws again."""
    return (F.pmod(F.xxhash64(key, text), F.lit(DRAWS)) + 0.5) / DRAWS


def source_targets(sizes: DataFrame) -> DataFrame:
    """Return source, source_size and target for each source, from rows of source and size.

    Sources in the order of their names, the missing one last, weigh 1, 2, 3
    and so on again, and share the words of all sources by weight.  No target
    exceeds three times its source; the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit", "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.pmod(F.col("place") - 1, F.lit(len(WEIGHTS))) + 1))
    # one row per source from here on
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight)
              .withColumn("limit", MAX_COPIES * F.col("source_size") / F.col("weight")))
    # sources reach their limit in the order of limit per weight; what is left is shared by the rest
    left = (F.sum("source_size").over(Window.partitionBy())
            - MAX_COPIES * (F.sum("source_size").over(by_limit.rowsBetween(Window.unboundedPreceding, 0))
                            - F.col("source_size")))
    shared = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    totals = totals.withColumn("share", left / shared)
    level = F.first(F.when(F.col("share") < F.col("limit"), F.col("share")), ignorenulls=True).over(
        by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.when(F.col("share") >= F.col("limit"), MAX_COPIES * F.col("source_size")).otherwise(
        F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return (totals.withColumn("level_target", F.least(target, MAX_COPIES * F.col("source_size")).cast("double"))
            .select("source", "source_size", F.col("level_target").alias("target")))


CHOICE = ["whole_copies", "small_size", "large_draws", "last_draw", "filling_draw"]


def _settle_large(ranked: DataFrame, small: Column) -> DataFrame:
    """One row per source: the draws of the large documents it gives, and the rest that is left for small ones.

    Large documents get their share of the rest, in the order of their odds;
    one that does not fit is passed over.  Those larger than the whole rest
    cannot be taken.
    """
    fits = ~small & (F.col("size") <= F.col("rest"))
    # those far down the order have no chance; so a list holds some hundred documents
    near = fits & ((F.col("odds") <= 10) | (F.col("chance") > 0.1))
    listed = ranked.groupBy(F.col("of").alias("large_of")).agg(
        F.first("rest").alias("whole_rest"), F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0)).alias("large_words"),
        F.coalesce(F.sum(F.when(small, F.col("size"))), F.lit(0)).alias("small_words"),
        F.sort_array(F.collect_list(F.when(near, F.struct("odds", "size", "draw")))).alias("candidates"))
    share = F.coalesce(F.try_divide(F.col("whole_rest") * F.col("large_words"), F.col("large_words") + F.col("small_words")),
                       F.lit(0.0))

    def take(taken: Column, one: Column) -> Column:
        room = (taken["words"] + one["size"] / 2 <= F.col("share")) & (taken["words"] + one["size"] <= F.col("whole_rest"))
        return F.when(room, F.struct((taken["words"] + one["size"]).alias("words"),
                                     F.concat(taken["draws"], F.array(one["draw"])).alias("draws"))).otherwise(taken)

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<double>").alias("draws"))
    return (listed.withColumn("share", share).withColumn("taken", F.aggregate("candidates", nothing, take))
            .select("large_of", F.col("taken.draws").alias("large_draws"),
                    (F.col("whole_rest") - F.col("taken.words")).alias("rest")))


def _sampled(drawn: Column, size: Column) -> Column:
    return F.coalesce(F.when(size <= F.col("small_size"), drawn <= F.col("last_draw"))
                      .otherwise(F.array_contains("large_draws", drawn)), F.lit(False))


def plan_mix(sizes: DataFrame) -> DataFrame:
    """One row per source: source_size, target, whole_copies, and which documents come once more.

    These are the ones up to last_draw that are not above small_size, those
    at large_draws, and the one at filling_draw.

    `sizes` holds doc_id, source, size and draw.  It is read several times, so
    it should be stored.
    """
    targets = source_targets(sizes).withColumn(
        "whole_copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
        .otherwise(F.lit(0)).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole_copies") * F.col("source_size"))
    chance = F.try_divide("rest", "source_size")
    slices = sizes.count() // ROWS_PER_SLICE + 1
    targets = targets.withColumn("small_size", F.col("rest") / LARGE)
    named = targets.select(F.col("source").alias("of"), "rest", "small_size", chance.alias("chance")).where("rest > 0")
    odds = F.try_divide(F.col("draw") * (1 - F.col("chance")), (1 - F.col("draw")) * F.col("chance"))
    ranked = sizes.join(named, F.col("source").eqNullSafe(F.col("of"))).withColumn("odds", odds)
    small = F.col("size") <= F.col("small_size")
    large = stored(_settle_large(ranked, small), "large")
    ranked = (ranked.where(small).drop("rest")
              .join(large.select(F.col("large_of"), "rest"), F.col("of").eqNullSafe(F.col("large_of")))
              # a source's odds rise with the draw, so slices of the draw keep their order and hold equally many
              .withColumn("slice", F.floor(F.col("draw") * slices)))
    sums = (ranked.groupBy("of", "slice").agg(F.sum("size").alias("words"))
            .select(F.col("of").alias("sum_of"), F.col("slice").alias("sum_slice"),
                    (F.sum("words").over(Window.partitionBy("of").orderBy("slice")) - F.col("words"))
                    .alias("earlier")))
    in_slice = (Window.partitionBy("of", "slice").orderBy("odds", "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, 0))
    taken = (ranked.withColumn("so_far", F.sum("size").over(in_slice))
             .join(sums, F.col("of").eqNullSafe(F.col("sum_of")) & (F.col("slice") == F.col("sum_slice")))
             .where(F.col("earlier") + F.col("so_far") <= F.col("rest"))
             .groupBy(F.col("of").alias("taken_of")).agg(F.max("draw").alias("last_draw"), F.sum("size").alias("words")))
    plan = stored(targets.drop("rest").join(large, F.col("source").eqNullSafe(F.col("large_of")), "left")
                  .join(taken, F.col("source").eqNullSafe(F.col("taken_of")), "left")
                  .withColumn("gap", F.col("rest") - F.coalesce("words", F.lit(0)))
                  .select("source", "source_size", "target", "whole_copies", "small_size", "large_draws", "last_draw", "gap"),
                  "mix")
    # one more document fills what is left of the target: the one whose size comes nearest to it
    gaps = plan.select(F.col("source").alias("of"), "small_size", "large_draws", "last_draw", "gap").where("gap > 0")
    distance = F.abs(F.col("size") - F.col("gap"))
    filling = (sizes.join(gaps, F.col("source").eqNullSafe(F.col("of")))
               .where(~_sampled(F.col("draw"), F.col("size")) & (distance < F.col("gap")))
               .groupBy(F.col("of").alias("filled")).agg(F.min(F.struct(distance, "draw"))["draw"].alias("filling_draw")))
    return (plan.join(filling, F.col("source").eqNullSafe(F.col("filled")), "left")
            .select("source", "source_size", "target", *CHOICE))


def measured(docs: DataFrame) -> DataFrame:
    """The doc_id, source, size and draw of each document."""
    return docs.select("doc_id", "source", words("text").alias("size"), draw("doc_id", "text").alias("draw"))


def copies(drawn: Column, size: Column) -> Column:
    """How often the mix takes a document, from its draw, its size and its source's row of the plan."""
    once_more = _sampled(drawn, size) | drawn.eqNullSafe(F.col("filling_draw"))
    return F.col("whole_copies") + once_more.cast("int")


def mix_report(docs: DataFrame) -> DataFrame:
    """Return doc_id, size, source_size, target and taken for each document.

    Sizes count words; a missing text has none.  taken is the number of words
    that the mix takes from the document, copies included.
    """
    sizes = stored(measured(docs), "sizes")
    plan = stored(plan_mix(sizes), "mix").withColumnRenamed("source", "plan_source")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * copies(F.col("draw"), F.col("size"))).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, one row per copy."""
    plan = (stored(plan_mix(stored(measured(docs), "sizes")), "mix")
            .select(F.col("source").alias("_source"), *CHOICE))
    drawn = docs.select(F.struct(*docs.columns).alias("_doc"), F.col("source").alias("_of"),
                        draw("doc_id", "text").alias("_drawn"), words("text").alias("_size"))
    return (drawn.join(plan, F.col("_of").eqNullSafe(F.col("_source")))
            .select(F.explode(F.array_repeat("_doc", copies(F.col("_drawn"), F.col("_size")))).alias("_doc")).select("_doc.*"))
