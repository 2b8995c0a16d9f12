"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words.  Among all document rates that meet the targets and
stay within a maximum, entropy balancing takes those closest to 1 in relative entropy.  They have
the form ``min(max_copies, exp(t * size))`` with one multiplier ``t`` per source, which Newton
iterations on the convex dual find.  The iterations run on Spark over counts of documents by
source and size, as documents of one size share a rate.  Rates are then rounded to whole copies by
a hash of the document id, and a few passes correct each source's rounding error with documents
that are small enough to fit into it.

Edge cases: null and empty texts have size 0 and take no words; null is a source of its own, last in
order; empty tables give no rows; rows that repeat an id are decided alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.session import work_root

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on the document's id and the seed alone."""
    return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: int) -> DataFrame:
    """Size and target of every source.

    Sources in order take the weights in turn and share ``share`` times all words.  A target stops at
    ``max_copies`` times its source's size; the excess goes to the others by weight.
    """
    sources = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"), F.sum(F.signum("size")).alias("filled"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1))
    # Sources by the level at which they fill up.  The common level of those that don't is the
    # largest that remains after any number of full ones.
    limit = F.col("source_size") * max_copies
    filling = Window.orderBy(limit / F.col("weight"), "key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    rest = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = sources.withColumn("level", (F.sum("source_size").over(everything) * share
                                           - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest))
    return sources.select("key", "source_size", "filled", F.least(
        limit.cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target"))


def _rate(max_copies: int) -> Column:
    return F.when(F.col("full"), F.lit(float(max_copies))).otherwise(
        F.least(F.lit(float(max_copies)), F.exp(F.col("t") * F.col("size") / F.col("scale"))))


def _multipliers(sizes: DataFrame, sources: DataFrame, max_copies: int, tolerance: float, max_rounds: int) -> DataFrame:
    """The dual solution ``t`` of every source, by Newton steps kept inside a shrinking bracket."""
    counts = sizes.where("size > 0").groupBy("key", "size").agg(F.count("*").alias("n")).checkpoint()
    start = sources.select(
        "key", "target", (F.col("source_size") / F.greatest("filled", F.lit(1))).alias("scale"),
        (F.col("target") >= F.col("source_size") * max_copies * (1 - 1e-12)).alias("full"),
        F.lit(0.0).alias("t"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.lit(1.0).alias("error"))
    # Full sources take every document as often as possible, whatever their multiplier.
    state = start.where("not full")
    words, rate = F.col("n") * F.col("size"), _rate(max_copies)
    slope = F.when(rate < max_copies, words * rate * F.col("size") / F.col("scale")).otherwise(0.0)
    gap = F.col("taken") - F.col("target")
    low, high = F.when(gap < 0, F.col("t")).otherwise(F.col("low")), F.when(gap > 0, F.col("t")).otherwise(F.col("high"))
    step = F.col("t") - gap / F.when(F.col("slope") > 0, F.col("slope"))
    for _ in range(max_rounds):
        state = (counts.join(state, "key").groupBy(*state.columns).agg(F.sum(words * rate).alias("taken"), F.sum(slope).alias("slope"))
                 .withColumns({"low": low, "high": high, "step": step, "error": F.abs(gap) / F.col("target")})
                 .withColumn("t", F.when(F.col("error") <= tolerance, F.col("t"))
                             .when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                             .otherwise((F.col("low") + F.col("high")) / 2))
                 .select(*state.columns).checkpoint())
        if state.where(F.col("error") > tolerance).isEmpty():
            break
    return state.unionByName(start.where("full")).select("key", "scale", "full", F.round("t", 9).alias("t"))


def mix(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_copies: int = 2, tolerance: float = 1e-6,
        max_rounds: int = 60, corrections: int = 4) -> DataFrame:
    """Copies of every document that bring each source's words to its target.

    Returns the id, ``size`` (words), ``source_size``, ``target`` (of its source), ``copies`` and
    ``taken`` (copies times size), one row per document.
    """
    work_root(docs.sparkSession)
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size")).withColumn(
        "key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    sources = source_targets(sizes, weights, share, max_copies).checkpoint()
    solved = sources.join(_multipliers(sizes, sources, max_copies, tolerance, max_rounds), "key")
    rate = _rate(max_copies)
    chosen = (sizes.drop("source").join(solved, "key")
              .withColumn("copies", (F.floor(rate) + (_draw(0) < rate - F.floor(rate)).cast("int")).cast("int"))
              .select("id", "key", "target", "size", "copies").checkpoint())
    for turn in range(1, corrections + 1):
        # Documents that can gain or lose a copy without overshooting, in random order, as long as
        # they fit.  Only so many are drawn that a source of any size has a short list.
        gaps = chosen.groupBy("key", "target").agg((F.col("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap")).drop("target")
        movable = (chosen.join(gaps, "key")
                   .where((F.col("size") > 0) & (F.col("size") <= F.abs("gap"))
                          & F.when(F.col("gap") > 0, F.col("copies") < max_copies).otherwise(F.col("copies") > 0)))
        room = movable.groupBy("key").agg(F.sum("size").alias("room"))
        order = Window.partitionBy("key").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        moved = (movable.withColumn("draw", _draw(turn)).join(room, "key")
                 .where(F.col("draw") * F.col("room") <= 4 * F.abs("gap"))
                 .withColumn("sum", F.sum("size").over(order)).where(F.col("sum") <= F.abs("gap"))
                 .groupBy("id").agg(F.max(F.signum("gap")).cast("int").alias("change")))
        chosen = (chosen.join(moved, "id", "left")
                  .withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change").checkpoint())
    return chosen.join(sources.drop("target"), "key").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))
