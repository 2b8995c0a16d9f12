"""Connected components of a link table, by alternating star contractions on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links don't matter.
    Returns ``node`` and ``component`` (the smallest node it reaches), one row per node that
    is not itself the smallest of its component.  Each round attaches every node's neighbours
    to the smallest node near it; groups of any size take a number of rounds that is
    logarithmic in their diameter, and every round is a checkpoint.
    """
    work_root(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .where("u > v").distinct().checkpoint())
    while True:
        ends = edges.select(F.inline(F.array(
            F.struct(F.col("u").alias("node"), F.col("v").alias("near"), F.lit(1).alias("up")),
            F.struct(F.col("v").alias("node"), F.col("u").alias("near"), F.lit(0).alias("up")))))
        # Done once every node has either one smaller neighbour or only larger ones.
        if ends.groupBy("node").agg(F.sum("up").alias("smaller"), F.count("*").alias("all")).where("smaller > 0 and all > 1").isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        # Larger neighbours of every node move to the smallest node in its neighbourhood.
        lows = ends.groupBy(F.col("node").alias("v")).agg(F.least(F.min("near"), F.col("node")).alias("low"))
        large = edges.join(lows, "v").select("u", F.col("low").alias("v"))
        # Smaller neighbours of every node, and the node itself, move to the smallest of them.
        lows = large.groupBy("u").agg(F.min("v").alias("low"))
        edges = (large.join(lows, "u")
                 .select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u > v").distinct().checkpoint())
