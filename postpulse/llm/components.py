"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import checkpointed


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """(node, low) where low is the smallest of the node and its partners."""
    return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))


def _round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges (u > v)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = (
        both.join(_to_smallest(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("low").alias("v"))
        .distinct()
    )
    small = large.join(_to_smallest(large), "u").select(
        F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
        .alias("e")
    )
    return small.select("e.u", "e.v").where(F.col("u") > F.col("v")).distinct()


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); root is the smallest node.

    Rounds go on until nothing changes; their number grows with the logarithm
    of the longest chain.  Each round is aggregates and joins by node, followed
    by a reliable checkpoint.  Self-loops and repeated edges are allowed; an
    empty table gives an empty result.
    """
    a, b = F.col("a"), F.col("b")
    now = checkpointed(spark, edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    loops = now.where(F.col("u") == F.col("v"))
    now = now.where(F.col("u") > F.col("v"))
    seen = None
    while True:
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        now = checkpointed(spark, _round(now))
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = now.unionByName(loops).select(F.col("v").alias("node"), F.col("v").alias("root"))
    return stars.unionByName(roots).groupBy("node").agg(F.min("root").alias("root"))
