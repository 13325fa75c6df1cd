"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two columns of one type, ``a`` and ``b``. Direction, repeats,
    self-loops and rows with a null end don't matter. Returns ``node`` and
    ``component``, one row per node with an edge to another node; a graph
    without such edges gives no rows.

    Every step first points the larger neighbours of a node to its smallest
    one, then the smaller neighbours too, so chains shorten by a constant
    factor while the number of edges doesn't grow. Each step is written to the
    shared folder.
    """
    shared_dir(edges.sparkSession)
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    before = None
    while (state := _checksums(stars)) != before and state[0]:
        before = state
        both = stars.union(stars.select("v", "u")).toDF("x", "y")
        lowest = both.groupBy("x").agg(F.least("x", F.min("y")).alias("low"))
        larger = both.join(lowest, "x").where("y > x").select(F.col("y").alias("u"), F.col("low").alias("v")).distinct()
        parents = larger.groupBy("u").agg(F.min("v").alias("low"))
        others = larger.join(parents, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = others.union(parents).distinct().checkpoint()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(stars.select("v", "v").distinct())


def _checksums(edges: DataFrame) -> tuple:
    """Number of edges and two checksums that don't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v").cast("bigint"))).first())
