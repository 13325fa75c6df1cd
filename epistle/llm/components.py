"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistle.llm.common import cut


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge with the smallest node it can reach.

    ``edges`` has two bigint columns, ``a`` and ``b``. Direction, repeats,
    self-loops and rows with a null end don't matter. Returns ``node`` and
    ``component``, one row per node with an edge to another node; a graph
    without such edges gives no rows.

    Large-star and small-star steps alternate until the edges no longer
    change: each step points the neighbours of a node to the smallest of them,
    so chains shorten by a constant factor and every step handles as many rows
    as there are edges. Each step is written to the shared folder.
    """
    stars = cut(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .where("a is not null and b is not null and u > v").distinct())
    state = _digest(stars)
    while state[0]:
        both = stars.union(stars.select("v", "u")).toDF("x", "y")
        smallest = both.groupBy("x").agg(F.least("x", F.min("y")).alias("m"))
        large = both.join(smallest, "x").where("y > x").select(F.col("y").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = cut(small.union(lowest.select("u", "m")).distinct())
        before, state = state, _digest(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and two order-free checksums of them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                           F.sum(F.hash("u", "v").cast("bigint"))).first())
