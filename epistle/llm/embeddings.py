"""Near-duplicate embeddings: exact threshold pairs by cover trees.

Vectors of one label link when their cosine reaches a threshold, which for
unit vectors is a largest distance. Equal vectors are one point with a count.
Points of a label are dealt to cells around pivots, about one pivot for every
block-full of points, and cells to blocks of bounded size. Two blocks need a
comparison only if their pivots are no further apart than both covering radii
and the threshold distance allow. Within a task each block becomes a cover
tree, whose levels halve the radius, and two trees are traversed together:
node pairs too far apart are dropped whole, node pairs close enough are linked
whole, and only the others are opened. Points without close company stay
together in a leaf, and leaves are compared by matrix products.

Links are returned as counts and as edges of a spanning forest, never as all
pairs, so a group of thousands of near copies costs what it has rows. Where
nothing rules pairs out, as among vectors in random directions, the number of
cosines still grows with the square of a label's size.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import cut, ship_package, table
from epistle.llm.components import connected_components

BLOCK = 1 << 19  # numbers in the vectors of a block: 8,192 vectors of 64
LEAF = 256  # nodes of so few points aren't divided
CENTRES = 32  # balls tried in dividing a node
COMPANY = 16  # fewer points in a ball aren't worth a node
STRIP = 1 << 22  # cosines held at once
SLACK = 1e-7  # covers rounding in distances; pairs within it are decided by their cosine


@dataclass
class Node:
    """Points within ``radius`` of the point ``centre``; a leaf has no children."""

    centre: int
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(units: np.ndarray, points: np.ndarray, reach: float = 2.0) -> Node:
    """A tree over rows ``points`` of ``units``, each level with half the reach of the one above.

    Points that no ball of a level gathers with others form one leaf of that level.
    """
    own = units[points]
    radius = float(np.sqrt(np.maximum(0, 2 - 2 * own @ own[0]).max())) if len(points) > 1 else 0.0
    node = Node(int(points[0]), radius, points)
    if len(points) <= LEAF or radius <= SLACK:
        return node
    while reach / 2 >= radius:
        reach /= 2
    reach /= 2
    left, alone = points, []
    for _ in range(CENTRES):
        near = 2 - 2 * own @ own[0] <= reach * reach
        near[0] = True
        if near.sum() >= COMPANY:
            node.children.append(cover_tree(units, left[near], reach))
        else:
            alone.append(left[near])
        left, own = left[~near], own[~near]
        if not len(left):
            break
    rest = np.concatenate([*alone, left])
    if node.children and len(rest):
        apart = np.sqrt(np.maximum(0, 2 - 2 * units[rest] @ units[rest[0]]).max())
        node.children.append(Node(int(rest[0]), float(apart), rest))
    return node


class Links:
    """Counts of linked vectors for each point, and a forest that joins linked points."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.found, self.root = weights, np.zeros(len(weights), np.int64), np.arange(len(weights))

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give the points ``a[i]`` and ``b[i]`` the same root, the smallest point of their group."""
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]

    def all_between(self, a: np.ndarray, b: np.ndarray) -> None:
        self.found[a] += self.weights[b].sum()
        self.found[b] += self.weights[a].sum()
        both = np.concatenate([a, b])
        self.join(both, np.full(len(both), both[0]))

    def all_within(self, a: np.ndarray) -> None:
        self.found[a] += self.weights[a].sum() - self.weights[a]
        self.join(a, np.full(len(a), a[0]))

    def close_between(self, a: np.ndarray, b: np.ndarray, units: np.ndarray, threshold: float) -> None:
        """Link the pairs whose cosine reaches ``threshold``; ``a`` and ``b`` have no common point or are the same.

        Single precision finds the rows and columns that may have such a pair, and double precision decides.
        """
        within, rough = a is b, threshold - 2e-7 * (units.shape[1] + 8)
        all_b, step = units[b].astype(np.float32), max(1, STRIP // len(b))
        for start in range(0, len(a), step):
            some, others = a[start:start + step], b[start:] if within else b
            may = units[some].astype(np.float32) @ all_b[len(b) - len(others):].T >= rough
            if within:
                np.fill_diagonal(may, False)
            rows = np.flatnonzero(may.any(1))
            if not len(rows):
                continue
            columns = np.flatnonzero(may[rows].any(0))
            close = units[some[rows]] @ units[others[columns]].T >= threshold
            if within:  # each pair once
                close &= rows[:, None] < columns
            i, j = np.nonzero(close)
            i, j = some[rows[i]], others[columns[j]]
            np.add.at(self.found, i, self.weights[j])
            np.add.at(self.found, j, self.weights[i])
            self.join(i, j)


def traverse(a: Node, b: Node, units: np.ndarray, threshold: float, links: Links) -> None:
    """Link all points of ``a`` with those of ``b`` whose cosine reaches ``threshold``; a tree meets itself once."""
    most = float(np.sqrt(2 - 2 * threshold))
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        if a is b:
            if 2 * a.radius <= most - SLACK:
                links.all_within(a.points)
            elif a.children:
                pairs += [(p, q) for i, p in enumerate(a.children) for q in a.children[i:]]
            else:
                links.close_between(a.points, a.points, units, threshold)
            continue
        apart = float(np.sqrt(max(0.0, 2 - 2 * units[a.centre] @ units[b.centre])))
        if apart - a.radius - b.radius > most + SLACK:
            continue
        if apart + a.radius + b.radius <= most - SLACK:
            links.all_between(a.points, b.points)
        elif not a.children and not b.children:
            links.close_between(a.points, b.points, units, threshold)
        elif a.children and (a.radius >= b.radius or not b.children):  # the wider node is opened
            pairs += [(p, b) for p in a.children]
        else:
            pairs += [(a, q) for q in b.children]


def _block_links(threshold: float):
    """Compare the two blocks of a pair (or one with itself); a row for each point with links."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("point", kind="stable").reset_index(drop=True)
        units, links = np.stack(rows["unit"].to_numpy()), Links(rows["n"].to_numpy())
        sides = [np.flatnonzero(rows["side"].to_numpy() == side) for side in (0, 1)]
        trees = [cover_tree(units, side) for side in sides if len(side)]
        traverse(trees[0], trees[-1], units, threshold, links)
        points = rows["point"].to_numpy()
        linked = np.flatnonzero(links.found)
        return pd.DataFrame({"point": points[linked], "found": links.found[linked],
                             "root": points[links.root[linked]]})

    return compare


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links and groups of vectors with equal labels and a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding (array of numbers) and label. A null
    label, and a vector that is null, empty, zero or has a null or non-finite
    component, links with nothing; so do vectors of different lengths. Returns
    one row per row of ``vectors``: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id that links reach, itself
    included) and kept (vec_id = component_id). Copies of a row count as
    vectors of their own.
    """
    ship_package()
    numbers = F.col("embedding").cast("array<double>")
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda so_far, x: so_far + x * x))
    usable = F.col("label").isNotNull() & F.coalesce((F.col("length") > 0) & (F.col("length") < float("inf")), F.lit(False))
    read = cut(vectors.select("vec_id", "label", numbers.alias("v")).withColumn("length", length).withColumn(
        "unit", F.when(usable, F.transform("v", lambda x: x / F.col("length")))).select("vec_id", "label", "unit"))
    # Equal vectors are one point, named by a hash of what makes them equal.
    points = read.where("unit is not null").groupBy("label", "unit").agg(F.count("*").alias("n"), F.min("vec_id").alias("smallest")).withColumn(
        "point", F.xxhash64("label", "unit"))
    points = points.withColumn("kind", F.xxhash64("label", F.size("unit")))  # only these are compared
    full = F.greatest(F.lit(1), F.floor(F.lit(BLOCK) / F.size("unit")))
    # One point in a block-full, chosen by its hash, is a pivot.
    pivots: dict[int, list[list[float]]] = {}
    for kind, unit in points.where(F.pmod("point", full) == 0).select("kind", "unit").collect():
        pivots.setdefault(kind, []).append(unit)
    blocked = cut(_dealt(points, pivots))
    pairs = _block_pairs(blocked, pivots, float(np.sqrt(2 - 2 * threshold)))
    sides = blocked.join(pairs.select(F.col("a").alias("block"), F.lit(0).alias("side"), "pair"), "block").unionByName(
        blocked.join(pairs.where("a <> b").select(F.col("b").alias("block"), F.lit(1).alias("side"), "pair"), "block"))
    found = cut(sides.select("pair", "side", "point", "n", "unit").groupBy("pair").applyInPandas(
        _block_links(threshold), "point bigint, found bigint, root bigint"))
    groups = connected_components(found.select(F.col("point").alias("a"), F.col("root").alias("b")))
    linked = blocked.select("point", "label", "unit", "n", "smallest").join(
        found.groupBy("point").agg(F.sum("found").alias("found")), "point", "left").join(
        groups.withColumnRenamed("node", "point"), "point", "left").withColumn("component", F.coalesce("component", "point"))
    roots = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_point = linked.join(roots, "component").select("point", (F.coalesce("found", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id")
    named = read.select("vec_id", F.when(F.col("unit").isNotNull(), F.xxhash64("label", "unit")).alias("point"))
    return named.join(of_point, "point", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _dealt(points: DataFrame, pivots: dict[int, list[list[float]]]) -> DataFrame:
    """Points with their nearest pivot, the distance to it, and their block of that cell, of about BLOCK numbers."""
    centres = {kind: np.array(own) for kind, own in pivots.items()}

    @F.pandas_udf("cell int, away double")
    def nearest(kinds: pd.Series, units: pd.Series) -> pd.DataFrame:
        cell, away = np.zeros(len(units), np.int32), np.full(len(units), 2.0)
        for kind, rows in kinds.groupby(kinds).indices.items():
            if kind in centres:
                near = np.stack(units.iloc[rows].to_numpy()) @ centres[kind].T
                cell[rows], away[rows] = near.argmax(1), np.sqrt(np.maximum(0, 2 - 2 * near.max(1)))
        return pd.DataFrame({"cell": cell, "away": away})

    placed = points.withColumn("at", nearest("kind", "unit")).select("*", "at.cell", "at.away").drop("at")
    sizes = placed.groupBy("kind", "cell").agg(F.ceil(F.sum(F.size("unit")) / BLOCK).alias("blocks"))
    # There is about one cell for each block, so the sizes are few whatever the number of points.
    return placed.join(F.broadcast(sizes), ["kind", "cell"]).withColumn(
        "block", F.xxhash64("kind", "cell", F.pmod(F.xxhash64("point"), "blocks"))).drop("blocks")


def _block_pairs(blocked: DataFrame, pivots: dict[int, list[list[float]]], most: float) -> DataFrame:
    """Pairs of blocks of one kind that can hold a link, each block with itself included."""
    centres = blocked.sparkSession.createDataFrame(
        [(kind, i, unit) for kind, own in pivots.items() for i, unit in enumerate(own)], "kind bigint, cell int, centre array<double>")
    # A kind without a pivot is one cell.
    blocks = blocked.groupBy("kind", "cell", "block").agg(F.max("away").alias("radius")).join(centres, ["kind", "cell"], "left")
    others = blocks.select("kind", F.col("block").alias("b"), F.col("radius").alias("reach"), F.col("centre").alias("other"))
    cosine = F.aggregate(F.zip_with("centre", "other", lambda x, y: x * y), F.lit(0.0), lambda so_far, x: so_far + x)
    apart = F.coalesce(F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * cosine)), F.lit(0.0))
    return blocks.join(others, "kind").where(
        (F.col("block") <= F.col("b")) & (apart <= F.col("radius") + F.col("reach") + most + SLACK)).select(
        F.col("block").alias("a"), "b", F.xxhash64("block", "b").alias("pair"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return near_duplicates(table(spark, data_dir, "embeddings"))
