"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a target number of words. The documents of one source are
taken ``target / size`` times on average: first whole copies, then one more
copy for a sample. The cube method draws that sample so that the words and the
documents it takes come out as planned: the inclusion probabilities move
within the null space of both totals until they reach 0 or 1, and only the few
documents left at the end are decided by chance.

A long document left for chance would spoil the total of its source. So the
documents that make up more than a thousandth of a target are decided first,
and the others' probabilities make up for each of them.

A source may hold a third of all rows, so its documents are dealt into blocks
of bounded size. Each block leaves at most two undecided documents, which meet
in new blocks, until one block is left for a source.
"""

from __future__ import annotations

import hashlib
import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistle.llm.common import WORD, cut, filled, ship_package, table

SHARE, WEIGHTS, MOST_COPIES = 1.5, (3, 1, 2), 2
BLOCK = 4096
LONG = 1000  # a document is long if it has more than this part of its source's target
_EDGE = 1e-9


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target``: words each source has and should give.

    ``sizes`` has source and size. The sources, by code point with null last,
    weigh 3, 1, 2, repeating, and share 1.5 times all words; a source gives at
    most twice its size, and what is above goes to the others by weight. That
    makes every target the smaller of twice the size and the weight times one
    common level, found by walking through the sources in the order in which
    they fill up.
    """
    totals = cut(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.lit(list(WEIGHTS)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1))
    ranked = totals.withColumn("weight", weight.cast("double")).withColumn(
        "full_at", MOST_COPIES * F.col("source_size") / F.col("weight"))
    whole = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    # The level if just the sources before this one were full. It rises up to the first source that does not fill
    # up and falls after it, so the common level is the highest.
    words_left = SHARE * F.sum("source_size").over(whole) - MOST_COPIES * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return ranked.withColumn("level", words_left / weight_left).select("source", "source_size", F.least(
        MOST_COPIES * F.col("source_size").cast("double"), F.col("weight") * F.max("level").over(whole)).alias("target"))


def settle_long(sizes: list[float], counts: list[float], start: float, others: tuple[float, ...],
                chance: random.Random) -> tuple[list[float], float, float]:
    """Decide long documents one by one, and what the probabilities of the others become.

    All documents start with probability ``start``. ``others`` has the rows of
    the shorter documents, their words, the sum of their squared sizes, and
    their least and greatest size. What a decision adds or takes away is spread
    over all undecided documents: by a linear function of size that keeps the
    words and the documents, or else evenly, which keeps the words. A document
    is taken by its own probability if the target can be met with and without
    it, and otherwise as the target is missed by less. Returns the decisions,
    and ``base`` and ``slope`` of the others' probability, base + slope * size.
    """
    behind = [others]
    for s, n in zip(sizes[:0:-1], counts[:0:-1]):
        rows, words, squares, least, most = behind[-1]
        behind.append((rows + n, words + n * s, squares + n * s * s, min(least, s), max(most, s)))
    base, slope, decided = start, 0.0, []
    for s, n, (rows, words, squares, least, most) in zip(sizes, counts, reversed(behind)):
        own, spread = base + slope * s, rows * squares - words * words
        linear = []
        for taken in (0, 1):
            if spread > _EDGE * rows * squares:
                due = (own - taken) * n / spread
                line = base + due * (squares - s * words), slope + due * (s * rows - words)
                if all(0 <= line[0] + line[1] * size <= 1 for size in (least, most)):
                    linear.append(line)
        needed = [base * words + slope * squares + (own - taken) * n * s for taken in (0, 1)]
        missed = [max(-x, x - words, 0.0) for x in needed]
        take = int(chance.random() < own if max(missed) <= _EDGE * n * s else missed[1] < missed[0])
        if len(linear) == 2:
            base, slope = linear[take]
        else:
            base, slope = min(max(needed[take] / words, 0.0), 1.0) if words else 0.0, 0.0
        decided.append(float(take))
    return decided, base, slope


def fly(sizes: list[float], counts: list[float], chances: list[float], chance: random.Random) -> list[float]:
    """Move inclusion probabilities until at most two lie strictly between 0 and 1.

    Each move changes three undecided rows along the one direction that keeps
    both the sum of ``sizes`` and the sum of ``counts``, as far as the first of
    them reaches 0 or 1. Which way it goes is drawn so that every row's
    probability stays the same on average.
    """
    chances, open_rows = list(chances), []
    for row in range(len(chances)):
        if _EDGE < chances[row] < 1 - _EDGE:
            open_rows.append(row)
        while len(open_rows) == 3:
            (s, t, u), (k, m, n) = ([values[r] for r in open_rows] for values in (sizes, counts))
            way = (t * n - u * m, u * k - s * n, s * m - t * k)
            if not any(way):  # rows alike in both totals: any exchange keeps them
                way = (1 / k, -1 / m, 0.0)
            up = min((1 - chances[r] if w > 0 else chances[r]) / abs(w) for r, w in zip(open_rows, way) if w)
            down = min((chances[r] if w > 0 else 1 - chances[r]) / abs(w) for r, w in zip(open_rows, way) if w)
            move = up if chance.random() * (up + down) < down else -down
            for r, w in zip(open_rows, way):
                chances[r] += move * w
            open_rows = [r for r in open_rows if _EDGE < chances[r] < 1 - _EDGE]
    return chances


def land(chances: list[float], chance: random.Random) -> list[float]:
    """Decide the last rows, each by its own probability."""
    return [float(chance.random() < c) if _EDGE < c < 1 - _EDGE else c for c in chances]


def _settle(rows: pd.DataFrame) -> pd.DataFrame:
    """One flight over the rows of a block, and the landing if its source has no other block."""
    rows = rows.sort_values(["size", "place", "doc_id"], ascending=False, kind="stable")
    first = rows.iloc[0]
    seed = hashlib.sha256(f"{first['source']}/{first['block']}/{len(rows)}".encode()).digest()
    chance = random.Random(seed)
    moved = fly((rows["size"] * rows["n"]).tolist(), rows["n"].tolist(), rows["chance"].tolist(), chance)
    return rows.assign(chance=land(moved, chance) if first["blocks"] == 1 else moved)


def _settle_long(rows: pd.DataFrame) -> pd.DataFrame:
    """The long documents of one source, decided, with the others' new probability as base and slope."""
    rows = rows.sort_values(["weight", "place", "doc_id"], ascending=False, kind="stable")
    first = rows.iloc[0]
    chance = random.Random(hashlib.sha256(f"{first['source']}/{len(rows)}".encode()).digest())
    others = tuple(map(float, first[["rows", "words", "squares", "least", "most"]]))
    decided, base, slope = settle_long(rows["size"].astype(float).tolist(), rows["n"].astype(float).tolist(), first["chance"], others, chance)
    return rows.assign(chance=decided, base=base, slope=slope)


def without_long(units: DataFrame) -> DataFrame:
    """``units`` with the long ones decided and the chances of the others in their source changed to match.

    ``units`` has the columns of :func:`sample` and ``target``, which is dropped.
    At most ``LONG`` times size over target of a source's documents are long.
    """
    ship_package()
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    undecided = units.where(f"chance > {_EDGE} and chance < 1 - {_EDGE}")
    is_long = f"size * n * {LONG} > target"
    size = F.col("size").cast("double")
    others = undecided.where(f"not ({is_long})").groupBy(F.col("source").alias("_source")).agg(
        F.sum("n").cast("double").alias("rows"), F.sum(F.col("n") * size).alias("words"),
        F.sum(F.col("n") * size * size).alias("squares"), F.min(size).alias("least"), F.max(size).alias("most"))
    long = undecided.where(is_long).join(others, same_source, "left").drop("_source", "target").fillna(
        {"rows": 0.0, "words": 0.0, "squares": 0.0, "least": float("inf"), "most": 0.0}).withColumns(
        {"weight": F.col("size") * F.col("n"), "base": F.lit(0.0), "slope": F.lit(0.0)})
    settled = cut(long.groupBy("source").applyInPandas(_settle_long, long.schema))
    changes = settled.groupBy(F.col("source").alias("_source")).agg(F.first("base").alias("base"), F.first("slope").alias("slope"))
    changed = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("base") + F.col("slope") * size))
    columns = [c for c in units.columns if c != "target"]
    open_rows = undecided.where(f"not ({is_long})").join(changes, same_source, "left").withColumn(
        "chance", F.coalesce(changed, "chance")).select(columns)
    return units.where(f"not (chance > {_EDGE} and chance < 1 - {_EDGE})").select(columns).union(
        settled.select(columns)).union(open_rows)


def sample(units: DataFrame) -> DataFrame:
    """Decide each unit's ``chance`` to 0 or 1, keeping the totals of every source.

    ``units`` has doc_id, source, size, n (rows it stands for), place (a hash
    that deals it to a block) and chance.
    """
    ship_package()
    undecided = f"chance > {_EDGE} and chance < 1 - {_EDGE}"
    done, waiting = units.where(f"not ({undecided})"), units.where(undecided)
    while True:
        blocks = waiting.groupBy("source").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).withColumnRenamed("source", "_source")
        dealt = waiting.join(blocks, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
            "block", F.pmod("place", "blocks"))
        settled = cut(dealt.groupBy("source", "block").applyInPandas(_settle, dealt.schema).drop("block", "blocks"))
        done, waiting = done.union(settled.where(f"not ({undecided})")), settled.where(undecided)
        if waiting.isEmpty():
            return done


def copies(docs: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, source and size (words). Returns one row for each
    distinct (doc_id, source, size): the number ``n`` of rows like it, its
    source's ``source_size`` and ``target``, and ``copies`` (0, 1 or 2).
    Repeated rows are taken equally often. Documents without words are sampled
    like others and add no words. A source without words takes none. Reruns
    over the same rows agree.
    """
    targets = cut(source_targets(docs)).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rated = docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n")).join(targets, same_source).select(
        "doc_id", "source", "size", "n", F.xxhash64("doc_id", "size").alias("place"), (rate - F.floor(rate)).alias("chance"), "target")
    return sample(cut(without_long(cut(rated)))).join(targets, same_source).select(
        "doc_id", "source", "size", "n", "source_size", "target",
        (F.floor(rate + _EDGE) + F.when(rate - F.floor(rate) > 1 - _EDGE, 0).otherwise(F.round("chance"))).cast("int").alias("copies"))


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words of its text (null: 0)."""
    return docs.withColumn("size", F.regexp_count(filled(F.col("text")), F.lit(WORD)).cast("bigint"))


def mixed(docs: DataFrame) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as they are taken.

    ``docs`` has doc_id, source and text; any other columns, whatever their
    names, come along. Nulls are values like others (a null text has no words),
    and repeated rows are taken equally often.
    """
    taken = copies(cut(sized(docs.select("doc_id", "source", "text")).drop("text"))).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.regexp_count(filled(F.col("text")), F.lit(WORD)).cast("bigint").alias("words"))
    joined = rows.join(taken, F.col("row.doc_id").eqNullSafe(taken["doc_id"]) & F.col("row.source").eqNullSafe(taken["source"])
                       & (F.col("words") == taken["size"]))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    sizes = cut(sized(table(spark, data_dir, "documents").select("doc_id", "source", "text")).drop("text"))
    return copies(sizes).withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("n")))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
