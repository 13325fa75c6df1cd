"""Log probability of texts under a context tree over bytes, learned from the corpus by Spark.

A byte is eight binary decisions. Each has a node for every context of zero to
``DEPTH`` bytes before it, with a Krichevsky-Trofimov estimate from the
training texts. Context-tree weighting mixes these estimates over all depths: a
node's probability of its training bits is the mean of its own estimate and the
product of its children's, which also says how far to trust a node against
those below it. A context that training never showed adds nothing to the mix.

The tree grows with the corpus, so no task holds all of it. Texts are packed
into blocks; every block asks for the contexts that occur in it and gets their
values by joins. The tree is worked out in parts below contexts of ``ROOT``
bytes, each of which has at most 2**24 leaves, and from there up by grouping.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import log, log10, pi

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import cut, filled, ship_package, table
from epistle.session import scratch_path

DEPTH = 5
ROOT = 3
# Bytes of a block, which asks for each context once; of one of its rows; and of texts whose codes are held at once.
BLOCK_BYTES, ROW_BYTES, BYTES_AT_ONCE = 32 << 20, 2 << 20, 1 << 20
LEAVES_AT_ONCE = 300_000
SMOOTHING = 0.1
END = 10  # stands behind every text and, as context, before it
LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
U = np.uint64
SCORES = "id string, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def packed(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compressed rows of texts, several to a block: words lower-cased and joined by single spaces, ``END`` behind each text."""
    texts, size, total, task = [], 0, 0, TaskContext.get().partitionId() << 32
    row = lambda: pd.DataFrame({"block": [task + total // BLOCK_BYTES], "texts": [[t[:2] for t in texts]],
                                "data": [zlib.compress(b"".join(t[2] for t in texts), 1)]})
    for frame in rows:
        for doc_id, learn, text in zip(frame["id"], frame["learn"], frame["text"]):
            texts.append((doc_id, learn, b" ".join(text.encode().translate(LOWERED).split()) + b"\n"))
            size += len(texts[-1][2])
            if size >= ROW_BYTES:
                yield row()
                texts, size, total = [], 0, total + size
    if texts:
        yield row()


def byte_codes(flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A code for each byte: the ``DEPTH`` bytes before it, the nearest in the highest place, then itself."""
    codes = flat.astype(U)
    for back in range(1, DEPTH + 1):
        before = np.full(len(flat), END, U)
        before[back:] = flat[:-back]
        for i in range(back):  # nothing is known of what stood before the text
            at = starts + i
            before[at[at < len(flat)]] = END
        codes |= before << U(8 * (DEPTH + 1 - back))
    return codes.view(np.int64)


class Texts:
    """The texts of one row, and the codes of their bytes and words."""

    def __init__(self, row: pd.Series):
        self.data = zlib.decompress(row["data"])
        self.ids = [text["id"] for text in row["texts"]]
        self.learn = np.array([text["learn"] for text in row["texts"]], bool)
        flat = np.frombuffer(self.data, np.uint8)
        self.ends = np.flatnonzero(flat == END) + 1
        self.starts = np.append(0, self.ends[:-1])
        spaces = np.diff(np.append(0, np.cumsum(flat == 32)[self.ends - 1]))
        self.n_words = np.where(self.ends - self.starts > 1, spaces + 1, 0)

    def words(self) -> np.ndarray:
        """A negative code of 62 bits for each word; any of ``n`` words share one with a chance below n * n / 2**63."""
        words = self.data.split()
        names = list(set(words))
        if not names:
            return np.zeros(0, np.int64)
        codes = -(pd.util.hash_array(np.array(names, object), categorize=False) >> U(2)).view(np.int64) - 1
        return np.fromiter(map(dict(zip(names, codes.tolist())).__getitem__, words), np.int64, len(words))

    def parts(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Consecutive texts of about ``BYTES_AT_ONCE``: which, where each starts, and their byte codes."""
        first = 0
        while first < len(self.ends):
            start = self.starts[first]
            last = max(first + 1, int(np.searchsorted(self.ends, start + BYTES_AT_ONCE, "right")))
            starts = self.starts[first:last] - start
            yield slice(first, last), starts, byte_codes(np.frombuffer(self.data, np.uint8)[start:self.ends[last - 1]], starts)
            first = last


def occurrences(codes: np.ndarray, learn: np.ndarray) -> pd.DataFrame:
    """Distinct codes and how many of their places are to learn from."""
    marked = np.sort(2 * codes + learn)
    first = np.flatnonzero(np.append(True, marked[1:] != marked[:-1])[:len(marked)])
    found = pd.DataFrame({"code": marked[first] >> 1, "n": np.diff(np.append(first, len(marked))) * (marked[first] & 1)})
    return found.groupby("code", as_index=False)["n"].sum()


def wanted(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct codes of each block with their number in its training texts."""
    block, found = None, []
    merged = lambda: pd.concat(found).groupby("code", as_index=False)["n"].sum()
    for frame in rows:
        for _, row in frame.iterrows():
            if found and row["block"] != block:
                yield merged().assign(block=block)
                found = []
            block, texts = row["block"], Texts(row)
            found.append(occurrences(texts.words(), np.repeat(texts.learn, texts.n_words)))
            for part, starts, codes in texts.parts():
                found.append(occurrences(codes, np.repeat(texts.learn[part], np.diff(np.append(starts, len(codes))))))
            if len(found) > 8:
                found = [merged()]
    if found:
        yield merged().assign(block=block)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for positive numbers, by Stirling's series eight places on."""
    y, product = x + 8.0, x.copy()
    for i in range(1, 8):
        product *= x + i
    return (y - 0.5) * np.log(y) - y + log(2 * pi) / 2 + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


def own_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1.0) - log(pi)


def mix(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of a node's bits, mixed with its children's (``below``), and the weight of its own estimate."""
    own = own_estimate(zeros, ones) - log(2)
    mixed = np.logaddexp(own, below - log(2))
    return mixed, np.exp(own - mixed)


class Subtrees:
    """The nodes at ``ROOT`` and below for sorted distinct byte codes and their training counts."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts, self.shorter = {DEPTH: codes.view(U)}, {DEPTH: counts.astype(float)}, {}
        for depth in range(DEPTH, ROOT, -1):
            away = U(8 * (DEPTH - depth + 2))
            codes, self.shorter[depth] = np.unique(
                self.codes[depth] >> away << away | self.codes[depth] & U(255), return_inverse=True)
            self.codes[depth - 1], self.counts[depth - 1] = codes, np.bincount(self.shorter[depth], self.counts[depth], len(codes))

    def nodes(self, bit: int) -> dict[int, pd.DataFrame]:
        """Nodes that decide the given bit of the next byte, for each depth; ``self.at`` says which each code belongs to."""
        nodes, self.at = {}, {}
        for depth in range(DEPTH, ROOT - 1, -1):
            codes, counts = self.codes[depth], self.counts[depth]
            begins = np.append(True, np.diff(codes >> U(8 - bit)) != 0)
            self.at[depth], first = np.cumsum(begins) - 1, np.flatnonzero(begins)
            ones = np.bincount(self.at[depth], counts * (codes >> U(7 - bit) & U(1)), len(first))
            zeros = np.bincount(self.at[depth], counts, len(first)) - ones
            if depth == DEPTH:
                mixed, weight = own_estimate(zeros, ones), np.ones(len(first))
            else:
                longer = nodes[depth + 1]
                mixed, weight = mix(zeros, ones, np.bincount(
                    self.at[depth][self.shorter[depth + 1][longer["first"]]], longer["mixed"], len(first)))
            nodes[depth] = pd.DataFrame({"first": first, "zeros": zeros, "ones": ones, "mixed": mixed, "weight": weight})
        return nodes

    def roots(self) -> pd.DataFrame:
        """The nodes at ``ROOT``, named by context and the bits before: ``node``, ``zeros``, ``ones``, ``mixed``."""
        return pd.concat([nodes[ROOT].assign(node=self.names(bit, nodes[ROOT]["first"])) for bit in range(8)
                          for nodes in [self.nodes(bit)]])[["node", "zeros", "ones", "mixed"]]

    def names(self, bit: int, first: np.ndarray) -> np.ndarray:
        codes = self.codes[ROOT][first]
        return (codes >> U(8 * (DEPTH - ROOT + 1)) << U(8) | U(1 << bit) | (codes & U(255)) >> U(8 - bit)).view(np.int64)

    def log_probabilities(self, above: pd.DataFrame) -> np.ndarray:
        """Log10 probability of each code's last byte after the others; ``above`` is what :func:`upper_tree` says of the roots."""
        total, above = np.zeros(len(self.codes[DEPTH])), above.set_index("node")
        for bit in range(8):
            nodes = self.nodes(bit)
            is_one = (self.codes[DEPTH] >> U(7 - bit) & U(1)) == 1
            place, chance, seen = np.arange(len(is_one)), 0.0, True
            for depth in range(DEPTH, ROOT - 1, -1):
                place = place if depth == DEPTH else self.shorter[depth + 1][place]
                zeros, ones, weight = (nodes[depth][name].to_numpy()[self.at[depth][place]] for name in ("zeros", "ones", "weight"))
                own = (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
                weight = np.where(seen, weight, 1)  # without anything below, its own estimate is all there is
                chance = weight * own + (1 - weight) * chance
                seen = zeros + ones > 0
            upper = above.loc[self.names(bit, nodes[ROOT]["first"])].to_numpy()[self.at[ROOT][place]]
            share, one, instead = upper[:, 0], upper[:, 1], upper[:, 2]
            total += np.log10(np.where(seen, np.where(is_one, one, 1 - share - one) + share * chance, np.where(is_one, instead, 1 - instead)))
        return total


def upper_tree(roots: DataFrame) -> DataFrame:
    """What the contexts shorter than ``ROOT`` add to the mix at each root.

    Per ``node``: ``share``, the part of the probability left to the root and
    below, ``one``, the chance of a one from the shorter contexts in the rest,
    and ``instead``, the chance of a one where training never showed the root.
    """

    @F.pandas_udf("mixed double, weight double")
    def weigh(zeros: pd.Series, ones: pd.Series, below: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("mixed", "weight"), mix(zeros.to_numpy(), ones.to_numpy(), below.to_numpy()))))

    parent = F.expr("shiftleft(shiftright(node, 16), 8) | (node & 255)")
    levels = [roots]
    for _ in range(ROOT):
        sums = levels[-1].groupBy(parent.alias("node")).agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "mixed")))
        levels.append(cut(sums.withColumn("_w", weigh("zeros", "ones", "mixed")).select("node", "zeros", "ones", "_w.*")))
    own = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)
    above = levels.pop().withColumns({"share": F.lit(1.0), "one": F.lit(0.0), "instead": F.lit(0.5)})
    while levels:
        seen = F.col("zeros") + F.col("ones") > 0
        passed = above.select(F.col("node").alias("_parent"), (F.col("share") * (1 - F.col("weight"))).alias("share"),
                              (F.col("one") + F.col("share") * F.col("weight") * own).alias("one"),
                              F.when(seen, F.col("one") + F.col("share") * own).otherwise(F.col("instead")).alias("instead"))
        above = levels.pop().withColumn("_parent", parent).join(passed, "_parent").drop("_parent")
    return above.select("node", "share", "one", "instead")


def byte_values(counts: DataFrame) -> DataFrame:
    """Log10 probability (``value``) of the last byte of each byte code (``code``), from their training counts (``n``)."""
    n_groups = 1 + counts.count() // LEAVES_AT_ONCE
    group = lambda root: F.pmod(F.xxhash64(root), F.lit(n_groups))
    leaves = counts.withColumn("group", group(F.shiftright("code", 8 * (DEPTH - ROOT + 1))))
    trees = lambda frame: Subtrees(*(frame.sort_values("code")[c].to_numpy() for c in ("code", "n")))
    roots = cut(leaves.groupBy("group").applyInPandas(
        lambda frame: trees(frame).roots(), "node bigint, zeros double, ones double, mixed double"))
    above = upper_tree(roots).withColumn("group", group(F.shiftright("node", 8)))

    def values(frame: pd.DataFrame, upper: pd.DataFrame) -> pd.DataFrame:
        tree = trees(frame)
        return pd.DataFrame({"code": tree.codes[DEPTH].view(np.int64), "value": tree.log_probabilities(upper.drop(columns="group"))})

    return leaves.groupBy("group").cogroup(above.groupBy("group")).applyInPandas(values, "code bigint, value double")


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores of every row of ``docs`` by models that learn from the rows where ``learn`` is true.

    Tokens are the lower-cased (A to Z) words and one end for each text, and a
    null text is empty. Returned for each row: ``doc_id``, ``learned``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed token counts) and ``score``
    (log10 probability of the bytes of the words joined by single spaces, and
    the end, by the context tree). Other columns of ``docs`` are left out;
    repeated rows count and return each time, also without a doc_id.
    """
    ship_package()
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "text-blocks")
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       filled(F.col("text")).alias("text"))
    rows.mapInPandas(packed, "block bigint, texts array<struct<id: string, learn: boolean>>, data binary").write.option(
        "compression", "zstd").option("maxRecordsPerFile", 2 * BLOCK_BYTES // ROW_BYTES).parquet(f"{path}/texts")
    blocks = spark.read.parquet(f"{path}/texts")
    blocks.mapInPandas(wanted, "code bigint, n bigint, block bigint").write.option("compression", "zstd").parquet(f"{path}/codes")
    codes = spark.read.parquet(f"{path}/codes")
    counts = cut(codes.groupBy("code").agg(F.sum("n").alias("n")))
    known = counts.where("code < 0 and n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_texts = blocks.agg(F.coalesce(F.sum(F.size(F.filter("texts", lambda t: t["learn"]))), F.lit(0))).first()[0]
    distinct, total = known[0] + (n_texts > 0), known[1] + n_texts
    values = byte_values(counts.where("code >= 0")).union(counts.where("code < 0").select("code", F.col("n").cast("double")))

    def scores(frame: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        found = found.drop_duplicates("code")  # the rows of a block may have been read by two tasks
        places, value, results = pd.Index(found["code"]), found["value"].to_numpy(), []
        below = log10(total + SMOOTHING * (distinct + 1))
        for _, row in frame.iterrows():
            texts = Texts(row)
            counts, text = value[places.get_indexer(texts.words())], np.repeat(np.arange(len(texts.ids)), texts.n_words)
            results.append(pd.DataFrame({
                "id": texts.ids, "learned": texts.learn, "n_tokens": texts.n_words + 1,
                "n_known": np.bincount(text, counts > 0, len(texts.ids)).astype(int) + (n_texts > 0),
                "base_score": np.bincount(text, np.log10(counts + SMOOTHING), len(texts.ids)) + log10(n_texts + SMOOTHING)
                - below * (texts.n_words + 1),
                "score": np.concatenate([np.add.reduceat(value[places.get_indexer(codes)], starts) for _, starts, codes in texts.parts()])}))
        return pd.concat(results)

    scored = blocks.groupBy("block").cogroup(codes.select("block", "code").join(values, "code").groupBy("block")).applyInPandas(scores, SCORES)
    return scored.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "learned", "n_tokens", "n_known",
                         F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document by models that learn from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = text_scores(table(spark, data_dir, "documents").select("doc_id", "text"), F.coalesce(~held_out, F.lit(True)))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
