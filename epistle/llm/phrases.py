"""Phrases whose words stand together far more often than by chance.

Counts come from a suffix tree cut off at the longest phrase, built in parts.
Every word of a text begins a suffix, which ends at punctuation, after
``longest`` words, or where the next pair of words is too rare to lie in any
frequent phrase. Equal suffixes are leaves with a total. Leaves are grouped by
their first words: a prefix with more leaves than fit the memory budget is
divided by one more word, and small prefixes share a group. Each group builds
its own subtree, in which a phrase's count is the total of the leaves below it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistle.llm.common import cut, ship_package, table

LONGEST = 5
LEAST = 100
TOP = 2000
# Leaves of one subtree; words, word pairs and leaves that a task holds before it hands them on.
LEAVES = 500_000
WORDS_AT_ONCE = 500_000
PAIRS_AT_ONCE = 4_000_000
# Bits of the filter of frequent pairs, which every task gets: at most 8 MB.
LEAST_BITS, MOST_BITS = 1 << 16, 1 << 26
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def word_blocks(rows: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """Words of one language at a time, with a code for each pair with the next word, 0 where a piece ends.

    A block ends with a text, so it is longer than ``WORDS_AT_ONCE`` by at most one.
    """
    for frame in rows:
        for lang, texts in frame.groupby("lang")["text"]:
            words, ends = [], []
            for i, text in enumerate(texts, 1):
                for piece in text.encode().translate(FOLDED).split(b"\n"):
                    words += piece.split()
                    ends.append(len(words))
                if words and (len(words) >= WORDS_AT_ONCE or i == len(texts)):
                    codes = pd.util.hash_array(np.array(words, object))
                    seed = pd.util.hash_array(np.array([lang], object))[0]
                    pairs = (codes + seed) * np.uint64(0x9E3779B97F4A7C15) + np.append(codes[1:], np.uint64(0))
                    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) | np.uint64(1)
                    last = np.array(ends) - 1
                    pairs[last[last >= 0]] = 0
                    yield lang, words, pairs
                    words, ends = [], []


def pair_counts(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Codes of word pairs, each with how often it came, in parts."""
    held, size = [], 0
    count = lambda: pd.DataFrame(dict(zip(("code", "n"), np.unique(np.concatenate(held).view(np.int64), return_counts=True))))
    for _, _, pairs in word_blocks(rows):
        held.append(pairs[pairs != 0])
        size += len(held[-1])
        if size >= PAIRS_AT_ONCE:
            yield count()
            held, size = [], 0
    if size:
        yield count()


def pair_filter(docs: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for every pair of words that occurs ``least`` times or more.

    Some rarer pairs share a bit with those. That only makes suffixes longer.
    """
    frequent = cut(docs.mapInPandas(pair_counts, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= least).select("code"))
    size = LEAST_BITS
    wanted = 32 * frequent.count()
    while size < min(wanted, MOST_BITS):
        size *= 2
    bit = F.shiftrightunsigned("code", 1).bitwiseAND(F.lit(size - 1))
    slots = frequent.select((bit / 32).cast("int").alias("slot"), (bit % 32).cast("int").alias("bit")).groupBy("slot").agg(
        F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toPandas()
    bits = np.zeros(size // 32, np.uint32)
    bits[slots["slot"].to_numpy(int)] = slots["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def leaves_of(docs: DataFrame, bits: np.ndarray, longest: int) -> DataFrame:
    """Distinct suffixes per language (``lang``, ``suffix``) and how often each occurs (``n``)."""

    def suffixes(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, pairs in word_blocks(rows):
            at = (pairs >> np.uint64(1)) & np.uint64(32 * len(bits) - 1)
            joined = (pairs != 0) & ((bits[(at >> np.uint64(5)).astype(np.int64)] >> (at & np.uint64(31)).astype(np.uint32)) & 1 == 1)
            places = np.arange(len(words))
            stops = np.minimum.accumulate(np.where(joined, len(words), places)[::-1])[::-1]
            ends = np.minimum(stops + 1, places + longest)
            longer = np.flatnonzero(joined)
            found = Counter(words[i] for i in np.flatnonzero(~joined).tolist())
            found.update(b" ".join(words[i:j]) for i, j in zip(longer.tolist(), ends[longer].tolist()))
            yield pd.DataFrame({"lang": lang, "suffix": [s.decode() for s in found], "n": list(found.values())})

    return docs.mapInPandas(suffixes, "lang string, suffix string, n bigint").groupBy("lang", "suffix").agg(F.sum("n").alias("n"))


def vertical_groups(leaves: DataFrame, longest: int, budget: int) -> DataFrame:
    """``leaves`` with ``depth``, the words of the prefix that a leaf is grouped by, and its ``group``."""
    prefix = lambda depth: F.expr(f"substring_index(suffix, ' ', {depth})")
    rows, total = leaves.withColumn("depth", F.lit(1)), leaves.count()
    for depth in range(1, longest):
        large = rows.where(F.col("depth") == depth).groupBy("lang", prefix(depth).alias("_prefix")).count().where(
            F.col("count") > budget).select("lang", "_prefix", F.lit(True).alias("_large"))
        if large.isEmpty():
            break
        rows = rows.withColumn("_prefix", prefix(depth)).join(large, ["lang", "_prefix"], "left").withColumn(
            "depth", F.when(F.col("_large") & (F.col("depth") == depth), depth + 1).otherwise(F.col("depth"))).drop("_prefix", "_large")
    n_groups = 1 + 2 * total // budget
    return rows.withColumn("group", F.pmod(F.xxhash64("lang", prefix("depth")), F.lit(n_groups)))


def subtree_counts(longest: int, least: int):
    """Function that turns the leaves of one group into the counts of its phrases."""

    def counts(leaves: pd.DataFrame) -> pd.DataFrame:
        paths = leaves["suffix"].str.split(" ", expand=True).reindex(columns=range(longest))
        codes = [pd.factorize(leaves["lang"])[0]] + [pd.factorize(paths[i])[0] for i in range(longest)]
        order = np.lexsort(codes[::-1])
        totals = np.append(0, np.cumsum(leaves["n"].to_numpy()[order]))
        depth, lang = leaves["depth"].to_numpy()[order], leaves["lang"].to_numpy()[order]
        words = [paths[i].to_numpy()[order] for i in range(longest)]
        starts, parts = np.zeros(len(order), bool), []
        starts[:1] = True
        starts[1:] |= np.diff(codes[0][order]) != 0
        for level in range(1, longest + 1):
            code = codes[level][order]
            starts[1:] |= np.diff(code) != 0
            first = np.flatnonzero(starts)
            count = np.diff(totals[np.append(first, len(order))])
            # A node above the group's prefix has leaves in other groups too.
            kept = (code[first] >= 0) & ((count >= least) | (depth[first] > level))
            first = first[kept]
            parts.append(pd.DataFrame({"lang": lang[first], "phrase": [" ".join(path) for path in zip(*(w[first] for w in words[:level]))],
                                       "n_words": level, "n": count[kept]}))
        return pd.concat(parts)

    return counts


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, budget: int = LEAVES) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of up to ``longest`` words that occur ``least`` times or more, and of all words, per language.

    The first table has ``lang``, ``phrase``, ``n_words`` and ``n``, the second
    ``lang`` and ``total``. Letters A to Z are lower-cased, words are separated
    by spaces and tabs, and phrases don't reach across ``. , ; : ! ?`` or line
    ends. Occurrences may overlap. A null language counts as ``und``, a null
    text as empty; repeated rows count each time.
    """
    ship_package()
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    leaves = cut(leaves_of(texts, pair_filter(texts, least), longest))
    counts = vertical_groups(leaves, longest, budget).groupBy("group").applyInPandas(
        subtree_counts(longest, least), "lang string, phrase string, n_words int, n bigint")
    return (cut(counts.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)),
            leaves.groupBy("lang").agg(F.sum("n").alias("total")))


def _words(phrase: str, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def collocations(docs: DataFrame, top: int = TOP, longest: int = LONGEST, least: int = LEAST, share: int = 100,
                 budget: int = LEAVES) -> DataFrame:
    """The ``top`` phrases of each language whose parts meet more often than by chance.

    Cut in two, a phrase that occurs ``a`` times has parts that occur ``l`` and
    ``r`` times; its score is 1000 a n / (l r), rounded down, for the cut where
    that is lowest (the earliest of equals), ``n`` being all words of the
    language. A phrase goes if a longer one that holds it occurs at least
    ``share`` percent as often. Ties in score are ordered by ``a``, then by the
    phrase's bytes. Without phrases the result is empty.
    """
    counts, totals = phrase_counts(docs, longest, least, budget)
    phrases = counts.where("n_words > 1")
    inner = phrases.where("n_words > 2").select("lang", F.col("n").alias("longer"), "phrase", F.explode(F.expr(
        "flatten(transform(sequence(2, n_words - 1), m -> transform(sequence(1, n_words - m + 1), s -> struct(s, m))))")).alias("part"))
    within = inner.select("lang", "longer", _words("phrase", F.col("part.s"), F.col("part.m")).alias("phrase")).groupBy(
        "lang", "phrase").agg(F.max("longer").alias("longer"))
    own = phrases.join(within, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < share * F.col("n"))).select("lang", "phrase", "n_words", F.col("n").alias("a"))
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).withColumns({
        "left": _words("phrase", F.lit(1), F.col("k")), "right": _words("phrase", F.col("k") + 1, F.col("n_words"))})
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    scored = scored.withColumn("_above", 1000 * exact("a") * exact("total")).withColumn("_below", exact("l") * exact("r")).withColumn(
        "score", F.expr("_above div _below"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return lowest.select("lang", "phrase", "cut.*").withColumn("rank", F.row_number().over(order).cast("bigint")).where(
        F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in the documents of each language."""
    return collocations(table(spark, data_dir, "documents").select("lang", "text"))
