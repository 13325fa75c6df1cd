"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints link when at most two of their 64 bits differ. Two halves of 32
bits then hold at most one difference in one of them, so every linked pair
meets in a bucket named by a half with one bit left out (64 buckets for each
fingerprint). Buckets of two are verified as pairs. Members of fuller buckets
are verified without forming their pairs: two fingerprints differ in at most
two bits exactly when some 64-bit value lies within one bit of both, so each
of these members is listed under the 65 values within one bit of it, and the
at most 65 members of one value are linked in a chain.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import arrow_udf, cut, filled, table
from epistle.llm.components import connected_components

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_OFFSETS = np.arange(8) * 256


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of one UTF-8 text as a signed 64-bit number.

    A-Z are lower-cased, words are split at ASCII white space, and each run of
    ``shingle`` words is hashed with XXH64, repeats included. A text with
    fewer words is one shingle; a text without words has fingerprint zero. A
    bit is set when more than half of the hashes have it.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    # How often each value stands at each of the eight bytes gives the count of every bit.
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _OFFSETS
    counts = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint (bigint) of a text column; null counts as an empty text."""

    @arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle) for t in texts), pa.int64())

    return of(filled(text).cast("binary"))


def near_links(prints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints two or fewer bits apart.

    ``prints`` has one distinct bigint column ``print``. Every edge joins two
    linked fingerprints, and linked fingerprints are connected, though not
    each by an edge of its own.
    """
    # One row becomes 64 here, so the work is dealt to all tasks however few rows there are.
    dealt = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "print")
    variants = dealt.select("print", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("p")).select("print", F.expr(
        "shiftleft(cast(p as bigint), 32) | (if(p < 32, shiftrightunsigned(print, 32), print & 4294967295L)"
        " & ~shiftleft(1L, p % 32))").alias("bucket"))
    buckets = cut(variants.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("print").alias("a"), F.max("print").alias("b")).where("n > 1"))
    pairs = buckets.where("n = 2 and bit_count(a ^ b) <= 2").select("a", "b")
    crowded = variants.join(buckets.where("n > 2").select("bucket"), "bucket", "left_semi").select("print").distinct()
    within_one = crowded.select("print", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("p")).select(
        "print", F.expr("if(p = 64, print, print ^ shiftleft(1L, p))").alias("middle"))
    shared = within_one.groupBy("middle").agg(F.collect_list("print").alias("near")).where("size(near) > 1")
    chained = shared.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.union(chained).distinct()


def _labelled(marked: DataFrame, order: str) -> DataFrame:
    """``print``, its ``component`` and the smallest ``order`` of its rows, as ``smallest``, for each fingerprint."""
    smallest = marked.groupBy("print").agg(F.min(order).alias("smallest"))
    groups = connected_components(near_links(smallest.select("print")))
    return smallest.join(groups.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` (bigint) and ``text``; other columns are not
    read. Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest doc_id of the
    group. Rows without a doc_id take part and are never the smallest; a group
    of only such rows has a null component_id. An empty table gives no rows.
    """
    marked = cut(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("print")))
    labelled = _labelled(marked, "doc_id")
    roots = labelled.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_print = labelled.join(roots, "component").select("print", "component_id")
    return marked.join(of_print, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates.

    That is the one with the smallest doc_id, and among several with that id,
    or without any, the one whose text has the smallest digest. Null texts
    count as empty; all other columns, whatever their names, come along.
    """
    digest = F.md5(filled(F.col("text")).cast("binary"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    marked = cut(docs.select(order.alias("order"), fingerprints(F.col("text"), shingle).alias("print")))
    kept = _labelled(marked, "order").groupBy("component").agg(F.min("smallest").alias("first")).select("first.*")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), digest.alias("row_digest"))
    return rows.join(kept, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_digest") == F.col("digest")), "left_semi").dropDuplicates(
        ["row_id", "row_digest"]).select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
