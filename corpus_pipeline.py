"""Preparing a training corpus: from raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, data_dir) and works on everything
that the stage before it kept. Its result is written as Parquet and read again
as the next one's documents, so a stage can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm import bpe, mixing, quality, simhash, toxicity
from epistle.llm.common import table
from epistle.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; nulls are values like others, and extra columns come along."""
    model = quality.train(docs, table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", "lang", "source", "n_chars")
    return quality.judge(rows, model).where("_quality.both >= 0.5").select("row.*")


def keep_civil(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not toxic; null texts are judged as empty ones, and extra columns come along."""
    model = toxicity.train(docs, table(spark, data_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.withColumn("toxicity", toxicity.toxicity(F.col("row.text"), model)).where("toxicity < 0.5").select("row.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encoded_documents(docs, bpe.rank_file())


STAGES = [
    ("quality classifier", keep_good),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_distinct),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's rows go to a new shared folder."""
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
