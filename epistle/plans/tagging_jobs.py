"""Training the tagger on hand-tagged sentences, and tagging documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.functions.text import token_array
from epistle.operators import sequence_tagger, tagging
from epistle.plans.shared import input_space, reuse
from epistle.sources.sinks import save_and_reload
from epistle.sources.tables import read_table, spread


def _sentences(spark, data_dir):
    return read_table(spark, data_dir, "tagged_sentences", "sentence_id", "tokens", "tags")


def _usable(df: DataFrame) -> DataFrame:
    return df.where(F.col("tags").isNotNull() & (F.size("tokens") == F.size("tags")))


def training_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(training, held-out) sentences: ids ending in 0 are held out."""
    usable = _usable(_sentences(spark, data_dir))
    return usable.where(F.col("sentence_id") % 10 != 0), usable.where(F.col("sentence_id") % 10 == 0)


def trained_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on the training split and save the tagger table (``pos_model``).

    Within one application the saved model is trained once per input and then
    reused for tagging mail.
    """
    def build():
        train, _ = training_split(spark, data_dir)
        path = os.path.join(input_space(spark, data_dir, out_dir), "pos_model")
        return save_and_reload(tagging.train(train), path)
    return reuse(spark, data_dir, ["tagged_sentences"], ("pos_model", out_dir), build)


def held_out_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save the model, and tag the held-out sentences: ``sentence_id, pos, token, tag``."""
    model = trained_model(spark, data_dir)
    _, held = training_split(spark, data_dir)
    ctx = tagging.token_contexts(held.select("sentence_id", "tokens"), ["sentence_id"])
    return tagging.tag(ctx, model).select("sentence_id", "pos", "token", "tag")


def tagger_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tokens per (given tag, predicted tag), with whether the word was seen in training.

    ``given, predicted, known, n``: the diagonal holds the correct tags; the
    rest shows which tags the tagger confuses, separately for seen and unseen
    words.
    """
    train, held = training_split(spark, data_dir)
    gold = tagging.token_contexts(held, ["sentence_id"], "tokens", "tags") \
        .select("sentence_id", "pos", "w", F.col("tag").alias("given"))
    seen = tagging.token_contexts(train.select("sentence_id", "tokens"), ["sentence_id"]) \
        .select("w").distinct().withColumn("known", F.lit(True))
    pred = held_out_tags(spark, data_dir).select("sentence_id", "pos", F.col("tag").alias("predicted"))
    rows = gold.join(pred, ["sentence_id", "pos"]).join(seen, "w", "left")
    return (rows.groupBy("given", "predicted", F.coalesce("known", F.lit(False)).alias("known"))
                .agg(F.count(F.lit(1)).alias("n")))


def document_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag every document token, each sentence as a whole: ``doc_id, pos, token, tag``.

    The tagger learns from all hand-tagged sentences.
    """
    model = sequence_tagger.train(_sentences(spark, data_dir))
    docs = spread(read_table(spark, data_dir, "documents", "doc_id", "text")).select("doc_id", token_array("text").alias("tokens"))
    tagged = docs.withColumn("tags", sequence_tagger.tag_arrays("tokens", model))
    return tagged.select("doc_id", F.posexplode(F.arrays_zip("tokens", "tags")).alias("pos", "at")).select(
        "doc_id", "pos", F.col("at.tokens").alias("token"), F.col("at.tags").alias("tag"))
