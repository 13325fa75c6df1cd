"""Topics of word counts, and how much each group of texts writes about each."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stems are hashed to this many features, so the model's size does not grow with the vocabulary.
FEATURES = 1 << 18


def topic_shares(stems: DataFrame, *by: str, k: int = 10, n_words: int = 10, passes: int = 50) -> DataFrame:
    """Learn ``k`` topics and give their shares in each group: ``by..., topic, share, stems``.

    ``stems`` is a written table with ``by..., stem, n``. Each group is one text
    of a latent Dirichlet allocation; its shares sum to 1. ``topic`` counts from 1,
    and ``stems`` are the topic's ``n_words`` likeliest. A group holds at most one
    number for each feature, however much was written.
    """
    feature = F.pmod(F.xxhash64("stem"), F.lit(FEATURES)).cast("int").alias("feature")
    hashed = stems.select(*by, "stem", "n", feature)
    vector = F.udf(lambda counts: Vectors.sparse(FEATURES, sorted((c.feature, float(c.n)) for c in counts)), VectorUDT())
    texts = (hashed.groupBy(*by, "feature").agg(F.sum("n").alias("n"))
             .groupBy(*by).agg(vector(F.collect_list(F.struct("feature", "n"))).alias("features")))
    if texts.isEmpty():
        return texts.select(*by, F.lit(1).alias("topic"), F.lit(0.0).alias("share"), F.array(F.lit("")).alias("stems"))
    # Expectation maximisation: the online optimizer often merges two topics and splits a third.
    # Its prior weighs as much as 100 words for each topic, however many features no stem has.
    model = LDA(k=k, maxIter=passes, seed=1, optimizer="em", topicConcentration=1 + 100 / FEATURES).fit(texts)
    top = model.describeTopics(n_words).select("topic", F.posexplode("termIndices").alias("place", "feature"))
    names = hashed.groupBy("feature", "stem").agg(F.sum("n").alias("n")).groupBy("feature").agg(
        F.max_by("stem", F.struct("n", "stem")).alias("stem"))
    words = top.join(names, "feature").groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "stem"))).alias("stems"))
    shares = model.transform(texts).select(*by, F.posexplode(vector_to_array("topicDistribution")).alias("topic", "share"))
    return shares.join(words, "topic").select(*by, (F.col("topic") + 1).alias("topic"), "share", F.col("stems.stem").alias("stems"))
