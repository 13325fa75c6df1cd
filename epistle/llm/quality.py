"""A document quality classifier trained from two views that teach each other.

One view sees the text's content, the other the metadata around it (source,
language, stated length). Both start from the labelled sample. In each round,
each view judges all unlabelled documents, and the other view learns from
those that it is sure about. At the end both views are calibrated on labelled rows
kept out of their training, and a logistic combination of the two scores every
document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm import logistic
from epistle.llm.common import arrow_udf, cut, filled, table

SOURCE_BUCKETS, LANGUAGE_BUCKETS = 32, 8
_SIGNS = b"#*$%&|<>"
_GROUPS = np.zeros((256, 6))
_GROUPS[list(range(65, 91)), 0] = 1                                     # capitals
_GROUPS[list(range(97, 123)), 1] = 1                                    # small letters
_GROUPS[list(range(48, 58)), 2] = 1                                     # digits
_GROUPS[list(_SIGNS), 3] = 1                                            # mark-up and other signs
_GROUPS[[b for b in range(33, 127) if not chr(b).isalnum() and b not in _SIGNS], 4] = 1  # punctuation
_GROUPS[[9, 10, 11, 12, 13, 32], 5] = 1                                 # white space
N_FEATURES = 13


def content_features(text: bytes) -> list[float]:
    """What the content view knows of a text, each value between 0 and about 1."""
    size, words = max(len(text), 1), text.split()
    shares = (np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUPS / size).tolist()
    n, lines = max(len(words), 1), text.split(b"\n")
    letters = shares[0] + shares[1] + 1e-9
    return [*shares, shares[0] / letters, min(1.0, 8 * shares[3]),
            sum(map(eq, words, words[1:])) / n,                         # a word said twice in a row
            1 - len(set(words)) / n,
            1 - len(set(lines)) / max(len(lines), 1),
            min(1.0, len(text) / n / 20),
            min(1.0, float(np.log1p(n)) / 10)]


def content_view(text: Column) -> Column:
    """``content_features`` of a text column as array<double>; null counts as an empty text."""

    @arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array((content_features(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return features(filled(text).cast("binary"))


def metadata_view() -> Column:
    """Source bucket, language bucket and scaled length of a document as array<double>; nulls have a bucket."""
    bucket = lambda name, n: F.pmod(F.xxhash64(F.coalesce(F.col(name).cast("string"), F.lit(""))), F.lit(n))
    return F.array(bucket("source", SOURCE_BUCKETS).cast("double"), bucket("lang", LANGUAGE_BUCKETS).cast("double"),
                   F.log1p(F.greatest(F.coalesce(F.col("n_chars").cast("double"), F.lit(0.0)), F.lit(0.0))) / 10)


def _one_hot(rows: np.ndarray) -> np.ndarray:
    return np.column_stack([np.eye(SOURCE_BUCKETS)[rows[:, 0].astype(int)],
                            np.eye(LANGUAGE_BUCKETS)[rows[:, 1].astype(int)], rows[:, 2]])


def content_logit(content: Column, weights: np.ndarray) -> Column:
    return logistic.linear([content[i] for i in range(N_FEATURES)], weights)


def metadata_logit(metadata: Column, weights: np.ndarray) -> Column:
    by_source, by_language = (F.lit(w.tolist()) for w in np.split(weights[:-2], [SOURCE_BUCKETS]))
    return (by_source[metadata[0].cast("int")] + by_language[metadata[1].cast("int")]
            + metadata[2] * F.lit(float(weights[-2])) + F.lit(float(weights[-1])))


@dataclass
class QualityModel:
    """Weights of both views (intercept last) and of their combination."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def scores(self, content: Column, metadata: Column) -> tuple[Column, Column, Column]:
        """Calibrated probabilities of good quality: by content, by metadata, by both."""
        by_content, by_metadata = content_logit(content, self.content), metadata_logit(metadata, self.metadata)
        return (logistic.probability(by_content), logistic.probability(by_metadata),
                logistic.probability(logistic.linear([by_content, by_metadata], self.combined)))


def _arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The content and the metadata view of collected feature rows."""
    return (np.array(rows["content"].tolist(), float).reshape(len(rows), N_FEATURES),
            _one_hot(np.array(rows["metadata"].tolist(), float).reshape(len(rows), 3)))


def pseudo_labelled(unlabelled: DataFrame, weights: list[np.ndarray], turn: int, sure: float, n_taught: int) -> pd.DataFrame:
    """Documents of which a view (``teacher``) is sure, with the label it gives them (``good``).

    Every unlabelled document is judged by both views. Of those that a view
    gives at least the probability ``sure`` for a class, ``n_taught`` chosen by
    a hash teach the other view, so that common and rare kinds come in
    proportion.
    """
    least = log(sure / (1 - sure))
    order = (F.xxhash64("doc_id", F.lit(turn)), F.col("doc_id"), F.col("content"))
    chosen = [unlabelled.where(sign * logit >= least).orderBy(*order).limit(n_taught).withColumns(
        {"teacher": F.lit(teacher), "good": F.lit(float(sign > 0))})
        for teacher, logit in enumerate((content_logit(F.col("content"), weights[0]), metadata_logit(F.col("metadata"), weights[1])))
        for sign in (-1, 1)]
    return reduce(DataFrame.union, chosen).toPandas()


def train(docs: DataFrame, labels: DataFrame, n_labelled: int = 6000, rounds: int = 4, sure: float = 0.9,
          n_taught: int = 400) -> QualityModel | None:
    """Fit the model on at most ``n_labelled`` labelled documents and on all unlabelled ones.

    Labelled rows are chosen by a hash of doc_id, so the same tables give the
    same model, and a third of them is kept for calibration. See
    :func:`pseudo_labelled` for ``sure`` and ``n_taught``. Returns None when the
    labels don't show both classes.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("good"))
    features = cut(docs.select("doc_id", content_view(F.col("text")).alias("content"), metadata_view().alias("metadata")))
    rows = features.join(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_labelled), "doc_id").toPandas()
    rows = rows.iloc[np.lexsort([rows["doc_id"], (rows["doc_id"].to_numpy(np.int64) * 2654435761) % 4294967291])]
    labels_of, views = rows["good"].to_numpy(float), _arrays(rows)
    if len(set(labels_of)) < 2:
        return None
    held = np.arange(len(labels_of)) % 3 == 0
    if len(set(labels_of[held])) < 2 or len(set(labels_of[~held])) < 2:
        held = np.zeros(len(labels_of), bool)  # too few labels to keep any apart
    check = held if held.any() else ~held
    unlabelled = features.join(known, "doc_id", "left_anti")
    weights = [logistic.fit(view[~held], labels_of[~held]) for view in views]
    for turn in range(rounds):
        taught = pseudo_labelled(unlabelled, weights, turn, sure, n_taught)
        if taught.empty:
            break
        for view, more in enumerate(_arrays(taught)):
            by_other = (taught["teacher"] != view).to_numpy()
            weights[view] = logistic.fit(np.vstack([views[view][~held], more[by_other]]),
                                         np.append(labels_of[~held], taught["good"].to_numpy(float)[by_other]))
    for view, values in enumerate(views):
        slope, shift = logistic.fit(logistic.logit(values[check], weights[view])[:, None], labels_of[check], 0.1)
        weights[view] = weights[view] * slope
        weights[view][-1] += shift
    both = np.column_stack([logistic.logit(values[check], w) for values, w in zip(views, weights)])
    return QualityModel(*weights, logistic.fit(both, labels_of[check], 0.1))


def judge(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``docs`` with ``_quality``: content, metadata and combined probability of good quality, and the verdict.

    ``docs`` has the columns doc_id, text, lang, source and n_chars; nulls are
    values like others. Without a model every document passes with
    probability one.
    """
    if model is None:
        one = F.lit(1.0)
        return docs.withColumn("_quality", F.struct(one.alias("content"), one.alias("metadata"), one.alias("both")))
    by_content, by_metadata, both = model.scores(F.col("_content"), F.col("_metadata"))
    return docs.withColumns({"_content": content_view(F.col("text")), "_metadata": metadata_view()}).withColumn(
        "_quality", F.struct(by_content.alias("content"), by_metadata.alias("metadata"), both.alias("both"))).drop(
        "_content", "_metadata")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by both views and together, and whether it is kept."""
    docs = table(spark, data_dir, "documents")
    scored = judge(docs, train(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.col("_quality.content").alias("content_score"),
                         F.col("_quality.metadata").alias("metadata_score"), F.col("_quality.both").alias("score"),
                         (F.col("_quality.both") >= 0.5).alias("kept"))
