"""Part-of-speech tagging of whole sentences by a hidden Markov model.

Spark counts, in hand-tagged sentences, which tag follows which and which tags
go with a word, its shape and its ending. The likeliest sequence of tags is
then decoded over each whole sentence, so a word's tag depends on all words
around it. Words are known by hashed features from specific to general: an
unseen word is judged by its ending, and one seldom seen by both.

The features share ``BUCKETS`` places, so the model has a bounded size
whatever the vocabulary, and can be sent to every task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.operators.tagging import SENTENCE_ENDS

BUCKETS = 1 << 17
TRUST = 1.0  # a feature seen this often weighs as much as the more general ones together
TOKENS_AT_ONCE = 1 << 16  # texts are decoded together up to about so many tokens
SIDE_BY_SIDE = 256  # sentences


@dataclass
class SequenceModel:
    """Log probabilities: of each tag's successors (the last row starts a sentence), and of tags over feature buckets."""

    tags: list[str]
    follows: np.ndarray
    prior: np.ndarray
    row: np.ndarray
    counts: np.ndarray


def traits(token: Column, first: Column) -> Column:
    """A token's shape and lower-case word; ``first`` says whether it starts a sentence."""
    shape = (F.when(token.rlike(r"^\p{Lu}"), F.when(first, F.lit("First")).otherwise(F.lit("Cap")))
             .when(token.rlike(r"^\p{L}"), F.lit("low")).when(token.rlike(r"\p{N}"), F.lit("digit")).otherwise(F.lit("sign")))
    return F.struct(shape.alias("shape"), F.coalesce(F.lower(token), F.lit("")).alias("word"))


def buckets(known: Column) -> Column:
    """The places of a token's features in the model: shape, shape with one to three last letters, word."""
    shape, word = known["shape"], known["word"]
    hashes = [F.xxhash64(F.lit(0), shape), *[F.xxhash64(F.lit(n), shape, F.right(word, F.lit(n))) for n in (1, 2, 3)], F.xxhash64(F.lit(4), word)]
    return F.array(*[F.pmod(h, F.lit(BUCKETS)).cast("int") for h in hashes])


def _starts(tokens: Column, i: Column) -> Column:
    """Whether token ``i`` starts a sentence: the first one, and any after a full stop, question or exclamation mark."""
    return F.coalesce((i == 0) | F.get(tokens, i - 1).isin(*SENTENCE_ENDS), F.lit(False))


def train(tagged: DataFrame) -> SequenceModel:
    """Count ``tokens`` and their ``tags``; rows without tags, or with more or fewer tags than tokens, take no part.

    The counts are grouped by Spark. What is collected is a tag pair or a
    feature bucket with a tag, so its size is bounded by the tag set.
    """
    usable = tagged.where("tags is not null and size(tokens) = size(tags)")
    tokens, tags = F.col("tokens"), F.col("tags")
    rows = usable.select(F.explode(F.transform(tokens, lambda t, i: F.struct(
        t.alias("token"), F.get(tags, i).alias("tag"), _starts(tokens, i).alias("first"),
        F.when(~_starts(tokens, i), F.get(tags, i - 1)).alias("before")))).alias("at")).select("at.*").where("tag is not null")
    pairs = rows.groupBy("before", "tag").count().collect()
    words = rows.groupBy("token", "first", "tag").count().withColumn("at", buckets(traits(F.col("token"), F.col("first"))))
    # Endings are counted once for each word, since unseen words resemble rare ones more than frequent ones.
    found = words.select("tag", "count", F.posexplode("at").alias("level", "bucket")).groupBy("bucket", "tag").agg(
        F.sum(F.when(F.col("level") == 4, F.col("count")).otherwise(1)).alias("n")).toPandas()

    names = sorted({r["tag"] for r in pairs}) or ["NN"]
    place = {name: i for i, name in enumerate(names)}
    follows, size = np.zeros((len(names) + 1, len(names))), len(names)
    for r in pairs:
        follows[place.get(r["before"], size), place[r["tag"]]] += r["count"]
    prior = (follows.sum(0) + 0.1) / (follows.sum() + 0.1 * size)
    follows = (follows + prior) / (follows.sum(1, keepdims=True) + 1)
    seen, where = np.unique(found["bucket"].to_numpy(np.int64), return_inverse=True)
    counts = np.zeros((len(seen) + 1, size), np.float32)  # the last row is for buckets that training never showed
    counts[where, found["tag"].map(place).to_numpy(np.int64)] = found["n"].to_numpy(np.float32)
    row = np.full(BUCKETS, len(seen), np.int32)
    row[seen] = np.arange(len(seen))
    return SequenceModel(names, np.log(follows), prior, row, counts)


def tag_arrays(tokens: str, model: SequenceModel) -> Column:
    """The tags of an array of tokens, one for each; a null array gives null."""
    names, follows, prior, row, counts = model.tags, model.follows, model.prior, model.row, model.counts
    trust, tokens_at_once, side_by_side = TRUST, TOKENS_AT_ONCE, SIDE_BY_SIDE

    # All that the function needs is inside it, so executors need not have this package.
    def fitting(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How well each tag fits each distinct row of features, a column for each, and every token's column."""
        of_token = np.zeros(len(at), np.int64)
        for level in at.T:
            of_token = pd.factorize(of_token * (len(counts) + 1) + level)[0]
        example = np.zeros(of_token.max() + 1, np.int64)
        example[of_token] = np.arange(len(at))
        chance = np.repeat(prior[None], len(example), 0)
        for level in at[example].T:
            seen = counts[level]
            chance = (seen + trust * chance) / (seen.sum(1, keepdims=True) + trust)
        return np.ascontiguousarray((np.log(chance) - np.log(prior)).T), of_token

    def likeliest(fits: np.ndarray, of_token: np.ndarray, begin: np.ndarray, length: np.ndarray, tags: np.ndarray) -> None:
        """Decode sentences side by side, given longest first, so that those still running are always the first ones."""
        running = np.searchsorted(-length, -np.arange(length[0] + 1), "left")  # sentences with a token at each step
        best = [follows[-1][:, None] + fits[:, of_token[begin]]]
        for step, n in enumerate(running[1:-1], 1):
            ways = best[-1][:, None, :n] + follows[:-1, :, None]
            best.append(ways.max(0) + fits[:, of_token[begin[:n] + step]])
        last = np.zeros(len(begin), np.int64)
        for step in range(length[0] - 1, -1, -1):
            n, on = running[step], running[step + 1]
            last[on:n] = best[step][:, on:n].argmax(0)
            last[:on] = (best[step][:, :on] + follows[:-1, last[:on]]).argmax(0)
            tags[begin[:n] + step] = last[:n]

    @F.pandas_udf("array<int>")
    def decoded(texts: pd.Series, starts: pd.Series) -> pd.Series:
        size = np.array([0 if first is None else len(first) for first in starts], np.int64)
        found = [None if first is None else np.zeros(0, np.int32) for first in starts]
        part = np.where(size > 0, np.cumsum(size) // tokens_at_once, -1)
        for some in np.unique(part[part >= 0]):
            own = np.flatnonzero(part == some)
            fits, of_token = fitting(row[np.concatenate([texts.iloc[i] for i in own]).reshape(size[own].sum(), -1)])
            begin = np.flatnonzero(np.concatenate([starts.iloc[i] for i in own]).astype(bool))
            length, tags = np.diff(np.append(begin, len(of_token))), np.zeros(len(of_token), np.int32)
            order = np.argsort(-length, kind="stable")
            for few in np.array_split(order, 1 + len(order) // side_by_side):
                if len(few):
                    likeliest(fits, of_token, begin[few], length[few], tags)
            for i, of_text in zip(own, np.split(tags, np.cumsum(size[own])[:-1])):
                found[i] = of_text
        return pd.Series(found)

    t = F.col(tokens)
    places = decoded(F.flatten(F.transform(F.transform(t, lambda x, i: traits(x, _starts(t, i))), buckets)), F.transform(t, lambda x, i: _starts(t, i)))
    return F.transform(places, lambda i: F.get(F.lit(names), i))
