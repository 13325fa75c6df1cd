"""Toxicity scores for texts whose insults may be disguised.

A disguised word (``1d10t``, ``stuuupid``, ``m o r o n``) is read as the output
of a noisy channel. Its characters become a lattice of what each may stand
for, and the likeliest reading under a character language model is found by
the Viterbi algorithm. The restored words are then scored by how much more
often they, or words that begin alike, occur in toxic than in other labelled
documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm import logistic
from epistle.llm.common import arrow_udf, cut, filled, ship_package, table
from epistle.operators.text import broadcast_if_small
from epistle.session import scratch_path
from epistle.sources.sinks import save_and_reload

LETTERS = "abcdefghijklmnopqrstuvwxyz"
# Letters that a digit or sign is used for; a star hides any letter.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": LETTERS}
SEPARATORS = "._~' -"
_LETTER = r"[^\W\d_]"
_SIGN = r"[0-9@$!|+€*]"
# A sign or digit beside a letter, separators between characters, or a letter three times in a row.
DISGUISED = re.compile(rf"{_LETTER}{_SIGN}|{_SIGN}{_LETTER}|(?:{_LETTER}|{_SIGN})[{SEPARATORS}]+(?:{_LETTER}|{_SIGN})|({_LETTER})\1\1")
HAS_LETTER = re.compile(_LETTER)
AROUND = ".,;:?\"'`()[]{}<>«»‹›“”„‘’‚…"
# Three or more single characters with single spaces between them.
SPACED = re.compile(r"(?<![^\s\"'(\[{<“‘«])(?:[^\s.,] ){2,}[^\s.,](?![^\s.,;:?!\"')\]}>”’»])")
WORDS = re.compile(r"[^\W_]+")
RUN = re.compile(rf"(.)(?:[{SEPARATORS}]*\1)*", re.S)
CACHED_TOKENS = 400_000
UNTAUGHT = np.array([0.0, 0.0, -9.0])  # weights without toxic examples


def beginnings(word: str) -> list[str]:
    """The word, marked as whole, and its first 3 to 8 characters."""
    return [word + "$", *(word[:n] for n in range(3, min(len(word), 8) + 1))]


@dataclass
class CharacterModel:
    """Log probabilities of a character after the two before it."""

    counts: dict[str, float] = field(default_factory=dict)

    def learn(self, word: str, weight: float = 1.0) -> None:
        padded = f"^^{word}$"
        for i in range(len(padded) - 2):
            for gram in (padded[i:i + 3], padded[i:i + 2] + "?", padded[i + 1:i + 3], padded[i + 1] + "?"):
                self.counts[gram] = self.counts.get(gram, 0.0) + weight

    def __call__(self, context: str, character: str) -> float:
        get = self.counts.get
        pair = (get(context[1] + character, 0.0) + 0.02) / (get(context[1] + "?", 0.0) + 1)
        return math.log((get(context + character, 0.0) + 3 * pair) / (get(context + "?", 0.0) + 3))


def lattice(token: str) -> list[list[tuple[str, float]]]:
    """For each run of equal characters, what it may stand for and the channel's log probability of that.

    A run may have separators inside. Any separator may be a space between words.
    """
    steps = []
    for run in RUN.finditer(token):
        char, n = run[1], run[0].count(run[1])
        if char in SEPARATORS:
            steps.append([("", 0.0), (" ", 0.0)])
            continue
        if char in STANDS_FOR:
            options = [(letter * k, -1.0 * (k != n)) for letter in STANDS_FOR[char] for k in {1, min(n, 2)}]
        elif n > 2:
            options = [(char, 0.0), (char * 2, -0.7)]
        else:
            options = [(char * n, 0.0)]
        if len(run[0]) > n:
            options += [(f"{letters[0]} {letters[0]}", cost) for letters, cost in options if len(letters) == 2]
        steps.append(options)
    return steps


def restore(token: str, model: CharacterModel) -> str:
    """The likeliest plain reading of a disguised token, by the Viterbi algorithm; it may be several words.

    Readings that end in the same two characters go on alike, so only the best
    of them is kept at each step.
    """
    best: dict[str, tuple[float, tuple]] = {"^^": (0.0, ())}
    for options in lattice(token):
        reached: dict[str, tuple[float, tuple]] = {}
        for context, (score, path) in best.items():
            for letters, cost in options:
                total, state = score + cost, context
                for letter in letters:
                    if letter == " ":
                        total, state = total + model(state, "$"), "^^"
                    else:
                        total += model(state, letter)
                        state = state[1] + letter
                if state not in reached or total > reached[state][0]:
                    reached[state] = (total, (path, letters))
        best = reached
    path = best[max(best, key=lambda state: (best[state][0] + model(state, "$"), state))][1]
    parts = []
    while path:
        path, letters = path
        parts.append(letters)
    return "".join(reversed(parts))


@dataclass
class ToxicityModel:
    """Log odds of word beginnings, the character model, and how a document's words make its score."""

    odds: dict[str, float]
    characters: CharacterModel
    weights: np.ndarray

    @cached_property
    def seen(self) -> dict[str, float]:
        return {}

    def word(self, word: str) -> float:
        return max(self.odds.get(b, 0.0) for b in beginnings(word))

    def token(self, token: str) -> float:
        """Evidence of one token, as written and as restored."""
        words = WORDS.findall(token)
        plain = token.strip(AROUND)
        if HAS_LETTER.search(plain) and DISGUISED.search(plain):
            for reading in {plain, plain.rstrip("!" + AROUND)}:  # the last sign may be a letter or end the sentence
                words += WORDS.findall(restore(reading, self.characters))
        return max(map(self.word, words), default=0.0)

    def evidence(self, text: str) -> tuple[float, float]:
        """The strongest token's evidence, and that of all distinct tokens together."""
        lowered = text.lower()
        tokens = set(lowered.split())
        for run in SPACED.finditer(lowered):
            tokens.update((run[0], run[0][2:], run[0][:-2]))  # a one-letter word may stand beside the spaced ones
        if len(self.seen) > CACHED_TOKENS:
            self.seen.clear()
        for token in tokens:
            if token not in self.seen:
                self.seen[token] = self.token(token)
        found = list(filter(None, map(self.seen.__getitem__, tokens)))
        return max(found, default=0.0), math.log1p(sum(found))

    def score(self, text: str) -> float:
        return float(logistic.sigmoid(np.dot(self.evidence(text), self.weights[:-1]) + self.weights[-1]))


def _log_odds(counts: dict[str, Sequence[int]], totals: Sequence[int], *halves: int) -> dict[str, float]:
    """Log odds of the beginnings that mark toxic documents, from the given halves of the documents.

    ``counts`` and ``totals`` have a number for each part: the others and the
    toxic documents of the first half, then those of the second.
    """
    over = lambda numbers, label: sum(numbers[2 * half + label] for half in halves)
    n_other, n_toxic = over(totals, 0), over(totals, 1)
    odds = {b: math.log((over(seen, 1) + 0.1) / (n_toxic + 1)) - math.log((over(seen, 0) + 0.5) / (n_other + 1))
            for b, seen in counts.items() if over(seen, 1) >= _enough(n_toxic)}
    return {b: x for b, x in odds.items() if x > 2}


def _enough(n_toxic: int) -> float:
    """In so many toxic documents a beginning must occur to be evidence."""
    return max(3, 0.01 * n_toxic)


def _evidence(words: list[str], odds: dict[str, float]) -> tuple[float, float]:
    found = [x for w in words if (x := max(odds.get(b, 0.0) for b in beginnings(w)))]
    return max(found, default=0.0), math.log1p(sum(found))


def _with_marked_words(characters: CharacterModel, odds: dict[str, float]) -> CharacterModel:
    """The character model of the plain words, after it also learned the words that mark toxic documents."""
    for b, x in odds.items():
        if b[-1] == "$" and x > 3:
            characters.learn(b[:-1], 200.0)
    return characters


def fit(words: list[list[str]], toxic: np.ndarray) -> ToxicityModel:
    """Learn from the distinct lower-case words of labelled documents in memory (1: toxic)."""
    toxic = np.asarray(toxic, int)
    half = np.zeros(len(toxic), int)
    half[np.argsort(toxic, kind="stable")] = np.arange(len(toxic)) % 2  # both classes in both halves
    counts: dict[str, list[int]] = {}
    for part, own in zip((2 * half + toxic).tolist(), words):
        for b in set(chain.from_iterable(map(beginnings, own))):
            counts.setdefault(b, [0] * 4)[part] += 1
    totals = np.bincount(2 * half + toxic, minlength=4).tolist()
    # Each half is scored with what the other half taught, so that chance words don't look like evidence.
    taught = [_log_odds(counts, totals, 1), _log_odds(counts, totals, 0)]
    evidence = np.array([_evidence(own, taught[part]) for part, own in zip(half, words)]).reshape(-1, 2)
    odds, characters = _log_odds(counts, totals, 0, 1), CharacterModel()
    for word, n_docs in Counter(w for own in words for w in own).items():
        if n_docs > 1:
            characters.learn(word)
    return ToxicityModel(odds, _with_marked_words(characters, odds), logistic.fit(evidence, toxic, 0.01) if toxic.any() else UNTAUGHT)


def _beginning_counts(rows: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """In how many documents of each part a beginning occurs: ``beginning, seen``; of all beginnings or those ``wanted``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [Counter() for _ in range(4)]
            for part, own in zip(batch["part"].to_pylist(), batch["words"].to_pylist()):
                found = set(chain.from_iterable(map(beginnings, own)))
                seen[part].update(found if wanted is None else found & wanted)
            for part, counts in enumerate(seen):
                yield pa.RecordBatch.from_pydict({"beginning": pa.array(counts.keys(), pa.string()), "part": pa.array([part] * len(counts), pa.int32()),
                                                  "n": pa.array(counts.values(), pa.int64())})

    in_part = [F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)) for part in range(4)]
    return rows.select("part", "words").mapInArrow(counted, "beginning string, part int, n bigint").groupBy("beginning").agg(F.array(*in_part).alias("seen"))


def _characters(rows: DataFrame) -> CharacterModel:
    """The character model of all words that more than one document has."""

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = CharacterModel()
            for word in batch["word"].to_pylist():
                model.learn(word)
            yield pa.RecordBatch.from_pydict({"gram": pa.array(model.counts.keys(), pa.string()), "n": pa.array(model.counts.values(), pa.float64())})

    words = rows.select(F.explode("words").alias("word")).groupBy("word").count().where("count > 1").select("word")
    grams = words.mapInArrow(learned, "gram string, n double").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return CharacterModel(dict(zip(grams["gram"], grams["n"].tolist())))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from every labelled document; of several labels of a doc_id the highest counts.

    Spark counts and sums over all of them. What is collected is bounded by
    the language, not by the number of documents: beginnings that at least one
    in a hundred toxic documents has, and triples of characters. Without toxic
    examples the model scores every text near zero.
    """
    ship_package()
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("_toxic"))
    words = F.array_distinct(F.regexp_extract_all(F.lower(filled(F.col("text"))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    part = (2 * F.pmod(F.xxhash64("doc_id"), F.lit(2)) + F.col("_toxic")).cast("int")
    rows = save_and_reload(docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id").select(
        part.alias("part"), words.alias("words")), scratch_path(docs.sparkSession, "toxicity-words"))
    sizes = dict(rows.groupBy("part").count().collect())
    totals = [sizes.get(part, 0) for part in range(4)]
    if not totals[1] + totals[3]:
        return ToxicityModel({}, _characters(rows), UNTAUGHT)

    least = min(_enough(totals[1]), _enough(totals[3]))
    toxic = _beginning_counts(rows.where("part in (1, 3)")).where(F.col("seen")[1] + F.col("seen")[3] >= least).collect()
    others = dict(_beginning_counts(rows.where("part in (0, 2)"), frozenset(b for b, _ in toxic)).collect())
    counts = {b: np.add(seen, others.get(b, [0] * 4)).tolist() for b, seen in toxic}
    # Each half is scored with what the other half taught, so that chance words don't look like evidence.
    taught = [_log_odds(counts, totals, 1), _log_odds(counts, totals, 0)]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].to_pylist()
            found = [_evidence(own, taught[part // 2]) for part, own in zip(parts, batch["words"].to_pylist())]
            yield pa.RecordBatch.from_pydict({"toxic": pa.array([part % 2 for part in parts], pa.int32()), "strongest": pa.array([x for x, _ in found], pa.float64()),
                                              "together": pa.array([x for _, x in found], pa.float64())})

    evidence = cut(rows.mapInArrow(weighed, "toxic int, strongest double, together double").groupBy("toxic", "strongest", "together").count())
    odds = _log_odds(counts, totals, 0, 1)
    return ToxicityModel(odds, _with_marked_words(_characters(rows), odds), logistic.fit_table(evidence, ["strongest", "together"], "toxic", "count", 0.01))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as an empty text."""

    @arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py()) for t in texts), pa.float64())

    return scores(filled(text))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a fifth of them."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, table(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
