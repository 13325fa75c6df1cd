"""Byte-level BPE: encoding by replaying merges over many texts at once, and decoding.

Texts are split into pieces, and each distinct piece is encoded once. The
distinct pieces of a block of texts form one byte sequence; an index from
merge rank to positions replays every merge in rank order over all of them,
and each merge touches only the pairs beside it. The outcome equals encoding
each piece on its own, because ranks order merges the same way everywhere.

Pieces are encoded where the texts lie, so nothing but the rank file (a fixed
vocabulary) is sent around and no text is shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.llm.common import arrow_udf, filled, table

# How texts are split before merging; merges never cross a piece.
PIECE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same split for texts of Latin letters, ASCII digits and common signs only, which Python's faster re can do.
PLAIN_PIECE = r""" ?[^\W\d_]+| ?\d+|'(?:s|t|re|ve|m|ll|d)| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_PLAIN = "[^\t\n\r -\xa9\xab-\xb1\xb4-\xb8\xbb\xbf-\u01ba]"
# Limits of what a task holds at once; they don't change any result.
CACHED_PIECES = 200_000
BLOCK_CHARS = 5_000_000


def rank_file(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, which are also the token ids."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def read_merges(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Which tokens merge: sorted pair keys, the token each makes, the id of every byte, the key base."""
    ranks = read_ranks(path)
    base = len(ranks) + 1
    made = sorted((ranks[t[:i]] * base + ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
    pairs = np.array(made, np.int64).reshape(-1, 2)
    return pairs[:, 0].copy(), pairs[:, 1].copy(), np.array([ranks[bytes([i])] for i in range(256)], np.int64), base


def replay_merges(pieces: list[bytes], merges: tuple) -> list[bytes]:
    """Token ids of each non-empty piece, as little-endian 32-bit numbers.

    ``waiting`` is the inverted index: for each rank, the positions where a
    pair of that rank stood when it was made. A pair made by a merge never has
    a lower rank than the merge itself, since its token would have been made
    before, so each rank comes up once.
    """
    keys, made, byte_ids, base = merges

    def ranks_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = np.where((left < 0) | (right < 0), -1, left * base + right)
        at = np.minimum(np.searchsorted(keys, pair), len(keys) - 1)
        return np.where(keys[at] == pair, made[at], -1)

    def wait(positions: np.ndarray, ranks: np.ndarray) -> None:
        positions, ranks = positions[ranks >= 0], ranks[ranks >= 0]
        order = np.argsort(ranks, kind="stable")
        positions, ranks = positions[order], ranks[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, first, last in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            if rank not in waiting:
                waiting[rank] = []
                heappush(heap, rank)
            waiting[rank].append(positions[first:last])

    token = byte_ids[np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)]
    gaps = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1) - 1
    token[gaps] = -1  # the gap behind each piece pairs with nothing
    places = np.arange(len(token))
    after, before = np.minimum(places + 1, len(places) - 1), places - 1
    rank_at = np.append(ranks_of(token[:-1], token[1:]), -1)
    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []
    wait(places, rank_at)
    while heap:
        rank = heappop(heap)
        found = waiting.pop(rank)
        left = found[0] if len(found) == 1 else np.concatenate(found)
        left = left[rank_at[left] == rank]  # earlier merges took some tokens
        if not len(left):
            continue
        left.sort()
        left = left[np.append(True, left[1:] != left[:-1])]
        overlaps = np.append(False, after[left[:-1]] == left[1:])
        if overlaps.any():  # of pairs that share tokens, the first, third, ... merge
            place = np.arange(len(left))
            left = left[(place - np.maximum.accumulate(np.where(overlaps, 0, place))) % 2 == 0]
        right = after[left]
        end = after[right]
        token[left], token[right], rank_at[right] = rank, -2, -1
        after[left], before[end] = end, left
        touched = np.concatenate([left, before[left]])
        ranks = ranks_of(token[touched], token[after[touched]])
        rank_at[touched] = ranks
        wait(touched, ranks)
    kept = token >= 0
    ends = (np.cumsum(kept)[gaps] * 4).tolist()
    ids = token[kept].astype("<i4").tobytes()
    return [ids[first:last] for first, last in zip([0, *ends], ends)]


class Encoder:
    """Encodes lists of texts, remembering the pieces seen so far."""

    def __init__(self, path: str):
        import regex

        self.merges = read_merges(path)
        self.split, self.split_plain = regex.compile(PIECE).findall, re.compile(PLAIN_PIECE).findall
        self.unusual = re.compile(NOT_PLAIN).search
        self.forget()

    def forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict()  # a new piece gets the next number
        self.numbers.default_factory = self.numbers.__len__
        self.coded: list[bytes] = []

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The token ids of each text as little-endian 32-bit numbers."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size > BLOCK_CHARS:
                yield from self._encode(block)
                block, size = [], 0
        yield from self._encode(block)

    def _encode(self, texts: list[str]) -> list[bytes]:
        if len(self.coded) > CACHED_PIECES:
            self.forget()
        number, numbered = self.numbers.__getitem__, []
        for text in texts:
            pieces = self.split(text) if self.unusual(text) else self.split_plain(text)
            numbered.append(np.fromiter(map(number, pieces), np.int32, len(pieces)))
        new = [p.encode() for p in islice(self.numbers, len(self.coded), None)]
        if new:
            self.coded += replay_merges(new, self.merges)
        return [b"".join(map(self.coded.__getitem__, numbers.tolist())) for numbers in numbered]


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none.

    Special tokens are ordinary text.
    """
    encoders: list[Encoder] = []

    @arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoders[:] = encoders or [Encoder(ranks_path)]
        coded = list(encoders[0].encode(t.as_py() for t in texts))
        offsets = np.cumsum([0, *(len(x) // 4 for x in coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    return ids(filled(text))


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for; a null list gives null."""

    @arrow_udf("binary")
    def texts(lists: pa.Array) -> pa.Array:
        ranks = read_ranks(ranks_path)
        tokens = sorted(ranks, key=ranks.get)
        return pa.array((None if x.values is None else b"".join(map(tokens.__getitem__, x.values.to_numpy().tolist()))
                         for x in lists), pa.binary())

    return texts(ids)


def encoded_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (array<int>) and ``n_tokens`` of every document."""
    return docs.select("doc_id", encode(F.col("text"), ranks_path).alias("ids")).withColumn(
        "n_tokens", F.size("ids").cast("bigint"))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the decoded bytes."""
    path = rank_file()
    coded = encoded_documents(table(spark, data_dir, "documents"), path)
    return coded.select("doc_id", "n_tokens",
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("ids"), path), 256).alias("decoded_sha256"))
