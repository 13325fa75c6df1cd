"""Periodic runs of words: stretches that repeat the same words over and over.

A run is a longest possible stretch with smallest period ``q`` (words ``q``
apart are equal) that holds its period several times. Every run contains a
Lyndon word of length ``q`` that is the longest one starting at its place,
under the usual order of words or the reverse one. The first phase of Baier's
suffix sorter finds those words: it groups suffixes by exactly that prefix.
Equal neighbours of one group are then extended to both sides into runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from epistle.llm.common import ship_package

# Runs of fewer words are not looked for; windows of a third of that repeat within every run.
LEAST_WORDS = 24
LEAST_TIMES = 3
WINDOW = LEAST_WORDS // LEAST_TIMES
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def lyndon_groups(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group and length of the longest Lyndon word at each place of ``ranks`` (0 to the largest, none missing).

    Groups start as one for each rank and are taken from the highest to the
    lowest. The suffixes of a group follow, as one copy or several, the nearest
    suffix to their left that is lower still; that one's word grows by them,
    and it moves to a new group right above its old one.
    """
    size, last = len(ranks), int(ranks.max(initial=-1))
    group, length, left = ranks.tolist(), [1] * size, list(range(-1, size))
    members = [part.tolist() for part in np.split(np.argsort(ranks, kind="stable"), np.cumsum(np.bincount(ranks))[:-1])] if size else []
    below, above, done = list(range(-1, last)), list(range(1, last + 2)), bytearray(size)
    current = last
    while current >= 0:
        suffixes = [i for i in members[current] if group[i] == current]
        for i in suffixes:
            done[i] = 1
        copies: dict[int, int] = {}
        for i in suffixes:
            lower = left[i]
            while lower >= 0 and done[lower]:
                lower = left[lower]
            while left[i] != lower:  # shorten the way for later searches
                left[i], i = lower, left[i]
            if lower >= 0:
                copies[lower] = copies.get(lower, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for i, times in copies.items():
            grown.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(grown, reverse=True):
            new, upper = len(members), above[old]
            members.append(grown[times, old])
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper < len(below):
                below[upper] = new
            for i in members[new]:
                group[i] = new
                length[i] += times * length[suffixes[0]]
        current = below[current]
    return np.array(group, np.int64), np.array(length, np.int64)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items of ``a`` and ``b`` are equal."""
    limit, start, step = min(len(a), len(b)), 0, 32
    while start < limit:
        differ = a[start:start + step][:limit - start] != b[start:start + step][:limit - start]
        if differ.any():
            return start + int(differ.argmax())
        start, step = start + step, 2 * step
    return limit


def stretch_runs(words: list[bytes]) -> set[tuple[int, int, int]]:
    """Start, length and period of every run in ``words``."""
    names, ranks = np.unique(np.array(words, object), return_inverse=True)
    found = set()
    for order in (ranks, len(names) - 1 - ranks):
        group, period = lyndon_groups(order)
        places = np.arange(len(order))
        after, before = places + period, places - period
        repeats = (after < len(order)) & (group[np.minimum(after, len(order) - 1)] == group)
        first = repeats & ~((before >= 0) & (group[before] == group))
        for at in np.flatnonzero(first).tolist():
            q = int(period[at])
            start = at - common_length(order[:at][::-1], order[:at + q][::-1])
            length = at + q + common_length(order[at:], order[at + q:]) - start
            if length >= max(LEAST_WORDS, LEAST_TIMES * q):
                found.add((start, length, q))
    return found


def periodic_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least 24 words and three periods, by start, then period.

    In such a run every word stands in a window of eight words that the run
    holds twice. So only stretches covered by windows that come twice are
    grouped; equal hashes of different windows just make a stretch longer.
    """
    if len(words) < LEAST_WORDS:
        return []
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(words) - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(windows)]
    order = np.argsort(windows)
    same = np.diff(windows[order]) == 0
    if not same.any():
        return []
    change = np.zeros(len(words) + 1, np.int64)
    for at in (order[1:][same], order[:-1][same]):
        np.add.at(change, at, 1)
        np.add.at(change, at + WINDOW, -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(change) > 0, [False]]).astype(np.int8)))
    return sorted((start + at, length, q) for start, end in edges.reshape(-1, 2).tolist() if end - start >= LEAST_WORDS
                  for at, length, q in stretch_runs(words[start:end]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with the first period of every run only: a word goes if any run holds it after that."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, q in runs:
        change[start + q] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def found_runs(text: Column) -> Column:
    """Struct of ``runs`` (start, length and period in words) and ``collapsed`` for each text.

    ``collapsed`` is the text's words joined by single spaces, without the
    repetitions. Words are separated by spaces and the controls 9 to 13. Null
    counts as empty; texts without runs have an empty array and keep all words.
    """
    ship_package()

    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                words = (value or "").encode().split()
                runs = periodic_runs(words)
                rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                             b" ".join(collapse(words, runs) if runs else words).decode()))
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return found(text)
