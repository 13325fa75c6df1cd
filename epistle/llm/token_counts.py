"""Token counts that follow edits without encoding a text again.

A text is cut into leaves of a few hundred characters, only where a word ends
and white space begins. No token crosses such a place, whatever stands around
it, so the tokens of the text are those of its leaves. A segment tree over the
leaves holds sums of characters and tokens. An edit changes the leaves it
touches and, where it spoils a cut, their neighbours; only these are encoded
again, and the sums above them are brought up to date.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from epistle.llm.bpe import Encoder
from epistle.llm.common import arrow_udf, filled

LEAF = re.compile(r"(?s).{255,}?\S(?=[ \t\n\r])|.+")
_SPACES = " \t\n\r"


class SumTree:
    """Sums over a fixed number of leaves, each changed or found in logarithmic time."""

    def __init__(self, values: list[int]):
        self.base = 1 << max(0, len(values) - 1).bit_length()
        self.sums = [0] * self.base + values + [0] * (self.base - len(values))
        for i in range(self.base - 1, 0, -1):
            self.sums[i] = self.sums[2 * i] + self.sums[2 * i + 1]

    @property
    def total(self) -> int:
        return self.sums[1]

    def put(self, leaf: int, value: int) -> None:
        i = leaf + self.base
        change = value - self.sums[i]
        while i:
            self.sums[i] += change
            i //= 2

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds ``place`` and the place within it; the total is in the last leaf with a value."""
        i, place = 1, min(place, self.total)
        while i < self.base:
            i *= 2
            if place > self.sums[i] or place == self.sums[i] and self.sums[i + 1]:
                place -= self.sums[i]
                i += 1
        return i - self.base, place


class CountedText:
    """A text's leaves with their characters and tokens."""

    def __init__(self, text: str):
        self.leaves = LEAF.findall(text) or [""]
        self.chars = SumTree(list(map(len, self.leaves)))
        self.changed: set[int] = set()

    def edit(self, start: int, length: int, text: str) -> None:
        """Put ``text`` in place of ``length`` characters from ``start``; what lies outside the text is ignored."""
        start = max(0, min(start, self.chars.total))
        first, offset = self.chars.find(start)
        last, end = self.chars.find(start + max(0, length))
        region = self.leaves[first][:offset] + text + self.leaves[last][end:]
        touched = list(range(first, last + 1))
        # Take in neighbours until both ends are cuts between a word's end and white space.
        while (before := next((i for i in range(touched[0] - 1, -1, -1) if self.leaves[i]), None)) is not None and (
                not region or region[0] not in _SPACES):
            region = self.leaves[before] + region
            touched[:0] = range(before, touched[0])
        while (after := next((i for i in range(touched[-1] + 1, len(self.leaves)) if self.leaves[i]), None)) is not None and (
                not region or region[-1].isspace()):
            region += self.leaves[after]
            touched += range(touched[-1] + 1, after + 1)
        for leaf in touched:
            self.leaves[leaf] = ""
            self.chars.put(leaf, 0)
        self.leaves[touched[0]] = region
        self.chars.put(touched[0], len(region))
        self.changed.update(touched)


def edited_counts(text: Column, edits: Column, ranks_path: str) -> Column:
    """Tokens of a text before and after its edits, and how many characters the edits made to be encoded again.

    ``edits`` is an array of (start, length, text), applied one after the
    other, each to the text that the one before left; null means none. Null
    texts are empty; null numbers are 0 and a null replacement is empty.
    Returns a struct of n_before, n_after and n_recoded.
    """
    encoders: list[Encoder] = []

    @arrow_udf("struct<n_before: bigint, n_after: bigint, n_recoded: bigint>")
    def counts(texts: pa.Array, changes: pa.Array) -> pa.Array:
        encoders[:] = encoders or [Encoder(ranks_path)]
        rows: dict[str, list[int]] = {"n_before": [], "n_after": [], "n_recoded": []}
        for start in range(0, len(texts), 1000):
            own = [CountedText(t.as_py()) for t in texts[start:start + 1000]]
            sizes = map(len, encoders[0].encode(leaf for x in own for leaf in x.leaves))
            trees = [SumTree([next(sizes) // 4 for _ in x.leaves]) for x in own]
            rows["n_before"] += [tree.total for tree in trees]
            for x, edits_of_text in zip(own, changes[start:start + 1000]):
                for edit in edits_of_text.as_py() or []:
                    if edit:
                        x.edit(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
            sizes = map(len, encoders[0].encode(x.leaves[i] for x in own for i in sorted(x.changed)))
            for x, tree in zip(own, trees):
                for i in sorted(x.changed):
                    tree.put(i, next(sizes) // 4)
            rows["n_after"] += [tree.total for tree in trees]
            rows["n_recoded"] += [sum(len(x.leaves[i]) for i in x.changed) for x in own]
        return pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in rows.values()], names=list(rows))

    return counts(filled(text), edits)
