"""Treebank-style tokens from text, with Java regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clitics split from the word before them (any case, ASCII apostrophe), when
# that word ends in a letter and a non-letter (or the end) follows.
# Neither neighbour is consumed, so that of two clitics in a row both are split.
CLITIC_SPLIT = r"(?i)(?<=\p{L})(n't|'s|'re|'ve|'ll|'d|'m)(?!\p{L})"
CLITIC_REPLACEMENT = " $1"

# One token: a clitic at a word boundary (no letter, digit or underscore of any
# script follows; spelled out so that it does not depend on the JVM's \b); or
# a run of letters and digits in which single . _ / ' - join runs (e-mail, 3.5,
# www.example.com, n't); or one character that is not a letter, digit,
# separator or control character.
# The runs are possessive: a run can only be followed by a joiner, so giving
# characters back never helps a match, and not trying saves time.
TOKEN = r"(?i:'(?:s|re|ve|ll|d|m))(?![\p{L}\p{N}_])|[\p{L}\p{N}]++(?:[._/'-][\p{L}\p{N}]++)*+|[^\p{L}\p{N}\p{Z}\p{C}]"

# Symbols the word job drops before counting.
SYMBOLS = ["<", "*", ">", "%"]

# Noun tag kept by the word job: singular common nouns only.
NOUN_TAGS = ["NN"]


def token_array(text) -> Column:
    """Tokens of ``text`` in order, as an array; empty for null or empty text."""
    t = F.col(text) if isinstance(text, str) else text
    # Clitics need an apostrophe; most texts have none and skip the rewrite.
    split = F.when(F.instr(t, "'") > 0, F.regexp_replace(t, CLITIC_SPLIT, CLITIC_REPLACEMENT)).otherwise(t)
    return F.coalesce(F.regexp_extract_all(split, F.lit(TOKEN), 0), F.array().cast("array<string>"))
