"""Text operators of the word job: tokens, nouns, stop words, bags, stems.

Tokens and tags stay in per-row arrays as long as possible: filtering nouns,
folding case and building bags are narrow array expressions, and only
counting shuffles. Stemming runs on the distinct vocabulary after a partial
count, so the costly string work is done once per word, not per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epistle.functions import text as tx
from epistle.functions.porter import stem_column

# Largest stop list that is broadcast; a longer one is joined by shuffle.
BROADCAST_MAX_ROWS = 1_000_000


def tokenize(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, pos, token``: Treebank-style tokens of each text, case kept."""
    return df.select(id_col, F.posexplode(tx.token_array(text_col)).alias("pos", "token"))


def remove_symbols(tokens: DataFrame, col: str = "token", symbols: list[str] = tx.SYMBOLS) -> DataFrame:
    """Drop rows whose ``col`` is exactly one of ``symbols``."""
    return tokens.where(~F.col(col).isin(symbols) | F.col(col).isNull())


def keep_nouns(tagged: DataFrame, id_col: str = "sentence_id", tags: list[str] = tx.NOUN_TAGS) -> DataFrame:
    """``id, pos, token`` of tokens whose tag at the same position is in ``tags``.

    Positions past the shorter of the two lists are ignored; null tags give no rows.
    """
    n = F.least(F.size("tokens"), F.size("tags"))
    rows = tagged.where(F.col("tags").isNotNull()).select(
        id_col, n.alias("_n"), "tokens", F.posexplode("tags").alias("pos", "_tag"))
    return (rows.where(F.col("_tag").isin(tags) & (F.col("pos") < F.col("_n")))
                .select(id_col, F.col("pos").cast("int").alias("pos"),
                        F.get("tokens", F.col("pos")).alias("token")))


def lowercase_terms(nouns: DataFrame, col: str = "token", out: str = "word") -> DataFrame:
    """Replace ``col`` by ``out``: the same text in lower case."""
    cols = [F.lower(col).alias(out) if c == col else F.col(c) for c in nouns.columns]
    return nouns.select(*cols)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Beyond that size the join stays a shuffle join (and AQE may still
    broadcast it if it turns out small at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def remove_stop_words(words: DataFrame, stop: DataFrame, col: str = "word") -> DataFrame:
    """Drop rows whose ``col`` equals a stop word exactly; keep every repeat of the rest.

    ``stop`` is a table with a ``word`` column. Spark broadcasts it when it is
    small; a null word stays.
    """
    table = stop.select(F.col("word").alias(col)).where(F.col(col).isNotNull()).distinct()
    return words.join(table, col, "left_anti").select(*words.columns)


def row_nouns() -> Column:
    """The lower-case tokens tagged NN of a row with ``tokens`` and ``tags``, in order; empty without tags."""
    n = F.least(F.size("tokens"), F.size("tags"))
    nouns = F.transform(
        F.filter(F.arrays_zip(F.col("tokens").alias("t"), F.col("tags").alias("g")),
                 lambda x, i: (x["g"] == "NN") & (i < n)),
        lambda x: F.lower(x["t"]))
    return F.coalesce(nouns, F.array().cast("array<string>"))


def _as_array(stop: DataFrame) -> Column:
    """The stop words as one array, computed by Spark as a scalar subquery."""
    return F.coalesce(stop.agg(F.collect_set("word")).scalar(), F.array().cast("array<string>"))


def noun_bags(tagged: DataFrame, stop: DataFrame, id_col: str = "sentence_id") -> DataFrame:
    """``id, nouns``: each row's lower-case nouns that are not stop words, in order; empty when it has none.

    The tokens of a row lie in one array, so nothing is shuffled.
    """
    rows = tagged.select(id_col, row_nouns().alias("nouns"), _as_array(stop).alias("_stop"))
    return rows.select(id_col, F.filter("nouns", lambda w: w.isNull() | ~F.array_contains("_stop", w)).alias("nouns"))


def flatten_bags(bags: DataFrame, id_col: str = "sentence_id") -> DataFrame:
    """``id, word``: one row per list element."""
    return bags.select(id_col, F.explode("nouns").alias("word"))


def split_terms(words: DataFrame, col: str = "word") -> DataFrame:
    """Split ``col`` at every single space and flatten; empty pieces are kept."""
    others = [c for c in words.columns if c != col]
    return words.select(*others, F.explode(F.split(col, " ")).alias(col))


def stop_list_difference(tagged: DataFrame, stop: DataFrame, id_col: str = "sentence_id") -> DataFrame:
    """``id, words``: sorted symmetric difference of each row's lower-case nouns and the stop list."""
    rows = tagged.select(id_col, row_nouns().alias("n"), _as_array(stop).alias("s"))
    diff = F.array_union(F.array_except("n", "s"), F.array_except("s", "n"))
    return rows.select(id_col, F.array_sort(diff).alias("words"))


def stem_vocabulary(counts: DataFrame, word: str = "word") -> DataFrame:
    """Add ``stem`` to a table of distinct words; words not solely a-z keep themselves.

    The table is already aggregated (one row per word, or per word and group),
    and adaptive execution tends to pack such small shuffles into a few tasks;
    stemming is CPU work, so the rows are first spread round-robin over every
    core. This moves vocabulary-sized data only, never token occurrences.
    """
    spark = counts.sparkSession
    counts = counts.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    return stem_column(counts, word, "stem")


def count_by_stem(words: DataFrame, col: str = "word") -> DataFrame:
    """``stem, n``: word occurrences per Porter stem (count words, stem, then sum)."""
    counts = words.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    return stem_vocabulary(counts, col).groupBy("stem").agg(F.sum("n").alias("n"))


def stop_word_effect(stops: DataFrame, words: DataFrame) -> DataFrame:
    """What each stop word matches in its archive: ``file_name, word, tokens, nouns, stem_only``.

    ``stops`` has ``file_name, root, word``; ``words`` has ``root, word, n, nouns``,
    one row per lower-case word of an archive. ``stem_only`` counts words that
    only share the stop word as their stem, and so stay. No match counts 0.
    """
    none = F.lit(0).cast("long")
    by_stem = F.when(F.col("stem") != F.col("word"), F.col("n")).otherwise(none)
    uses = stem_vocabulary(words).select("root", F.inline(F.array(
        F.struct(F.col("word"), F.col("n").alias("tokens"), F.col("nouns"), none.alias("stem_only")),
        F.struct(F.col("stem").alias("word"), none.alias("tokens"), none.alias("nouns"), by_stem.alias("stem_only")))))
    counted = ("tokens", "nouns", "stem_only")
    sums = uses.groupBy("root", "word").agg(*[F.sum(c).alias(c) for c in counted])
    return stops.join(sums, ["root", "word"], "left").select("file_name", "word", *[F.coalesce(c, none).alias(c) for c in counted])
