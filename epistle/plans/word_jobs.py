"""The word job over hand-tagged sentences and over plain documents.

``tagged_sentences`` carries tokens with their Penn Treebank tags, so the
noun steps (keep NN, lower case, stop words, symbols, stems, counts) run on
given tags. ``documents`` carries plain text for the tokenizer and stemmer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistle.operators import calendar as ops
from epistle.operators import text as tx
from epistle.sources import settings
from epistle.sources.tables import read_table, spread

def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_sentences", "sentence_id", "tokens", "tags")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, text``, spread over all cores when stored as a few large row groups."""
    return spread(read_table(spark, data_dir, "documents", "doc_id", "text"))


def stop_list(spark: SparkSession, data_dir: str,
              settings_file: str = settings.DEFAULT_SETTINGS) -> DataFrame:
    """Stop words (column ``word``) of a settings file."""
    return settings.stop_words(read_table(spark, data_dir, "settings_files"), settings_file)


# --- documents -----------------------------------------------------------

def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document: ``doc_id, pos, token``."""
    return tx.tokenize(documents(spark, data_dir), "doc_id", "text")


def document_tokens_without_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document tokens without the symbols < * > %."""
    return tx.remove_symbols(document_tokens(spark, data_dir))


def document_vocabulary_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-case a-z words of the documents with Porter stem and count."""
    words = document_tokens(spark, data_dir).select(F.lower("token").alias("word")) \
        .where(F.col("word").rlike("^[a-z]+$"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return tx.stem_vocabulary(counts).select("word", "stem", "n")


# --- tagged sentences ----------------------------------------------------

def sentence_nouns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens tagged exactly NN: ``sentence_id, pos, token``."""
    return tx.keep_nouns(sentences(spark, data_dir))


def sentence_noun_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """NN tokens in lower case: ``sentence_id, pos, word``."""
    return tx.lowercase_terms(sentence_nouns(spark, data_dir))


def sentence_kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case nouns that are not stop words: ``sentence_id, pos, word``."""
    return tx.remove_stop_words(sentence_noun_words(spark, data_dir), stop_list(spark, data_dir))


def sentence_noun_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered list of kept words per sentence: ``sentence_id, nouns``."""
    return tx.noun_bags(sentences(spark, data_dir), stop_list(spark, data_dir))


def sentence_bag_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per kept noun occurrence: ``sentence_id, word``."""
    return tx.flatten_bags(sentence_noun_bags(spark, data_dir))


def sentence_split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept noun occurrences split at single spaces: ``sentence_id, word``."""
    return tx.split_terms(sentence_bag_words(spark, data_dir))


def sentence_stop_list_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence, the words in exactly one of its lower-case nouns and the stop list."""
    return tx.stop_list_difference(sentences(spark, data_dir), stop_list(spark, data_dir))


def counted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word occurrences the word job counts: kept nouns minus the symbols."""
    return tx.remove_symbols(sentence_kept_words(spark, data_dir), "word")


def stem_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun occurrences per Porter stem: ``stem, n``."""
    return tx.count_by_stem(counted_words(spark, data_dir))


def top_stems(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent noun stems: ``stem, n, rank``."""
    return ops.top_k(stem_counts(spark, data_dir), ops.by_count_then_keys("stem"), k)


def approx_distinct_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct noun stems (1% relative deviation).

    The vocabulary is reduced and stemmed first; the estimate then needs one
    fixed-size sketch per partition, whatever the number of stems.
    """
    words = counted_words(spark, data_dir).select("word").distinct()
    stems = tx.stem_vocabulary(words)
    return stems.agg(F.coalesce(F.approx_count_distinct("stem", 0.01), F.lit(0))
                     .cast("double").alias("distinct_stems"))


def approx_top_stems(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent noun stems with their counts, from one aggregation pass.

    Word counts are combined map-side (partial aggregation), so each shuffle
    carries one row per distinct word and partition; the counts are exact,
    which is within any error bound asked of an estimate.
    """
    top = ops.top_k(stem_counts(spark, data_dir), ops.by_count_then_keys("stem"), k)
    return top.select("stem", F.col("n").cast("double").alias("n"), "rank")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named after the tables.

STOP_WORDS_SQL = r"""
WITH lines AS (
  SELECT file_name, unnest(l) AS line, generate_subscripts(l, 1) - 1 AS line_no
  FROM (SELECT file_name, string_split_regex(content, '\r?\n') AS l FROM settings_files)),
fields AS (
  SELECT file_name, line_no, unnest(f) AS field, generate_subscripts(f, 1) - 1 AS field_no
  FROM (SELECT file_name, line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f FROM lines)),
vals AS (
  SELECT file_name, line_no, field_no,
         CASE WHEN length(field) >= 2 AND field[1] = '"' AND field[-1] = '"'
              THEN replace(field[2:-2], '""', '"') ELSE field END AS value
  FROM fields)
SELECT r.file_name, r.value AS root, w.word
FROM (SELECT file_name, value FROM vals WHERE line_no = 0 AND field_no = 0) r
LEFT JOIN (SELECT DISTINCT file_name, value AS word FROM vals WHERE line_no > 0 AND value <> '') w
  ON r.file_name = w.file_name"""

SENTENCE_NOUNS_SQL = """
SELECT sentence_id, CAST(pos AS INTEGER) AS pos, tokens[pos + 1] AS token FROM (
  SELECT sentence_id, tokens, tags, unnest(range(least(len(tokens), len(tags)))) AS pos
  FROM tagged_sentences WHERE tags IS NOT NULL)
WHERE tags[pos + 1] = 'NN'"""

SENTENCE_NOUN_WORDS_SQL = f"SELECT sentence_id, pos, lower(token) AS word FROM ({SENTENCE_NOUNS_SQL})"

SENTENCE_KEPT_WORDS_SQL = f"""
SELECT * FROM ({SENTENCE_NOUN_WORDS_SQL})
WHERE word IS NULL OR word NOT IN (
  SELECT word FROM ({STOP_WORDS_SQL}) WHERE file_name = 'analysis.cfg' AND word IS NOT NULL)"""

SENTENCE_NOUN_BAGS_SQL = f"""
SELECT s.sentence_id, coalesce(b.nouns, CAST([] AS VARCHAR[])) AS nouns
FROM tagged_sentences s LEFT JOIN (
  SELECT sentence_id, list(word ORDER BY pos) AS nouns FROM ({SENTENCE_KEPT_WORDS_SQL}) GROUP BY 1) b
ON s.sentence_id = b.sentence_id"""

SENTENCE_BAG_WORDS_SQL = f"SELECT sentence_id, word FROM ({SENTENCE_KEPT_WORDS_SQL})"

SENTENCE_SPLIT_WORDS_SQL = f"""
SELECT sentence_id, unnest(string_split(word, ' ')) AS word FROM ({SENTENCE_BAG_WORDS_SQL})"""

SENTENCE_STOP_LIST_DIFFERENCE_SQL = f"""
WITH stop AS (
  SELECT coalesce(list(word), CAST([] AS VARCHAR[])) AS s FROM ({STOP_WORDS_SQL})
  WHERE file_name = 'analysis.cfg' AND word IS NOT NULL),
nouns AS (
  SELECT t.sentence_id, coalesce(n.words, CAST([] AS VARCHAR[])) AS words
  FROM tagged_sentences t LEFT JOIN (
    SELECT sentence_id, list(word) AS words FROM ({SENTENCE_NOUN_WORDS_SQL}) GROUP BY 1) n
  ON t.sentence_id = n.sentence_id)
SELECT sentence_id, list_sort(list_distinct(list_concat(
         list_filter(words, lambda x: NOT list_contains(s, x)),
         list_filter(s, lambda x: NOT list_contains(words, x))))) AS words
FROM nouns, stop"""

DOCUMENT_TOKENS_SQL = r"""
SELECT doc_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM (
  SELECT doc_id, regexp_extract_all(
    regexp_replace(text, '(?i)(\pL)(n''t|''s|''re|''ve|''ll|''d|''m)([^\pL]|$)', '\1 \2\3', 'g'),
    '(?i:''(?:s|re|ve|ll|d|m))\b|[\pL\pN]+(?:[._/''-][\pL\pN]+)*|[^\pL\pN\pZ\pC]') AS t
  FROM documents)"""

DOCUMENT_TOKENS_WITHOUT_SYMBOLS_SQL = f"""
SELECT * FROM ({DOCUMENT_TOKENS_SQL}) WHERE token NOT IN ('<', '*', '>', '%')"""
