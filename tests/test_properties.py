"""Properties over generated inputs (hypothesis), each checked with one Spark job per batch."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epistle.functions import mime
from epistle.functions.porter import stem_column
from epistle.operators import calendar as ops
from epistle.operators import text as tx
from tests.test_porter import porter
from tests.test_text_ops import py_tokens

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
MARKER = mime.REPLY_MARKER
pieces = st.sampled_from(["a", "b ", "\n", "> ", MARKER, "-----", " Original ", "é", "x\r\n"])
texts = st.lists(pieces, max_size=12).map("".join)
words = st.text(alphabet="abcdeilmnorstuyz", min_size=1, max_size=12)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=30))
def test_cut_is_idempotent_prefix(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "raw string")
    rows = df.select("raw", mime.strip_quoted_reply("raw").alias("c")) \
             .select("raw", "c", mime.strip_quoted_reply("c").alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc and r.raw.startswith(r.c) and MARKER not in r.c
        assert r.c == r.raw.split(MARKER)[0]


@SETTINGS
@given(st.lists(words, min_size=1, max_size=60))
def test_stems_match_python_porter_and_sum_law(spark, batch):
    df = spark.createDataFrame([(w,) for w in batch], "word string")
    stems = {r.word: r.stem for r in stem_column(df.distinct()).collect()}
    assert all(stems[w] == porter(w) for w in set(batch))
    summed = {r.stem: r.n for r in tx.count_by_stem(df).collect()}
    direct = {}
    for w in batch:
        direct[porter(w)] = direct.get(porter(w), 0) + 1
    assert summed == direct


# Characters whose Unicode category is the same in the JVM's and Python's tables:
# only code points already assigned in Unicode 3.2, which every JVM knows.
stable_chars = st.one_of(st.characters(max_codepoint=0x2FFF, exclude_categories=("Cn", "Cs"))
                         .filter(lambda c: unicodedata.ucd_3_2_0.category(c) != "Cn"),
                         st.sampled_from(["😀", "€", "—", "’", "\u0301", "\u00a0", "'", "s", "t"]))


@SETTINGS
@given(st.lists(st.text(alphabet=stable_chars, max_size=40), min_size=1, max_size=20), st.integers(1, 7))
def test_tokens_ignore_partitioning(spark, batch, parts):
    df = spark.createDataFrame(list(enumerate(batch)), "doc_id long, text string")
    one = sorted(tuple(r) for r in tx.tokenize(df.coalesce(1), "doc_id", "text").collect())
    many = sorted(tuple(r) for r in tx.tokenize(df.repartition(parts), "doc_id", "text").collect())
    assert one == many
    want = sorted((i, p, t) for i, text in enumerate(batch) for p, t in enumerate(py_tokens(text)))
    assert one == want


@SETTINGS
@given(st.lists(st.datetimes(), min_size=1, max_size=50))
def test_calendar_groupings_sum_to_rows(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    allc = ops.calendar_counts_all(ops.calendar_keys(df, "ts"))
    sums = {r.grouping: r.n for r in allc.groupBy("grouping").agg(F.sum("n").alias("n")).collect()}
    assert sums == {g: len(stamps) for g, _, _ in ops.CALENDAR_GROUPINGS}
