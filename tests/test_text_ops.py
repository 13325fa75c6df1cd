"""Text operators against plain-Python versions of the same rules."""

import csv
import io

import pyarrow.parquet as pq
import regex

from epistle.operators import text as tx
from epistle.plans import settings_jobs as sj
from epistle.plans import word_jobs as wj
from epistle.sources import settings


def py_tokens(text):
    if not text:
        return []
    text = regex.sub(r"(?i)(\p{L})(n't|'s|'re|'ve|'ll|'d|'m)([^\p{L}]|$)", r"\1 \2\3", text)
    pat = r"(?i:'(?:s|re|ve|ll|d|m))(?![\p{L}\p{N}_])|[\p{L}\p{N}]+(?:[._/'-][\p{L}\p{N}]+)*|[^\p{L}\p{N}\p{Z}\p{C}]"
    return regex.findall(pat, text)


def test_tokenize_hand_cases(spark):
    # Made-up sentences for the test.
    rows = [(1, "Don't e-mail 3.5% of www.example.com <b>** now!"), (2, ""), (3, None),
            (4, "It's John's café—naïve 😀 café"), (5, "  \t\n ")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {}
    for r in tx.tokenize(df, "doc_id", "text").orderBy("doc_id", "pos").collect():
        got.setdefault(r.doc_id, []).append(r.token)
    assert got[1] == ["Do", "n't", "e-mail", "3.5", "%", "of", "www.example.com", "<", "b", ">",
                      "*", "*", "now", "!"]
    assert got[4] == ["It", "'s", "John", "'s", "café", "—", "naïve", "😀", "cafe", "́"]
    assert 2 not in got and 3 not in got and 5 not in got


def test_tokenize_documents_like_python(spark, sf_mid):
    got = {}
    for r in wj.document_tokens(spark, sf_mid).collect():
        got.setdefault(r.doc_id, {})[r.pos] = r.token
    docs = pq.read_table(f"{sf_mid}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    for d in docs:
        want = py_tokens(d["text"])
        have = [got.get(d["doc_id"], {}).get(i) for i in range(len(want))]
        assert have == want and len(got.get(d["doc_id"], {})) == len(want), d["doc_id"]


def test_remove_symbols_keeps_other_symbols(spark):
    df = spark.createDataFrame([(1, i, t) for i, t in enumerate(["<", "*", ">", "%", "**", "&", "a<"])],
                               "doc_id long, pos int, token string")
    assert [r.token for r in tx.remove_symbols(df).orderBy("pos").collect()] == ["**", "&", "a<"]


def _sentences(path):
    return pq.read_table(f"{path}/tagged_sentences.parquet").to_pylist()


def _stop_words(path, name="analysis.cfg"):
    rows = pq.read_table(f"{path}/settings_files.parquet").to_pylist()
    content = next(r["content"] for r in rows if r["file_name"] == name)
    lines = list(csv.reader(io.StringIO(content.replace("\r\n", "\n"))))
    return {w for row in lines[1:] for w in row if w != ""}


def _py_kept(path):
    stop = _stop_words(path)
    out = []
    for s in _sentences(path):
        if s["tags"] is None:
            continue
        n = min(len(s["tokens"]), len(s["tags"]))
        for i in range(n):
            if s["tags"][i] == "NN" and s["tokens"][i] is not None:
                w = s["tokens"][i].lower()
                if w not in stop:
                    out.append((s["sentence_id"], i, w))
    return out


def test_keep_lower_stop_on_odd_and_mid(spark, odd_dir, sf_mid):
    for path in (odd_dir, sf_mid):
        got = sorted(tuple(r) for r in wj.sentence_kept_words(spark, path).collect())
        assert got == sorted(_py_kept(path))


def test_noun_bags_and_flatten(spark, odd_dir):
    kept = _py_kept(odd_dir)
    bags = {r.sentence_id: r.nouns for r in wj.sentence_noun_bags(spark, odd_dir).collect()}
    ids = {s["sentence_id"] for s in _sentences(odd_dir)}
    assert set(bags) == ids
    for sid in ids:
        assert bags[sid] == [w for s, _, w in sorted(kept) if s == sid]
    flat = sorted(tuple(r) for r in wj.sentence_bag_words(spark, odd_dir).collect())
    assert flat == sorted((s, w) for s, _, w in kept)


def test_split_terms_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(1, "a  b"), (2, "ab"), (3, "")], "sentence_id long, word string")
    got = sorted((r.sentence_id, r.word) for r in tx.split_terms(df).collect())
    assert got == [(1, ""), (1, "a"), (1, "b"), (2, "ab"), (3, "")]


def test_stop_list_difference(spark, odd_dir):
    stop = _stop_words(odd_dir)
    got = {r.sentence_id: r.words for r in wj.sentence_stop_list_difference(spark, odd_dir).collect()}
    for s in _sentences(odd_dir):
        nouns = set()
        if s["tags"] is not None:
            n = min(len(s["tokens"]), len(s["tags"]))
            nouns = {s["tokens"][i].lower() for i in range(n)
                     if s["tags"][i] == "NN" and s["tokens"][i] is not None}
        assert got[s["sentence_id"]] == sorted(nouns ^ stop)


def test_load_stop_words_matches_csv_module(spark, sf_small):
    got = {}
    for r in sj.stop_word_lists(spark, sf_small).collect():
        got.setdefault(r.file_name, (r.root, set()))[1].add(r.word)
    for row in pq.read_table(f"{sf_small}/settings_files.parquet").to_pylist():
        lines = list(csv.reader(io.StringIO(row["content"], newline="")))
        root = lines[0][0]
        words = {w for line in lines[1:] for w in line if w != ""}
        assert got[row["file_name"]][0] == root
        assert got[row["file_name"]][1] == (words or {None}), row["file_name"]


def test_stop_words_of_a_file(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/settings_files.parquet")
    words = {r.word for r in settings.stop_words(df, "analysis_quoted.cfg").collect()}
    assert "re, fw" in words and " Contract" in words and "DEAL" in words and "" not in words
