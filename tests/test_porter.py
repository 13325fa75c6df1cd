"""The Spark Porter stemmer against an independent Python version of the 1980 paper."""

import re

import pytest
from pyspark.sql import functions as F

from epistle.functions.porter import stem_column


def _cons(w, i):
    if w[i] in "aeiou":
        return False
    if w[i] == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _m(stem):
    pattern = "".join("c" if _cons(stem, i) else "v" for i in range(len(stem)))
    return len(re.findall("vc", pattern))


def _vowel(stem):
    return any(not _cons(stem, i) for i in range(len(stem)))


def _double(w):
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w):
    n = len(w)
    return (n >= 3 and _cons(w, n - 3) and not _cons(w, n - 2) and _cons(w, n - 1)
            and w[-1] not in "wxy")


def _apply(w, rules, cond):
    for suf, rep in sorted(rules, key=lambda r: -len(r[0])):
        if w.endswith(suf):
            stem = w[: len(w) - len(suf)]
            return stem + rep if cond(stem, suf) else w
    return w


def porter(w):
    if len(w) <= 2:
        return w
    w = _apply(w, [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")], lambda s, x: True)
    fix = False
    if w.endswith("eed"):
        if _m(w[:-3]) > 0:
            w = w[:-1]
    elif w.endswith("ed") and _vowel(w[:-2]):
        w, fix = w[:-2], True
    elif w.endswith("ing") and _vowel(w[:-3]):
        w, fix = w[:-3], True
    if fix:
        if w.endswith(("at", "bl", "iz")):
            w += "e"
        elif _double(w) and w[-1] not in "lsz":
            w = w[:-1]
        elif _m(w) == 1 and _cvc(w):
            w += "e"
    if w.endswith("y") and _vowel(w[:-1]):
        w = w[:-1] + "i"
    step2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"), ("izer", "ize"),
             ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"), ("ousli", "ous"),
             ("ization", "ize"), ("ation", "ate"), ("ator", "ate"), ("alism", "al"), ("iveness", "ive"),
             ("fulness", "ful"), ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
    w = _apply(w, step2, lambda s, x: _m(s) > 0)
    step3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
             ("ful", ""), ("ness", "")]
    w = _apply(w, step3, lambda s, x: _m(s) > 0)
    step4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ion",
             "ou", "ism", "ate", "iti", "ous", "ive", "ize"]
    w = _apply(w, [(x, "") for x in step4],
               lambda s, x: _m(s) > 1 and (x != "ion" or s[-1:] in ("s", "t")))
    if w.endswith("e"):
        s = w[:-1]
        if _m(s) > 1 or (_m(s) == 1 and not _cvc(s)):
            w = s
    if _m(w) > 1 and _double(w) and w.endswith("l"):
        w = w[:-1]
    return w


PAPER = {"caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
         "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
         "sing": "sing", "hopping": "hop", "tanned": "tan", "falling": "fall", "hissing": "hiss",
         "fizzed": "fizz", "failing": "fail", "filing": "file", "happy": "happi", "sky": "sky",
         "relational": "relat", "generalizations": "gener", "oscillators": "oscil", "day": "dai",
         "s": "s", "as": "as", "syzygy": porter("syzygy"), "yyyy": porter("yyyy")}


def _stems(spark, words):
    df = spark.createDataFrame([(w,) for w in words], "word string")
    return {r.word: r.stem for r in stem_column(df).collect()}


def test_paper_examples(spark):
    assert _stems(spark, list(PAPER)) == PAPER


def test_whole_document_vocabulary(spark, sf_mid):
    text = spark.read.parquet(f"{sf_mid}/documents.parquet").select(
        F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where("word != ''").distinct()
    got = {r.word: r.stem for r in stem_column(text).collect()}
    assert len(got) > 1000
    bad = [(w, s, porter(w)) for w, s in got.items() if s != porter(w)]
    assert not bad, bad[:10]


@pytest.mark.parametrize("word", ["yyy", "ayyy", "by", "yearly", "crying", "toy", "played"])
def test_y_rules(spark, word):
    assert _stems(spark, [word])[word] == porter(word)
