"""The Porter (1980) suffix-stripping stemmer as Spark SQL projections.

Steps 1a, 1b, 1c, 2, 3, 4, 5a and 5b of M. F. Porter, "An algorithm for
suffix stripping", Program 14(3), 1980, as published: within a step only the
longest matching suffix is tried, and if its condition fails the word is
left unchanged; ``y`` is a vowel only after a consonant; words of one or two
letters are left alone.

The stemmer runs on a DataFrame of distinct words (the vocabulary), never on
every token occurrence: count first, stem the vocabulary, then sum by stem.
Each step is one projection that refers only to the column of the step
before, so the plan stays linear in the number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# (suffix, replacement) rules of each step, in the paper's order.
STEP_1A = [("sses", "ss"), ("ies", "i"), ("ss", "ss"), ("s", "")]
STEP_2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
STEP_3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", "")]
STEP_4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _cv(w: str) -> str:
    # 'v'/'c' per letter; y is a vowel only after a consonant.
    return ("aggregate(split({w}, ''), '', (acc, ch) -> concat(acc, CASE "
            "WHEN ch IN ('a', 'e', 'i', 'o', 'u') THEN 'v' "
            "WHEN ch = 'y' AND right(acc, 1) = 'c' THEN 'v' ELSE 'c' END))").format(w=w)


def _m(n: str) -> str:
    # Porter's measure of the first n letters: the number of 'vc' in their pattern.
    p = f"left(_cv, {n})"
    return f"((length({p}) - length(replace({p}, 'vc', ''))) DIV 2)"


def _has_vowel(n: str) -> str:
    return f"(instr(left(_cv, {n}), 'v') > 0)"


def _ends_double(n: str) -> str:
    return (f"({n} >= 2 AND substr(_w, {n} - 1, 1) = substr(_w, {n}, 1) "
            f"AND substr(_cv, {n}, 1) = 'c')")


def _ends_cvc(n: str) -> str:
    return (f"({n} >= 3 AND substr(_cv, {n} - 2, 3) = 'cvc' "
            f"AND substr(_w, {n}, 1) NOT IN ('w', 'x', 'y'))")


def _rules(rules, cond) -> str:
    # Longest matching suffix first; a failed condition keeps the word.
    branches = []
    for suffix, repl in sorted(rules, key=lambda r: -len(r[0])):
        n = f"(length(_w) - {len(suffix)})"
        branches.append(f"WHEN endswith(_w, '{suffix}') THEN "
                        f"IF({cond(suffix, n)}, concat(left(_w, {n}), '{repl}'), _w)")
    return "CASE " + " ".join(branches) + " ELSE _w END"


def _step4_cond(suffix: str, n: str) -> str:
    c = f"{_m(n)} > 1"
    if suffix == "ion":
        c += f" AND substr(_w, {n}, 1) IN ('s', 't')"
    return c


_N = "length(_w)"
_FIX_1B = ("CASE WHEN endswith(_w, 'at') OR endswith(_w, 'bl') OR endswith(_w, 'iz') THEN concat(_w, 'e') "
           f"WHEN {_ends_double(_N)} AND right(_w, 1) NOT IN ('l', 's', 'z') THEN left(_w, {_N} - 1) "
           f"WHEN {_m(_N)} = 1 AND {_ends_cvc(_N)} THEN concat(_w, 'e') ELSE _w END")

# The steps as (needs the c/v pattern, SQL of the new word) pairs, in order.
STEPS: list[tuple[bool, str]] = [
    (False, _rules(STEP_1A, lambda suf, n: "true")),
    # Step 1b: remember in _fix whether -ed or -ing was removed.
    (True, "CASE WHEN endswith(_w, 'eed') THEN IF({m} > 0, concat(left(_w, {n3}), 'ee'), _w) "
           "WHEN endswith(_w, 'ed') AND {v2} THEN concat(left(_w, {n2}), '\u0001') "
           "WHEN endswith(_w, 'ing') AND {v3} THEN concat(left(_w, {n3}), '\u0001') "
           "ELSE _w END".format(m=_m("(length(_w) - 3)"), n3="(length(_w) - 3)", n2="(length(_w) - 2)",
                                v2=_has_vowel("(length(_w) - 2)"), v3=_has_vowel("(length(_w) - 3)"))),
    (True, "IF(endswith(_w, '\u0001'), _fixed, _w)"),
    (True, f"IF(endswith(_w, 'y') AND {_has_vowel('(length(_w) - 1)')}, concat(left(_w, {_N} - 1), 'i'), _w)"),
    (True, _rules(STEP_2, lambda suf, n: f"{_m(n)} > 0")),
    (True, _rules(STEP_3, lambda suf, n: f"{_m(n)} > 0")),
    (True, _rules([(x, "") for x in STEP_4], _step4_cond)),
    (True, f"IF(endswith(_w, 'e') AND ({_m('(length(_w) - 1)')} > 1 OR ({_m('(length(_w) - 1)')} = 1 "
           f"AND NOT {_ends_cvc('(length(_w) - 1)')})), left(_w, {_N} - 1), _w)"),
    (True, f"IF({_m(_N)} > 1 AND {_ends_double(_N)} AND endswith(_w, 'l'), left(_w, {_N} - 1), _w)"),
]


def stem_column(df: DataFrame, word: str = "word", out: str = "stem") -> DataFrame:
    """Add ``out``: the Porter stem of column ``word``.

    Only words made solely of the letters a to z are stemmed; other values,
    and words of one or two letters, are left as they are. One projection per step (plus
    one for the c/v pattern where a step needs it), each written as SQL text.
    """
    cols = [f"`{c}`" for c in df.columns]
    s = df.selectExpr(*cols, f"`{word}` AS _w")
    for needs_cv, sql in STEPS:
        if "_fixed" in sql:
            # Step 1b, second part: strip the marker and apply the fix-ups.
            s = s.selectExpr(*cols, "endswith(_w, '\u0001') AS _fix",
                             "IF(endswith(_w, '\u0001'), left(_w, length(_w) - 1), _w) AS _w")
            s = s.selectExpr(*cols, "_fix", "_w", f"{_cv('_w')} AS _cv")
            s = s.selectExpr(*cols, f"IF(_fix, {_FIX_1B}, _w) AS _w")
            continue
        if needs_cv:
            s = s.selectExpr(*cols, "_w", f"{_cv('_w')} AS _cv")
        s = s.selectExpr(*cols, f"{sql} AS _w")
    keep = f"length(`{word}`) <= 2 OR NOT `{word}` RLIKE '^[a-z]+$'"
    return s.selectExpr(*cols, f"IF({keep}, `{word}`, _w) AS `{out}`")
