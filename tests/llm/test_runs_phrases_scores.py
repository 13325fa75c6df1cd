"""Periodic runs, phrase collocations and context-tree scores against brute force; all texts here are made up."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from epistle.llm import context_tree, periodic_runs, phrases


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_lyndon_words_are_the_longest_at_each_place():
    rng = random.Random(1)
    for _ in range(500):
        word = np.unique([rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 40))], return_inverse=True)[1]
        longest = [next((j for j in range(i + 1, len(word)) if word[j:].tolist() < word[i:].tolist()), len(word)) - i for i in range(len(word))]
        assert periodic_runs.lyndon_groups(word)[1].tolist() == longest


def _runs(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            part = words[start:end + q]
            if len(part) >= max(24, 3 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.append((start, len(part), q))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(2), [None, "", " \t\n ", "one", "a " * 30_000, "x y " * 12, "\x1c \x85 " * 20, "Ü 🙂 " * 13]
    for _ in range(300):
        words = []
        for _ in range(rng.randrange(12)):
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 12))] * rng.choice([1, 1, 3, 5, 30])
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("runs", F.lit("clash"))
    n_found = 0
    for i, found in docs.select("doc_id", periodic_runs.found_runs(F.col("text")).alias("f")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[i] or "")
        runs = _runs(words) if len(words) < 30_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found.runs] == runs
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert found.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        n_found += len(runs)
    assert n_found > 300
    assert docs.limit(0).select(periodic_runs.found_runs(F.col("text"))).count() == 0


def _collocations(docs, least, share, top):
    counts, totals, rows = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + m]) for i in range(len(words)) for m in range(1, min(5, len(words) - i) + 1))
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        gone = {p[s:s + m] for p in found for m in range(2, len(p)) for s in range(len(p) - m + 1) if 100 * n[p] >= share * n[p[s:s + m]]}
        scored = []
        for p in found.keys() - gone:
            score, k = min((1000 * found[p] * totals[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(3)
    docs = [(None, None), ("en", ""), ("en", " . ,\n"), ("und", "New York, new  york! NEW\tYORK"), (None, "new york " * 5000)]
    for _ in range(120):
        words = [rng.choice(["of course", "in the end of", "é", "b", "c\x1cd", "E", "f,", "g.", "h\n"]) for _ in range(rng.randrange(80))]
        docs.append((rng.choice(["en", "fr", None]), " ".join(words)))
    table = spark.createDataFrame(docs * 2, "lang string, text string").withColumn("n", F.lit("clash"))
    for least, share, top, budget in ((3, 100, 2000, 40), (10, 60, 15, 500_000)):
        assert sorted(map(tuple, phrases.collocations(table, top=top, least=least, share=share, budget=budget).collect())) == _collocations(
            docs * 2, least, share, top)
    assert phrases.collocations(table.limit(0)).count() == 0


def _tree_scores(texts, learn, depth=context_tree.DEPTH):
    """Every node as an entry of a dictionary, and the textbook recursion."""
    count, children, mixed = defaultdict(lambda: [0, 0]), defaultdict(set), {}
    data = [b"\n" * depth + b" ".join(_lower(t).encode().split()) + b"\n" for t in texts]
    steps = lambda s: [((1 << t) | s[i] >> (8 - t), s[i] >> (7 - t) & 1, [s[i - d:i] for d in range(depth + 1)])
                       for i in range(depth, len(s)) for t in range(8)]
    for text in (s for s, taught in zip(data, learn) if taught):
        for before, bit, contexts in steps(text):
            for context in contexts:
                count[context, before][bit] += 1
    for context, before in count:
        if context:
            children[context[1:], before].add((context, before))

    def mix(node):
        if node not in mixed:
            a, b = count[node]
            own = math.lgamma(a + .5) + math.lgamma(b + .5) - math.lgamma(a + b + 1) - math.log(math.pi)
            value = own if len(node[0]) == depth else np.logaddexp(own, sum(mix(c)[0] for c in children[node])) - math.log(2)
            mixed[node] = value, 1 if len(node[0]) == depth else math.exp(own - math.log(2) - value)
        return mixed[node]

    scores = []
    for text in data:
        scores.append(0)
        for before, bit, contexts in steps(text):
            chance = None
            for node in reversed([(c, before) for c in contexts if (c, before) in count]):
                own = (count[node][bit] + .5) / (sum(count[node]) + 1)
                chance = own if chance is None else mix(node)[1] * own + (1 - mix(node)[1]) * chance
            scores[-1] += math.log10(chance or .5)
    return scores


def test_tree_scores_equal_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", " A b  c", "Ünï 漢字 🙂", "\x1c"] + [
        " ".join(rng.choice(["the", "then", "there", "of", "On", "ab"]) for _ in range(rng.randrange(60))) for _ in range(40)]
    learn = [i % 4 != 2 for i in range(len(texts))]
    rows = [(None if i == 7 else i, t, taught) for i, (t, taught) in enumerate(zip(texts, learn))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, learn boolean").withColumn("block", F.lit("clash"))
    got = {r.doc_id: r for r in context_tree.text_scores(docs, F.col("learn")).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", _lower(t)) + ["\n"] for t in texts]
    known = Counter(w for words, taught in zip(tokens, learn) if taught for w in words)
    total = sum(known.values())
    assert len(got) == len(texts)
    for (doc_id, _, taught), words, score in zip(rows, tokens, _tree_scores(texts, learn)):
        row = got[doc_id]
        assert (row.learned, row.n_tokens, row.n_known, row.train_tokens) == (taught, len(words), sum(w in known for w in words), total)
        assert math.isclose(row.base_score, sum(math.log10((known[w] + .1) / (total + .1 * (len(known) + 1))) for w in words), rel_tol=1e-9)
        assert math.isclose(row.score, score, rel_tol=1e-7)
    assert context_tree.text_scores(docs.limit(0), F.col("learn")).count() == 0
    untaught = context_tree.text_scores(docs, F.lit(None).cast("boolean")).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and math.isclose(r.base_score, 0, abs_tol=1e-9) for r in untaught)
