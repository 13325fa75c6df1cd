"""Corpus operators against brute force, round trips and held-out rows; all texts here are made up."""

import hashlib
import html
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from epistle.llm import (bpe, components, embeddings, html_text, mixing, quality, quality_rules, simhash, token_counts,
                         toxicity, url_filter)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ODD_TEXTS = [None, "", " \n\t ", "a", "a b", "one two three four", "Ünïcode ½ ² 漢字 🙂 don't DON'T", "x" * 30_000, "the same " * 4000,
             "tab\tand\r\nline  ends \x85 \x1c here", "<b>&amp;</b> $$$ ### |"]


def _docs(spark, texts, start=0):
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts, start)]
    return spark.createDataFrame(rows, DOCS)


def _words(rng, n, size=400):
    return " ".join(f"{'abcdefghij'[w % 10]}w{w}" for w in (int(size * rng.random() ** 2) for _ in range(n)))


def test_encoding_equals_the_reference_library_and_decodes(spark):
    import tiktoken

    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(rng.choice("ab '\n\t é9_-½\x85中ll") for _ in range(rng.randrange(200))) for _ in range(300)]
    path = bpe.rank_file()
    known = tiktoken.Encoding("own", pat_str=bpe.PIECE, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    coded = bpe.encoded_documents(_docs(spark, texts), path)
    for row in coded.select("*", bpe.decode(coded["ids"], path).alias("back")).collect():
        assert row.ids == known.encode_ordinary(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.ids) and bytes(row.back) == (texts[row.doc_id] or "").encode()
    assert bpe.encoded_documents(_docs(spark, []), path).count() == 0


def test_counts_follow_edits(spark):
    rng, letters = random.Random(2), "ab '\n\t  cé9.,"
    encoder = bpe.Encoder(bpe.rank_file())
    count = lambda text: len(next(encoder.encode([text]))) // 4
    for _ in range(300):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(900)))
        tracked = token_counts.CountedText(text)
        for _ in range(5):
            start, length, new = rng.randrange(950), rng.choice([0, 1, 3, 300]), "".join(rng.choice(letters) for _ in range(rng.randrange(6)))
            at = min(start, len(text))
            text = text[:at] + new + text[at + length:]
            tracked.edit(start, length, new)
        assert "".join(tracked.leaves) == text and sum(map(count, tracked.leaves)) == count(text)
    rows = [(1, "one two", [(0, 3, "three")]), (2, None, [(5, 5, "new")]), (3, "as it was", None), (4, "x y", [None, (None, None, None)])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edits array<struct<start: int, length: int, text: string>>")
    got = docs.select("doc_id", token_counts.edited_counts(docs["text"], docs["edits"], bpe.rank_file()).alias("c")).collect()
    assert {r.doc_id: (r.c.n_before, r.c.n_after) for r in got} == {
        1: (count("one two"), count("three two")), 2: (0, count("new")), 3: (count("as it was"),) * 2, 4: (count("x y"),) * 2}


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [_words(rng, 200) for _ in range(12)]
    near = [t.replace(" ", f" changed{i} ", 1) for i in range(6) for t in base]
    texts = ODD_TEXTS + base + near + base[:3]
    docs = _docs(spark, texts).withColumn("print", F.lit("clash"))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [int(got[i].fingerprint, 16) for i in range(len(texts))]
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    assert [got[i].component_id for i in range(len(texts))] == group
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs.union(docs)).collect()) == sorted(set(group))
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_distinct_texts_stay_without_ids_or_under_one_id(spark):
    rng = random.Random(12)
    texts = [_words(rng, 200) for _ in range(12)]
    rows = [(None if i < 6 else 7, t) for i, t in enumerate(texts)] * 2 + [(3, texts[0]), (None, None), (None, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.text or "", r.doc_id or 0) for r in kept) == sorted(
        [("", 0), (texts[0], 3)] + [(t, 0) for t in texts[1:6]] + [(t, 7) for t in texts[6:]])


def test_crowded_fingerprints_are_linked_without_their_pairs(spark):
    prints = [0] + [1 << i for i in range(64)] + [(1 << 40) | (1 << 41) | (1 << 42) | (1 << 43)]
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "print bigint")
    groups = components.connected_components(simhash.near_links(rows)).groupBy("component").count().collect()
    assert [r["count"] for r in groups] == [65]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (None, 3), (70, 60), (60, 70)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {60: 60, 70: 60}


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [_words(rng, rng.randrange(1, 60)) for _ in range(3000)]
    docs = _docs(spark, texts + [None, ""])
    rows = mixing.copies(mixing.sized(docs).select("doc_id", "source", "size")).collect()
    sources = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        assert r.copies in (0, 1, 2)
        sources[r.source][0] += r.size
        sources[r.source][1] += r.size * r.copies
        sources[r.source][2] = r.target
    for size, taken, target in sources.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 60
    assert math.isclose(sum(s[2] for s in sources.values()), 1.5 * sum(s[0] for s in sources.values()))
    again = mixing.copies(mixing.sized(docs.repartition(5)).select("doc_id", "source", "size")).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)
    assert mixing.mixed(docs).count() == sum(r.copies * r.n for r in rows)
    assert mixing.mixed(_docs(spark, [])).count() == 0


def test_mix_meets_its_targets_beside_very_long_documents(spark):
    rng = random.Random(13)
    rows = [(i, f"s{i % 12}", rng.randrange(20, 600)) for i in range(3600)]
    rows += [(4000 + i, f"s{i}", 20_000 + 3000 * i) for i in range(12)]
    sources = defaultdict(lambda: [0, 0.0])
    for r in mixing.copies(spark.createDataFrame(rows, "doc_id bigint, source string, size bigint")).collect():
        sources[r.source][0] += r.size * r.copies
        sources[r.source][1] = r.target
    assert max(abs(taken - target) / target for taken, target in sources.values()) < 0.003


def test_base_rules_equal_plain_counting(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [_words(rng, 60, 12) for _ in range(30)] + ["\n".join([_words(rng, 9)] * 3 + [_words(rng, 30)]) for _ in range(20)]
    for r in quality_rules.judged(_docs(spark, texts), [0] * quality_rules.FEWEST_BUCKETS).collect():
        text = texts[r.doc_id] or ""
        words, places = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = len({j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)})
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), repeated)
        assert r.kept == (not (len(words) < 20 or 100 * repeated > 30 * len(words)))


def test_ratio_tells_junk_from_trusted_text(spark):
    rng = random.Random(6)
    good, junk = [_words(rng, 80) for _ in range(60)], [_words(rng, 80).replace(" ", "%%% ") for _ in range(20)]
    docs = _docs(spark, good + junk)
    ratios = quality_rules.likelihood_ratios(docs, docs.where("doc_id < 40"))
    assert {r.doc_id for r in quality_rules.judged(docs, ratios).where("kept").collect()} == set(range(60))


def test_url_rules(spark):
    urls = ["http://example.com/en/1", "https://WWW.Example.com/en/", "http://a.net/fr/x?y", "http://notexample.com/en/", "ftp://com", "net/es/",
            None, "", "http://", "http://x.example.com/en?/en/", "a://b.net/es/://c.com/"]
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls + urls[:2])], "page_id bigint, url string, rule string")
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "verdict string, host string, path string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(rows, rules).collect()}
    for i, url in enumerate(urls + urls[:2]):
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        fits = [(len(h + p), h + p, v) for v, h, p in url_filter.PAGE_RULES
                if ("." + host.lower()).endswith("." + h) and path.startswith(p)]
        assert got[i] == max(fits, default=(0, None, "allow"))[1:], url

def test_url_with_very_many_host_labels(spark):
    urls = ["http://" + "a." * 40_000 + "net/fr/1", "http://" + "a." * 40_000 + "/fr/1"]
    rules = spark.createDataFrame(url_filter.PAGE_RULES, "verdict string, host string, path string")
    got = {r.url: r.rule for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got == {urls[0]: "net/fr/", urls[1]: None}


def test_pages_with_thousands_of_unclosed_elements():
    blocks = html_text.read_blocks("<div class=story>x" * 20_000)
    assert len(blocks) == 20_000 and blocks[-1][1] == ("div", ".story")


def test_page_text_of_unseen_layouts(spark):
    rng, right = random.Random(77), 0
    pages = [html_text.lay_out(rng) for _ in range(120)]
    rows = spark.createDataFrame([(i, "u", page) for i, (page, _) in enumerate(pages)] + [(900, None, None), (901, "", "&lt;x <p"), (902, "", "")],
                                 "page_id bigint, url string, html string")
    got = {r.page_id: r for r in html_text.extracted(rows).collect()}
    for i, (page, labels) in enumerate(pages):
        right += got[i].text == "\n".join(t for (t, _, _), inside in zip(html_text.read_blocks(page), labels) if inside)
    assert right >= 0.9 * len(pages)
    assert (got[900].text, got[900].n_chars, got[902].text) == ("", 0, "")
    assert html_text.read_blocks("<p>a&nbsp;&amp;\n b<br>c<script>var x='</p>'</script><p>d &copy")[0][0] == html.unescape("a & b c")


def test_a_head_without_end_tag_ends_where_the_body_begins():
    head = "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style><noscript><img src=x>no</noscript>\n"
    for rest in ("<body><p>One<p>Two", "<p>One<p>Two", "One<p>Two", "</head><body><p>One</p>Two"):
        assert [text for text, _, _ in html_text.read_blocks(head + rest)] == ["One", "Two"], rest


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((40, 16))
    rows = np.concatenate([centres, centres[:10].repeat(30, 0) + 0.12 * rng.standard_normal((300, 16)), centres[:3].repeat(5, 0)])
    labels = [int(i % 3) if i % 11 else None for i in range(len(rows))]
    data = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(rows, labels))]
    bad = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    data += [(1000 + i, v, 1) for i, v in enumerate(bad)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(data, "vec_id bigint, embedding array<double>, label int")).collect()}
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    same = np.array([[a is not None and a == b for b in labels] for a in labels])
    links = (units @ units.T >= 0.93) & same & ~np.eye(len(rows), dtype=bool)
    group = np.arange(len(rows))
    for _ in range(len(rows)):
        group = np.array([min(group[i], *group[links[i]]) if links[i].any() else group[i] for i in range(len(rows))])
    assert [(got[i].n_links, got[i].component_id) for i in range(len(rows))] == list(zip(links.sum(1).tolist(), group.tolist()))
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(bad)))


def test_cover_trees_keep_scattered_points_together_and_link_as_all_pairs_do():
    rng = np.random.default_rng(3)
    scattered, centres = rng.standard_normal((3000, 64)), rng.standard_normal((4, 64))
    rows = np.concatenate([scattered, *[c + s * rng.standard_normal((400, 64)) for c, s in zip(centres, (0.01, 0.15, 0.25, 0.3))]])
    units = rows / np.linalg.norm(rows, axis=1)[:, None]
    assert len(embeddings.cover_tree(units, np.arange(3000)).children) <= 1
    order, weights = rng.permutation(len(units)), rng.integers(1, 4, len(units))
    close = (units @ units.T >= 0.93) & ~np.eye(len(units), dtype=bool)
    for sides in ([order], [order[:2000], order[2000:]]):
        links, trees = embeddings.Links(weights), [embeddings.cover_tree(units, side) for side in sides]
        embeddings.traverse(trees[0], trees[-1], units, 0.93, links)
        wanted = close.copy()
        if len(sides) == 2:
            for side in sides:
                wanted[np.ix_(side, side)] = False
        assert (links.found == wanted @ weights).all()
        group, before = np.arange(len(units)), None
        while before is None or (group != before).any():
            before, group = group, np.minimum(group, np.where(wanted, group, len(group)).min(1))
        assert (links.root == group).all()


def _insulting(rng, n):
    """Made-up words serve as insults, so that nothing real has to."""
    return [_words(rng, 60) + (f" {rng.choice(['zornip', 'grobalt', 'quexidor'])} {_words(rng, 9)}" if i % 4 == 0 else "") for i in range(n)]


def test_disguised_insults_are_restored_and_scored(spark):
    rng = random.Random(9)
    texts = _insulting(rng, 600)
    model = toxicity.fit([list(set(t.split())) for t in texts[:400]], np.array([i % 4 == 0 for i in range(400)]))
    assert [model.score(t) >= 0.5 for t in texts[400:]] == [i % 4 == 0 for i in range(400, 600)]
    for disguised in ("z0rn1p", "zooornip", "z o r n i p", "gr0b@lt", "q.u.e.x.i.d.o.r"):
        assert model.score(f"you are a {disguised} today") >= 0.5, disguised
    assert max(model.score(t or "") for t in ODD_TEXTS) < 0.5


def test_toxicity_is_learned_from_every_labelled_document(spark):
    rng = random.Random(12)
    # Short texts with made-up insults: more toxic and more other ones than a few thousand.
    texts = [f"{rng.choice(['plan', 'river', 'stone'])} {rng.choice(['zornip', 'grobalt']) if i % 2 else 'meadow'} w{i % 900}" for i in range(5400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(5400)], "doc_id bigint, toxic int")
    model, whole = toxicity.train(_docs(spark, texts), labels), toxicity.fit([t.split() for t in texts], np.arange(5400) % 2)
    assert model.odds == whole.odds and model.characters.counts == whole.characters.counts
    assert model.score("river grobalt") > 0.5 > model.score("river meadow")


def test_disguises_in_quotes_with_any_separator_and_within_spaced_text():
    rng = random.Random(14)
    # Made-up insults again, one of them of three letters, among made-up plain words.
    plain = ["you", "are", "an", "a", "the", "such", "today", "and", "was", "not", "with", "this", "suit", "number"]
    texts = [[*rng.sample(plain, 8), *_words(rng, 40).split(), *([rng.choice(["zornip", "grobalt", "quexidor", "vox"])] if i % 4 == 0 else [])]
             for i in range(400)]
    model = toxicity.fit([list(set(t)) for t in texts], np.array([i % 4 == 0 for i in range(400)]))
    for disguised in ("z_o_r_n_i_p", '"z0rnip', "($0rnip) z0rn1p", "[gr0balt]", "z-0-r-n-1-p", "z'o'r'n'i'p", "zor_nip", "v0x", "v o x", "zorn!p!",
                      "y o u a r e a z o r n i p", "y o u a r e a g r o b a l t t o d a y", "s u c h a z 0 r n 1 p."):
        assert model.score(f"this is {disguised}") >= 0.5, disguised
    for clean in ("y o u a r e n o t t h e n u m b e r", "t h i s s u i t", "1 0 1 5 5", "you-are not_the number 7"):
        assert model.score(clean) < 0.5, clean
    assert toxicity.restore("y o u a r e a g r o b a l t t o d a y", model.characters) == "you are a grobalt today"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(10)
    texts = _insulting(rng, 400)
    texts = [t.replace(" ", "$$$ ") if i % 10 == 1 else t for i, t in enumerate(texts)] + texts[:50]
    _docs(spark, texts + ODD_TEXTS).write.parquet(folder + "/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 != 1), int(i % 4 == 0)) for i in range(0, 400)], "doc_id bigint, quality int, toxic int").write.parquet(
        folder + "/labels.parquet")
    return folder


def test_quality_on_held_out_rows(spark, corpus):
    docs, labels = (spark.read.parquet(f"{corpus}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.train(docs, labels.where("doc_id < 250"))
    kept = {r.doc_id: r._quality.both >= 0.5 for r in quality.judge(docs, model).collect()}
    assert sum(kept[i] == (i % 10 != 1) for i in range(250, 400)) >= 147
    assert quality.judge(docs, quality.train(docs, labels.limit(0))).where("_quality.both < 1").count() == 0


def test_pipeline_keeps_clean_documents(spark, corpus):
    out = corpus_pipeline.run(spark, corpus).collect()
    assert not {r.doc_id for r in out} & {i for i in range(400) if i % 10 == 1 or i % 4 == 0}
    assert out and all(r.n_tokens == len(r.ids) for r in out)
    assert hashlib.sha256(str(sorted((r.doc_id, r.ids) for r in out)).encode()).hexdigest() == hashlib.sha256(
        str(sorted((r.doc_id, r.ids) for r in corpus_pipeline.run(spark, corpus).collect())).encode()).hexdigest()


def test_pipeline_works_beside_any_other_columns(spark, corpus, tmp_path):
    names = ["copies", "_id", "_source", "_toxicity", "toxicity", "row", "_quality", "words", "digest"]
    docs = spark.read.parquet(corpus + "/documents.parquet").withColumns({name: F.lit(name) for name in names})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(corpus + "/labels.parquet").write.parquet(f"{tmp_path}/labels.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.ids) for r in out) == sorted((r.doc_id, r.ids) for r in corpus_pipeline.run(spark, corpus).collect())
    assert all(r[name] == name for r in out for name in names if name in r)


def test_ratios_count_every_trusted_document(spark):
    docs = spark.createDataFrame([(i, f"tok{i} same") for i in range(3000)] + [(None, "other words")], "doc_id bigint, text string")
    ratios = quality_rules.likelihood_ratios(docs, docs.where("doc_id < 2900").union(docs.where("doc_id is null")))
    judged = quality_rules.judged(docs, ratios).select("doc_id", "ratio").collect()
    assert len(ratios) == quality_rules.FEWEST_BUCKETS and len(judged) == 3001
    assert min(r.ratio for r in judged if r.doc_id is not None and r.doc_id < 2900) > next(r.ratio for r in judged if r.doc_id is None)
