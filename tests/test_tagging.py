"""The part-of-speech tagger: held-out accuracy and the rule fallback."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from epistle.operators import sequence_tagger, tagging
from epistle.plans import tagging_jobs as tj


def _accuracy(spark, data_dir):
    pred = tj.held_out_tags(spark, data_dir)
    train, held = tj.training_split(spark, data_dir)
    gold = tagging.token_contexts(held, ["sentence_id"], "tokens", "tags") \
        .select("sentence_id", "pos", "w", F.col("tag").alias("gold"))
    known = tagging.token_contexts(train, ["sentence_id"]).select("w").distinct()
    rows = pred.join(gold, ["sentence_id", "pos"]).join(known, "w", "left_semi")
    return rows.agg(F.count(F.lit(1)), F.avg((F.col("tag") == F.col("gold")).cast("double"))).first()


def test_held_out_accuracy(spark, sf_mid):
    n, acc = _accuracy(spark, sf_mid)
    assert acc >= (0.90 if n >= 100 else 0.75), (n, acc)


def test_held_out_covers_every_held_out_token(spark, sf_small):
    pred = tj.held_out_tags(spark, sf_small)
    _, held = tj.training_split(spark, sf_small)
    assert pred.count() == held.select(F.explode("tokens")).count()
    assert pred.where(F.col("tag").isNull()).count() == 0


def test_context_decides_between_noun_and_verb(spark):
    # Made-up training sentences.
    train = spark.createDataFrame([
        (1, ["They", "report", "the", "plan", "."], ["PRP", "VBP", "DT", "NN", "."]),
        (2, ["The", "report", "is", "late", "."], ["DT", "NN", "VBZ", "JJ", "."]),
        (3, ["We", "plan", "a", "report", "."], ["PRP", "VBP", "DT", "NN", "."]),
    ], "sentence_id long, tokens array<string>, tags array<string>")
    model = tagging.train(train)
    test = spark.createDataFrame([(9, ["The", "report", "is", "new", "!"]), (8, ["They", "report", "Kelvale", "."])],
                                 "sentence_id long, tokens array<string>")
    got = {(r.sentence_id, r.pos): r.tag for r in tagging.tag(
        tagging.token_contexts(test, ["sentence_id"]), model).collect()}
    assert got[(9, 1)] == "NN" and got[(8, 1)] == "VBP"
    assert got[(8, 2)] == "NNP" and got[(9, 4)] == "."


def test_documents_are_tagged_by_whole_sentences(spark, sf_small):
    tags = tj.document_tags(spark, sf_small)
    assert tags.where(F.col("tag").isNull()).count() == 0
    top = {r.tag for r in tags.groupBy("tag").count().orderBy(F.desc("count")).limit(5).collect()}
    assert "NN" in top


def test_sequence_tagger_on_held_out_sentences(spark, sf_mid):
    training, held = tj.training_split(spark, sf_mid)
    known = {r.w for r in training.select(F.explode("tokens").alias("w")).select(F.lower("w").alias("w")).distinct().collect()}
    rows = held.withColumn("found", sequence_tagger.tag_arrays("tokens", sequence_tagger.train(training))).collect()
    right = [given == found for r in rows for w, given, found in zip(r.tokens, r.tags, r.found, strict=True) if w.lower() in known]
    assert len(right) > 100 and sum(right) / len(right) >= 0.9, sum(right) / len(right)


def test_sequence_tagger_finds_the_likeliest_of_all_sequences(spark):
    # Made-up sentences; every sequence of tags is tried for each.
    schema = "tokens array<string>, tags array<string>"
    model = sequence_tagger.train(spark.createDataFrame([
        (["They", "report", "a", "plan", "."], ["PRP", "VBP", "DT", "NN", "."]),
        (["The", "report", "is", "late", "."], ["DT", "NN", "VBZ", "JJ", "."]),
        (["no", "tags"], None), (["too", "few"], ["RB"]), ([], [])], schema))
    sentences = [["They", "plan", "a", "report", "."], ["The", "plan", "report", "?"], ["."], ["Is", "Kelvale", "late", "!"]]
    text = [token for sentence in sentences for token in sentence]
    texts = spark.createDataFrame([(text,), ([],), (None,), ([None, "plan"],)], "tokens array<string>")
    found = [r[0] for r in texts.select(sequence_tagger.tag_arrays("tokens", model)).collect()]
    assert found[1] == [] and found[2] is None and len(found[3]) == 2

    def fit(token, first):
        one = spark.range(1).select(sequence_tagger.buckets(sequence_tagger.traits(F.lit(token), F.lit(first)))).first()[0]
        chance = model.prior
        for bucket in one:
            seen = model.counts[model.row[bucket]]
            chance = (seen + sequence_tagger.TRUST * chance) / (seen.sum() + sequence_tagger.TRUST)
        return np.log(chance) - np.log(model.prior)

    best = []
    for sentence in sentences:
        fits = [fit(token, i == 0) for i, token in enumerate(sentence)]
        score = lambda tags: sum(model.follows[before, tag] + fits[i][tag] for i, (before, tag) in enumerate(zip((-1, *tags), tags)))
        best += [model.tags[tag] for tag in max(product(range(len(model.tags)), repeat=len(sentence)), key=score)]
    assert found[0] == best


def test_tags_do_not_depend_on_the_texts_decoded_together(spark, sf_small, monkeypatch):
    model = sequence_tagger.train(tj.training_split(spark, sf_small)[0])
    texts = spark.createDataFrame([(i, [*"The plan is late . They report it".split()[i % 5:], *["."] * (i % 3)] if i % 7 else None) for i in range(60)],
                                  "id int, tokens array<string>").coalesce(1)
    found = []
    for tokens, sentences in ((1 << 16, 256), (1, 1), (40, 3)):
        monkeypatch.setattr(sequence_tagger, "TOKENS_AT_ONCE", tokens)
        monkeypatch.setattr(sequence_tagger, "SIDE_BY_SIDE", sentences)
        found.append(sorted(map(tuple, texts.select("id", sequence_tagger.tag_arrays("tokens", model)).collect())))
    assert found[0] == found[1] == found[2]


def test_confusion_adds_up_to_held_out_tokens(spark, sf_mid):
    conf = tj.tagger_confusion(spark, sf_mid)
    _, held = tj.training_split(spark, sf_mid)
    assert conf.agg(F.sum("n")).first()[0] == held.select(F.explode("tokens")).count()
    known = conf.where("known").agg(F.sum(F.when(F.col("given") == F.col("predicted"), F.col("n"))),
                                    F.sum("n")).first()
    assert known[0] / known[1] >= 0.9
