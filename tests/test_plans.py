"""Shapes of physical plans that the jobs rely on to scale."""

from epistle.plans import mail_jobs as mj
from epistle.plans import mail_word_jobs as mw
from epistle.plans import tagging_jobs as tj
from epistle.plans import word_jobs as wj


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_inbox_scan_pushes_the_root_prefix_and_prunes_columns(spark, sf_small):
    p = plan(mj.inbox_files(spark, sf_small))
    assert "StringStartsWith(path,mail/)" in p
    assert "ReadSchema: struct<path:string,content:binary>" in p


def test_stem_counts_read_their_input_once(spark, sf_small):
    p = plan(wj.document_vocabulary_stems(spark, sf_small))
    assert p.count("FileScan parquet") == 1
    p = plan(wj.stem_counts(spark, sf_small))
    assert p.count("tagged_sentences.parquet") == 1
    p = plan(wj.sentence_noun_bags(spark, sf_small)).split("Subquery")[0]
    assert "Exchange" not in p


def test_top_k_is_bounded(spark, sf_small):
    p = plan(wj.top_stems(spark, sf_small))
    assert "TakeOrderedAndProject(limit=20" in p


def test_tagging_is_map_side(spark, sf_small):
    parsed = mj.parsed_messages(spark, sf_small)
    nouns = mw.mail_nouns(parsed, tj.trained_model(spark, sf_small), wj.stop_list(spark, sf_small))
    p = plan(nouns)
    # Five tagger tables, the stop list, and the settings file it comes from.
    assert p.count("BroadcastHashJoin") == 7 and "SortMergeJoin" not in p


def test_calendar_counts_use_one_expand_and_one_shuffle(spark, sf_small):
    p = plan(mj.mail_calendar_counts(spark, sf_small))
    assert p.count("Expand") == 1 and p.count("Exchange hashpartitioning") == 1


def test_parse_plan_stays_small(spark, sf_small):
    from epistle.operators import messages as msg
    p = plan(msg.parse_messages(mj.inbox_files(spark, sf_small)))
    assert len(p) < 60_000 and p.count("regexp_replace") < 60
