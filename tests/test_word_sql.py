"""Word-job queries against their DuckDB statements."""

import pytest

from epistle.plans import settings_jobs as sj
from epistle.plans import word_jobs as wj
from tests.conftest import assert_same

CASES = [
    (sj.stop_word_lists, wj.STOP_WORDS_SQL),
    (wj.sentence_nouns, wj.SENTENCE_NOUNS_SQL),
    (wj.sentence_noun_words, wj.SENTENCE_NOUN_WORDS_SQL),
    (wj.sentence_kept_words, wj.SENTENCE_KEPT_WORDS_SQL),
    (wj.sentence_noun_bags, wj.SENTENCE_NOUN_BAGS_SQL),
    (wj.sentence_bag_words, wj.SENTENCE_BAG_WORDS_SQL),
    (wj.sentence_split_words, wj.SENTENCE_SPLIT_WORDS_SQL),
    (wj.sentence_stop_list_difference, wj.SENTENCE_STOP_LIST_DIFFERENCE_SQL),
    (wj.document_tokens, wj.DOCUMENT_TOKENS_SQL),
    (wj.document_tokens_without_symbols, wj.DOCUMENT_TOKENS_WITHOUT_SYMBOLS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd_dir", "sf_mid"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
