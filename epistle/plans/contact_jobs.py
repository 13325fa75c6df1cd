"""Who writes to whom in the inbox mail, who is central, and which messages are about given words."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from epistle.operators import network, search
from epistle.operators.text import stem_vocabulary
from epistle.plans import mail_jobs as mj
from epistle.plans.shared import input_space, reuse
from epistle.sources.sinks import save_and_reload


def contact_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per sender and recipient, with the first and last send time."""
    return network.contacts(mj.parsed_messages(spark, data_dir))


def central_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """A score for every address that writes or gets inbox mail; all scores sum to 1."""
    return network.centrality(contact_network(spark, data_dir))


def search_mail(spark: SparkSession, data_dir: str, words: str = "gas contract price", k: int = 20) -> DataFrame:
    """The ``k`` inbox messages that match ``words`` best.

    The first search writes the word index, its size and the stems of its words;
    later searches of the same application read only the parts with their words.
    """
    def stored(name, build):
        return reuse(spark, data_dir, ["mail_files", "settings_files"], (name,), lambda: save_and_reload(
            build(), os.path.join(input_space(spark, data_dir), name)))

    index = stored("word_index", lambda: search.word_index(mj.parsed_messages(spark, data_dir)))
    vocabulary = stored("index_stems", lambda: stem_vocabulary(index.select("word").distinct()))
    size = stored("index_size", lambda: search.index_size(index))
    return search.best_matches(index, vocabulary, size, words, k)
