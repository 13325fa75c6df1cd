"""Both mail jobs on a directory of mail files, with a settings file that lies in it.

The settings file names the mail root, relative to the directory, and the stop
words. Nothing is kept between runs, so files added later count in the next.
"""

from __future__ import annotations

import os

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from epistle.operators import calendar as ops
from epistle.operators import messages as msg
from epistle.operators import tagging
from epistle.plans import mail_jobs as mj
from epistle.plans import mail_word_jobs as mw
from epistle.plans.shared import input_space
from epistle.sources import archive, settings
from epistle.sources.sinks import file_uri, save_and_reload

CALENDAR_REPORT, STEM_REPORT = "calendar_counts", "top_stems"


def settings_of(spark: SparkSession, directory: str, file_name: str) -> DataFrame:
    """One settings file of a directory as a table like ``settings_files``."""
    store, root = fs.FileSystem.from_uri(file_uri(spark, directory))
    text = store.open_input_stream(f"{root}/{file_name}").read().decode()
    return spark.createDataFrame([(file_name, text)], "file_name string, content string")


def report_directory(spark: SparkSession, directory: str, settings_file: str = settings.DEFAULT_SETTINGS,
                     n_mailboxes: int | None = None, out_dir: str | None = None, model: DataFrame | None = None) -> DataFrame:
    """Run the date job and the word job on the inbox mail below ``directory``.

    ``n_mailboxes`` limits both to the first mailboxes in name order that have
    inbox mail. ``model`` is a trained tagger table; without one the built-in
    lexicon tags the words. Writes the reports ``calendar_counts`` and
    ``top_stems`` (the 20 most frequent noun stems) below ``out_dir`` and
    returns the first. A missing root, or one without mail, gives no rows.
    """
    out = out_dir or os.path.join(input_space(spark, directory), "reports")
    configured = settings_of(spark, directory, settings_file)
    root = (settings.archive_root(configured, settings_file) or "").rstrip("/")
    files = archive.read_archive_dir(spark, os.path.join(directory, root), n_mailboxes)
    inbox = archive.scan_inbox(files, os.path.basename(root) or os.path.basename(directory.rstrip("/")))
    messages = save_and_reload(msg.parse_messages(inbox), os.path.join(out, "messages"))
    nouns = mw.noun_counts_of(messages, model or tagging.lexicon_model(spark), settings.stop_words(configured, settings_file))
    save_and_reload(mw.top_stems_of(nouns), os.path.join(out, STEM_REPORT))
    return save_and_reload(ops.calendar_counts_all(mj.dated_keys(messages)), os.path.join(out, CALENDAR_REPORT))
