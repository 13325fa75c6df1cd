"""Versioned tables: a later write replaces the earlier copy for readers, nothing is deleted."""

import os

from epistle.sources.sinks import latest_version, list_dirs, read_latest, write_table


def test_versions_replace_without_deleting(spark, tmp_path):
    path = str(tmp_path / "report")
    first = write_table(spark.createDataFrame([(1,)], "x int"), path)
    second = write_table(spark.createDataFrame([(2,), (3,)], "x int"), path)
    assert latest_version(spark, path) == second
    assert sorted(r.x for r in read_latest(spark, path).collect()) == [2, 3]
    assert os.path.isdir(first) and len(list_dirs(spark, path, "version-")) == 2


def test_incomplete_version_is_ignored(spark, tmp_path):
    path = str(tmp_path / "t")
    done = write_table(spark.createDataFrame([(1,)], "x int"), path)
    os.makedirs(os.path.join(path, "version-99999999999999999999-dead"))
    assert latest_version(spark, path) == done
