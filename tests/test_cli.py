from epistle.__main__ import main
from epistle.jobs import JOBS
from epistle.sources.sinks import latest_version


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "top-stems" in capsys.readouterr().out.split()


def test_run_and_save(spark, sf_small, tmp_path, capsys):
    out = tmp_path / "weekdays"
    assert main(["ranked-weekdays", sf_small, "--save", str(out), "--format", "csv", "--show", "3"]) == 0
    assert spark.read.option("header", True).csv(latest_version(spark, str(out))).count() >= 1
    assert "weekday" in capsys.readouterr().out


def test_every_job_is_callable():
    assert all(callable(f) for f in JOBS.values())
