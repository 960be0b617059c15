"""The command line lists jobs and runs one into a new Parquet folder."""

from __future__ import annotations

from tessella.__main__ import main
from tessella.jobs import catalogue


def test_catalogue_holds_jobs_only():
    jobs = catalogue()
    assert "review_drilldown_high" in jobs and "stock_log_parse" in jobs
    assert "housing_price_model" not in jobs and "char_vocabulary_of" not in jobs


def test_run_writes_result(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "paper_top_submitters" in capsys.readouterr().out
    out = tmp_path / "top"
    assert main(["run", "paper_top_submitters", sf001, str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 10
    assert main(["run", "no_such_job", sf001, str(tmp_path / "x")]) == 2


def test_run_passes_job_parameters(spark, sf001, tmp_path):
    out = tmp_path / "y"
    assert main(["run", "paper_count_updated_in_year", sf001, str(out), "--arg", "year=1999"]) == 0
    assert spark.read.parquet(str(out)).first().papers == 0
