"""The command line lists the jobs and runs one."""

from __future__ import annotations

from martlake.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "gold_refresh" in out and "flag_return_customers" in out
    assert "model_of" not in available_jobs()


def test_job_runs_and_writes(spark, small_dir, tmp_path):
    target = str(tmp_path / "out")
    assert main(["company_totals", small_dir, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 1
