"""The command-line entry point."""

from __future__ import annotations

from roadcounts.__main__ import jobs, main


def test_jobs_are_found():
    found = jobs()
    assert {"quarter_hour_totals", "fill_gaps_to_fixpoint", "forecast_next_two_days", "log_epochs"} <= set(found)


def test_a_job_writes_its_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "qh")
    assert main(["quarter_hour_totals", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).count() > 0
