"""The command-line entry point lists the jobs and runs one to an output folder."""

from __future__ import annotations

from tickflow.__main__ import available_jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "refresh_daily_mart:" in out and "dq_gate_history:" in out
    assert "run_quality_gate" not in available_jobs()


def test_runs_a_job(spark, small, scratch):
    target = f"{scratch}/facts"
    assert main(["fact_table", small, target]) == 0
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{small}/stock_metrics.parquet").count()
