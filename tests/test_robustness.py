"""Values, tables and stops that are rare but must not give wrong results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from tickflow.__main__ import main
from tickflow.functions.numeric import ExactMean, exact_mean_aggregate, round_columns
from tickflow.operators.ticks import with_event_time
from tickflow.plans import jobs


def test_means_of_huge_and_finely_written_values(spark):
    rows = [("a", 1e19), ("a", 10.0), ("b", 9e17), ("b", 9e17), ("c", 0.00499999999999), ("d", 1.13), ("d", 1.14)]
    df = spark.createDataFrame(rows, "k string, x double")
    found = {r.k: r.m for r in exact_mean_aggregate(df, ["k"], [ExactMean("m", F.col("x"), 2)]).collect()}
    assert found == {"a": 5e18, "b": 9e17, "c": 0.0, "d": 1.14}


def test_large_prices_stay_as_they_are(spark):
    df = spark.createDataFrame([(5e16,), (0.125,), (float("nan"),)], "x double")
    assert [r.y for r in round_columns(df, {"y": (F.col("x"), 2)}).collect()] == [5e16, 0.13, None]


def test_a_time_without_a_date_is_no_event_time(spark):
    df = spark.createDataFrame([("12:30:00",), ("2026-03-02T12:30:00",)], "timestamp string")
    assert [r.event_time for r in with_event_time(df).collect()] == [None, datetime(2026, 3, 2, 12, 30)]


def test_a_missing_column_fails_its_checks_only(spark, small, scratch):
    spark.read.parquet(f"{small}/stock_metrics.parquet").drop("volume").write.parquet(f"{scratch}/stock_metrics.parquet")
    row = jobs.check_schema_columns(spark, scratch).first()
    assert (row["value"], row["status"]) == ("3", "FAIL")
    checks = {c["check"]: c for c in jobs.dq_suite(spark, scratch).first()["checks"]}
    assert len(checks) == 7
    assert (checks["volume_positive"]["value"], checks["volume_positive"]["status"]) == (None, "FAIL")


def test_the_gate_stores_its_report_and_exits_with_an_error(spark, small, scratch):
    assert main(["gate", small, scratch, "--as-of", "2030-01-01"]) == 1
    assert spark.read.option("recursiveFileLookup", "true").json(scratch).first()["status"] == "FAIL"
