"""The data-quality checks, the suite report and the gate, on small built tables."""

# Symbols, prices and times below are made up for the tests.

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickflow.operators import models, quality
from tickflow.schemas import METRICS

AS_OF = datetime(2026, 3, 27, 22, 0)


def rows_with(spark, prices=None, volumes=None, symbols=None, processed=None):
    n = max(len(x) for x in (prices or [], volumes or [], symbols or [], processed or [])) or 0
    out = []
    for i in range(n):
        out.append((i, (symbols or ["A"] * n)[i], (prices or [1.0] * n)[i], None, None, (volumes or [1] * n)[i], None,
                    AS_OF - timedelta(hours=3), (processed or [AS_OF] * n)[i], "spark_stream"))
    return spark.createDataFrame(out, METRICS)


def one(df, check):
    return quality.single_check(df, check).first()


def test_schema_columns_names_only(spark):
    df = rows_with(spark, prices=[1.0]).drop("volume")
    row = one(df, quality.schema_columns(df))
    assert (row.check, row.value, row.status, row.msg) == ("schema_columns", "3", "FAIL", "All 4 required columns present")


def test_price_range(spark):
    df = rows_with(spark, prices=[-1.0, 0.0, 0.5, 100000.0, 100000.01, None, float("nan")])
    row = one(df, quality.price_range())
    assert (row.value, row.status) == ("4", "FAIL")


def test_volume_and_nulls(spark):
    df = rows_with(spark, volumes=[-1, 0, None], symbols=["A", None, ""])
    assert one(df, quality.volume_positive()).value == "1"
    assert one(df, quality.no_null_symbols()).value == "1"


def test_freshness_boundary(spark):
    exactly_two = rows_with(spark, processed=[AS_OF - timedelta(hours=2)])
    row = one(exactly_two, quality.data_freshness(AS_OF))
    assert float(row.value) == 2.0 and row.status == "FAIL"
    fresh = rows_with(spark, processed=[AS_OF - timedelta(hours=1, minutes=30)])
    assert one(fresh, quality.data_freshness(AS_OF)).status == "PASS"
    empty = rows_with(spark, processed=[AS_OF]).limit(0)
    row = one(empty, quality.data_freshness(AS_OF))
    assert row.value is None and row.status == "FAIL"


def test_row_count_and_coverage_thresholds(spark):
    assert one(rows_with(spark, prices=[1.0] * 9), quality.min_row_count()).status == "FAIL"
    assert one(rows_with(spark, prices=[1.0] * 10), quality.min_row_count()).status == "PASS"
    for n, status in ((39, "FAIL"), (40, "PASS")):
        df = rows_with(spark, symbols=[f"S{i}" for i in range(n)] + [None])
        assert one(df, quality.symbol_coverage()).status == status


def test_suite_report_on_empty_tables(spark):
    empty = rows_with(spark, prices=[1.0]).limit(0)
    mart = models.symbol_daily(models.staged_metrics(empty))
    report = quality.quality_report(empty, mart, AS_OF).first()
    assert report.summary == "4/7 checks passed" and report.status == "FAIL"
    assert [c.check for c in report.checks] == ["schema_columns", "no_null_symbols", "price_range", "volume_positive",
                                               "data_freshness", "min_row_count", "symbol_coverage"]
    assert report.run_time == "2026-03-27T22:00:00"


def test_gate(spark):
    empty = rows_with(spark, prices=[1.0]).limit(0)
    row = quality.quality_gate(empty, AS_OF).first()
    assert (row.total_rows, list(row.errors), row.status) == (0, [], "PASS")
    two = rows_with(spark, processed=[AS_OF - timedelta(hours=2)])
    assert quality.quality_gate(two, AS_OF).first().status == "PASS"
    stale = rows_with(spark, prices=[0.0, 5.0], symbols=[None, "A"], processed=[AS_OF - timedelta(hours=25)] * 2)
    row = quality.quality_gate(stale, AS_OF).first()
    assert list(row.errors) == ["NULL symbols: 1", "Bad prices: 1", "Stale data: last record 25.0h ago"]
    assert row.status == "FAIL" and row.total_rows == 2


def test_gate_history_matches_replaying_the_gate(spark):
    import random

    rng = random.Random(2)
    start = datetime(2026, 3, 2)
    stamps = [start + timedelta(minutes=rng.randint(0, 60 * 72)) for _ in range(200)]
    df = rows_with(spark, prices=[rng.choice([1.0, -1.0, None]) for _ in stamps],
                   symbols=[rng.choice(["A", None]) for _ in stamps], processed=stamps)
    runs = [(i, start + timedelta(minutes=150 * i)) for i in range(-3, 31)] + [(500, stamps[0]), (501, stamps[0])]
    runs_df = spark.createDataFrame(runs, "run_key long, as_of timestamp")
    got = {r.run_key: (r.total_rows, list(r.errors), r.status) for r in quality.gate_history(df, runs_df).collect()}
    assert len(got) == len(runs)
    for key, as_of in runs:
        seen = df.filter(F.col("processed_at") <= F.lit(as_of))
        row = quality.quality_gate(seen, as_of).first()
        assert got[key] == (row.total_rows, list(row.errors), row.status), key


def test_run_checks_keeps_going_after_failures(spark):
    df = rows_with(spark, prices=[1.0, 2.0])
    checks = [quality.Check("fails", F.count(F.lit(1)), lambda v: v > 5, "more than five"),
              quality.Check("null_metric", F.max(F.lit(None).cast("double")), lambda v: v > 0, "never null"),
              quality.Check("passes", F.sum("price"), lambda v: v == 3.0, "sums to three")]
    got = [(r.ordinal, r.check, r.value, r.status) for r in quality.run_checks(df, checks).collect()]
    assert got == [(0, "fails", "2", "FAIL"), (1, "null_metric", None, "FAIL"), (2, "passes", "3.0", "PASS")]
