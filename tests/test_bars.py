"""One-minute bars and their conversion to fact rows, on small built rows."""

# Symbols, prices and times below are made up for the tests.

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tickflow.operators.bars import corrected_bars, minute_bars, to_metrics
from tickflow.schemas import TICK

TICK_TIMED = StructType([*TICK.fields, StructField("event_time", TimestampType())])


def ticks(spark, rows):
    """rows: (symbol, price, volume, event_time); other fields fixed."""
    return spark.createDataFrame(
        [(s, p, 9.0, 1.5, v, 10 ** 12, None, "live", t) for s, p, v, t in rows], TICK_TIMED)


def test_window_edges_and_means(spark):
    rows = [("A", 1.00, 100, datetime(2026, 3, 2, 0, 0, 59, 999999)),
            ("A", 1.01, 300, datetime(2026, 3, 2, 0, 0, 0)),
            ("A", 10.0, 5, datetime(2026, 3, 2, 0, 1, 0)),
            ("A", None, None, datetime(2026, 3, 2, 0, 1, 30)),
            (None, 2.0, 1, datetime(2026, 3, 2, 0, 1, 0)),
            ("A", 3.0, 1, None)]
    got = {(r.symbol, r.window_start): r for r in minute_bars(ticks(spark, rows)).collect()}
    assert len(got) == 3
    first = got[("A", datetime(2026, 3, 2, 0, 0))]
    assert (first.avg_price, first.total_volume, first.event_count) == (1.01, 200.0, 2)
    assert first.window_end == datetime(2026, 3, 2, 0, 1)
    second = got[("A", datetime(2026, 3, 2, 0, 1))]
    assert (second.avg_price, second.total_volume, second.event_count) == (10.0, 5.0, 2)
    assert got[(None, datetime(2026, 3, 2, 0, 1))].event_count == 1


def test_all_null_measures(spark):
    rows = [("A", None, None, datetime(2026, 3, 2, 0, 0, 1))]
    bar = minute_bars(ticks(spark, rows).withColumn("change_pct", F.lit(None).cast("double"))).first()
    assert bar.avg_price is None and bar.total_volume is None and bar.avg_change_pct is None
    assert bar.event_count == 1


def test_to_metrics_stores_zero_as_null(spark):
    rows = [("A", 0.0, 0, datetime(2026, 3, 2, 0, 0, 1)), ("B", 2.0, 7, datetime(2026, 3, 2, 0, 0, 1))]
    bars = minute_bars(ticks(spark, rows).withColumn("change_pct", F.lit(0.0)))
    facts = {r.symbol: r for r in to_metrics(bars, F.col("window_end") + F.expr("INTERVAL 10 SECONDS"), 3).collect()}
    a, b = facts["A"], facts["B"]
    assert (a.price, a.volume, a.change_pct) == (None, None, None)
    assert (b.price, b.volume, b.market_cap, b.source) == (2.0, 7, 10 ** 12, "spark_stream")
    assert b.event_time == datetime(2026, 3, 2, 0, 0) and b.processed_at == datetime(2026, 3, 2, 0, 1, 10)
    again = {r.symbol: r.id for r in to_metrics(bars, F.current_timestamp(), 3).collect()}
    assert again == {"A": a.id, "B": b.id} and a.id != b.id
    assert not set(again.values()) & {r.id for r in to_metrics(bars, F.current_timestamp(), 4).collect()}
    kept = {r.symbol: r for r in to_metrics(bars, F.current_timestamp(), 3, zero_as_null=False).collect()}
    assert kept["A"].price == 0.0


def test_corrected_bars_count_each_record_once(spark):
    at = datetime(2026, 3, 2, 0, 0, 1)
    rows = [("A", 1.0, 0), ("A", 1.0, 0), ("A", 1.0, 1), ("A", 4.0, 2)]  # the first record was delivered twice
    records = spark.createDataFrame([(s, p, p, 0.0, 1, 1, at, "t", 0, k) for s, p, k in rows],
                                    "symbol string, price double, previous_close double, change_pct double, volume long, market_cap long, event_time timestamp, topic string, partition int, offset long")
    bar = corrected_bars(records).first()
    assert (bar.event_count, bar.avg_price) == (3, 2.0)
    assert "SortAggregate" not in corrected_bars(records)._jdf.queryExecution().toString()  # the whole topic is never sorted


def test_code_of_bars_compiles(spark):
    """Without the fallback, a plan whose generated code is too long fails instead of compiling in vain at each micro-batch."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        bar = minute_bars(ticks(spark, [("A", 1.005, 7, datetime(2026, 3, 2))])).first()
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
    assert (bar.avg_price, bar.total_volume) == (1.01, 7.0)
