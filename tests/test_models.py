"""Staging, the daily mart, exports and compaction, against brute-force Python."""

# Symbols, prices and times below are made up for the tests.

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tickflow.operators import models
from tickflow.schemas import METRICS

T0 = datetime(2026, 3, 2, 14, 30)


def fact(i, symbol, price, change=None, volume=None, minute=0, processed=None, cap=None):
    event = T0 + timedelta(minutes=minute)
    return (i, symbol, price, None, change, volume, cap, event, processed or event + timedelta(seconds=10), "spark_stream")


def rounded(value: Fraction, places: int) -> float:
    scaled = value * 10 ** places
    sign = -1 if scaled < 0 else 1
    return float(Fraction(sign * math.floor(abs(scaled) + Fraction(1, 2)), 10 ** places))


def test_staging_filters_and_direction(spark):
    rows = [fact(1, "A", 1.0, 0.5), fact(2, "A", 1.0, -0.5), fact(3, "A", 1.0, None), fact(4, "A", 1.0, float("nan")),
            fact(5, None, 1.0, 1.0), fact(6, "A", None, 1.0), fact(7, "", 2.0, 0.0)]
    view = models.staging_view(spark.createDataFrame(rows, METRICS))
    got = {r.id: r.direction for r in spark.sql("SELECT id, direction FROM stg_stock_metrics").collect()}
    assert got == {1: "up", 2: "down", 3: "flat", 4: "up", 7: "flat"}
    assert view.columns[-1] == "direction"


def test_daily_mart_matches_brute_force(spark):
    import random

    rng = random.Random(9)
    rows = []
    for i in range(600):
        symbol = rng.choice(["A", "B", "C ", None])
        price = rng.choice([None, float("nan"), round(rng.uniform(0.5, 500), 2)])
        change = rng.choice([None, round(rng.uniform(-3, 3), 4)])
        volume = rng.choice([None, rng.randint(0, 10 ** 8)])
        rows.append(fact(i, symbol, price, change, volume, minute=rng.randint(0, 60 * 24 * 3)))
    mart = models.symbol_daily(models.staged_metrics(spark.createDataFrame(rows, METRICS))).collect()
    groups = defaultdict(list)
    for r in rows:
        if r[1] is not None and r[2] is not None:
            groups[(r[1], r[7].replace(hour=0, minute=0))].append(r)
    assert len(mart) == len(groups)
    for row in mart:
        g = groups[(row.symbol, row.trade_date)]
        prices = [Fraction(Decimal(repr(r[2]))) for r in g if r[2] == r[2]]
        changes = [Fraction(Decimal(repr(r[4]))) for r in g if r[4] is not None]
        volumes = [r[5] for r in g if r[5] is not None]
        assert row.avg_price == (rounded(sum(prices) / len(prices), 2) if prices else None)
        assert row.high_price == (rounded(max(prices), 2) if prices else None)
        assert row.low_price == (rounded(min(prices), 2) if prices else None)
        assert row.avg_change_pct == (rounded(sum(changes) / len(changes), 4) if changes else None)
        assert row.total_volume == (sum(volumes) if volumes else None)
        assert row.event_count == len(g)
        assert row.last_updated == max(r[8] for r in g)


def test_mart_order(spark):
    rows = [fact(1, "B", 1.0), fact(2, "A", 1.0), fact(3, "A", 1.0, minute=60 * 24)]
    got = [(r.symbol, r.trade_date.day) for r in models.daily_mart(spark.createDataFrame(rows, METRICS)).collect()]
    assert got == [("A", 3), ("A", 2), ("B", 2)]


def test_recent_metrics_is_inclusive(spark):
    as_of = datetime(2026, 3, 3, 12, 0)
    rows = [fact(1, "A", 1.0, processed=as_of - timedelta(hours=24)),
            fact(2, "A", 1.0, processed=as_of - timedelta(hours=24, microseconds=1)),
            fact(3, None, None, processed=as_of + timedelta(hours=5))]
    got = models.recent_metrics(spark.createDataFrame(rows, METRICS), as_of).collect()
    assert len(got) == 2 and {r.symbol for r in got} == {"A", None}


def test_export_text_and_order(spark):
    rows = [fact(1, "B", 1.0, minute=1), fact(2, "A", 1.0, minute=1), fact(3, "A", 2.0, minute=0)]
    df = spark.createDataFrame(rows, METRICS).withColumn(
        "event_time", F.when(F.col("id") == 3, F.col("event_time") + F.expr("INTERVAL 500 MILLISECONDS"))
        .otherwise(F.col("event_time")))
    out = models.export_records(models.order_export(df)).collect()
    assert [(r.symbol, r.event_time) for r in out] == [
        ("A", "2026-03-02T14:30:00.500000"), ("A", "2026-03-02T14:31:00"), ("B", "2026-03-02T14:31:00")]


def test_latest_snapshots(spark):
    p = datetime(2026, 3, 2, 15)
    rows = [fact(1, "A", 1.0, processed=p), fact(2, "A", 2.0, processed=p + timedelta(seconds=1)),
            fact(3, "A", 3.0, processed=p + timedelta(seconds=1)), fact(4, None, 4.0, processed=p),
            fact(5, None, None, processed=p + timedelta(hours=3)), fact(6, "a", 6.0, processed=p)]
    got = {r.symbol: r.id for r in models.latest_snapshots(spark.createDataFrame(rows, METRICS)).collect()}
    assert got == {"A": 3, None: 5, "a": 6}


def test_merge_daily_equals_full_refresh(spark):
    import random

    rng = random.Random(4)
    rows = [fact(i, rng.choice("ABC"), round(rng.uniform(1, 50), 2), round(rng.uniform(-1, 1), 4),
                 rng.randint(0, 999), minute=rng.randint(0, 60 * 24 * 4),
                 processed=T0 + timedelta(minutes=rng.randint(0, 60 * 24 * 5))) for i in range(300)]
    metrics = spark.createDataFrame(rows, METRICS)
    cut = T0 + timedelta(days=2)
    stored = models.symbol_daily(models.staged_metrics(metrics.filter(F.col("processed_at") < F.lit(cut))))
    merged = models.merge_daily(stored, metrics, metrics.filter(F.col("processed_at") >= F.lit(cut)))
    full = models.symbol_daily(models.staged_metrics(metrics))
    assert sorted(merged.collect()) == sorted(full.collect())


def test_session_gaps(spark):
    day = datetime(2026, 3, 3)
    def at(h, m):
        return day + timedelta(hours=h, minutes=m)
    rows = [(1, "A", 1.0, None, None, None, None, at(13, 30), at(13, 31), "s"),
            (2, "A", 1.0, None, None, None, None, at(13, 30), at(13, 32), "s"),   # second snapshot
            (3, "A", 1.0, None, None, None, None, at(14, 0), at(14, 1), "s"),
            (4, "A", 1.0, None, None, None, None, at(21, 0), at(21, 1), "s"),     # after the session
            (5, "B", 1.0, None, None, None, None, at(19, 59), at(20, 0), "s"),
            (6, None, 1.0, None, None, None, None, at(15, 0), at(15, 1), "s")]
    universe = spark.createDataFrame([("A", True), ("QUIET", True), ("RETIRED", False)], "symbol string, active boolean")
    got = {r.symbol: r for r in models.session_gaps(spark.createDataFrame(rows, METRICS), universe).collect()}
    a, b, quiet = got["A"], got["B"], got["QUIET"]
    assert set(got) == {"A", "B", "QUIET"}
    assert (quiet.trade_date, quiet.bar_minutes, quiet.missing_minutes, quiet.longest_gap_minutes, quiet.first_bar) == (day, 0, 390, 390, None)
    assert (a.bar_minutes, a.missing_minutes, a.longest_gap_minutes) == (2, 388, 359)
    assert (a.first_bar, a.last_bar) == (at(13, 30), at(14, 0))
    assert (b.bar_minutes, b.longest_gap_minutes, b.first_bar) == (1, 389, at(19, 59))


def test_merge_latest_upserts_by_symbol_and_minute(spark):
    p = datetime(2026, 3, 2, 15)
    stored = spark.createDataFrame([fact(1, "A", 1.0, processed=p), fact(2, "B", 2.0, processed=p)], METRICS)
    updates = spark.createDataFrame([fact(3, "A", 3.0, processed=p + timedelta(minutes=5)),
                                     fact(4, "B", 4.0, processed=p - timedelta(minutes=5)),
                                     fact(5, "C", 5.0, processed=p)], METRICS)
    got = {r.symbol: r.id for r in models.merge_latest(stored, updates).collect()}
    assert got == {"A": 3, "B": 2, "C": 5}


def test_reconciliation_matches_records_one_to_one(spark):
    from tickflow.schemas import EXPORT_RECORD, METRICS

    at = lambda day, hour: datetime(2026, 3, day, hour)
    fact = lambda k, price, done: (k, "A", price, None, None, 1, 1, at(1, 12), done, "s")
    facts = spark.createDataFrame([fact(1, 1.0, at(2, 0)), fact(2, 1.0, at(2, 0)), fact(3, float("nan"), at(2, 0)), fact(4, 2.0, at(2, 1)), fact(5, 3.0, at(4, 2))], METRICS)
    record = lambda key, price: (f"processed/2026/03/{key}", "A", price, None, None, 1, 1, "2026-03-01T12:00:00", "s")
    records = spark.createDataFrame([record("02", 1.0), record("02", float("nan")), record("02", float("nan")), record("03", 2.0)], EXPORT_RECORD)
    got = {r.export_key[-2:]: tuple(r)[1:] for r in models.reconcile_exports(records, facts).collect()}
    assert got == {"02": (3, 3, 1, "partial"), "03": (1, 1, 0, "complete"), "05": (0, 1, 1, "failed")}


def test_sector_report_counts_active_symbols(spark):
    day = datetime(2026, 3, 2)
    mart = spark.createDataFrame([("A", day, 1.0), ("B", day, -0.5), ("C", day, None), ("a", day, 9.0), ("D", day, 9.0)], "symbol string, trade_date timestamp, avg_change_pct double")
    universe = spark.createDataFrame([(s, s, "Tech", s != "D") for s in "ABCD"] + [("A", "A", "Tech", True)], "symbol string, company_name string, sector string, active boolean")
    assert [tuple(r) for r in models.sector_daily(mart, universe).collect()] == [("Tech", day, 3, 1, 1, 0.25)]
