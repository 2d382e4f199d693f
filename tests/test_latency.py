"""Delays of ticks against exact quantiles over whole tables."""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tickflow.operators import latency

QUANTILES = {"median_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def check(report, delays):
    """``delays`` holds the exact delays of each day."""
    expected = defaultdict(list)
    for day, values in delays.items():
        expected["day", day] += values
        expected["week", day - timedelta(days=day.weekday())] += values
    assert {(r.period, r.period_start): r.ticks for r in report} == {k: len(v) for k, v in expected.items()}
    for r in report:
        values = sorted(expected[r.period, r.period_start])
        for name, q in QUANTILES.items():
            assert bisect_right(values, r[name]) >= (q - 0.005) * len(values)
            assert len(values) - bisect_left(values, r[name]) >= (1 - q - 0.005) * len(values)


def test_new_ticks_join_the_stored_summary(spark):
    # Made-up delays: late ones of an old day arrive after the summary was stored.
    start, rows, delays = datetime(2026, 3, 2, 12), [], defaultdict(list)
    for k in range(20_000):
        event, delay = start + timedelta(days=k % 9), k * k % 9973 / 4 - 100
        rows.append(("t", 0, k, event, event + timedelta(seconds=delay)))
        delays[event.replace(hour=0)].append(delay)
    ticks = spark.createDataFrame(rows, "topic string, partition int, offset long, event_time timestamp, kafka_ts timestamp")
    first = latency.latency_summary(ticks.filter("offset < 15000"))
    both = latency.add_latency(first, latency.latency_summary(ticks.filter("offset >= 15000").union(ticks.filter("offset = 19999"))))
    check(latency.latency_report(both).collect(), delays)
    assert latency.latency_report(latency.latency_summary(ticks.filter("false"))).count() == 0
