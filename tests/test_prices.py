"""Ticks beside their polls and filled minutes, against brute force over whole tables."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickflow.operators import prices, timeline
from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def real(x) -> bool:
    return x is not None and x == x


def test_history_is_carried_over_empty_buckets(spark):
    at = lambda h, m=0: datetime(2026, 3, 2, h, m)
    history = spark.createDataFrame([("A", at(1), 1), ("A", at(1, 30), 2), ("A", at(9), 3), ("B", at(5), 4)], "k string, h timestamp, v int")
    rows = spark.createDataFrame([("A", at(0, 59), 0), ("A", at(1), 1), ("A", at(8, 59), 2), ("A", at(9), 3), ("B", at(23), 4), ("C", at(5), None)], "k string, t timestamp, want int")
    found = timeline.as_of(rows, history, "k", "t", "h", ["v"]).collect()
    assert len(found) == 6 and all((r.v or 0) == (r.want or 0) for r in found)
    assert timeline.as_of(rows, history.limit(0), "k", "t", "h", ["v"]).filter(F.col("v").isNotNull()).count() == 0


def outliers_by_hand(rows):
    """Each bar against all bars of its symbol in the seven days before, one by one."""
    latest = {}
    for r in sorted(rows, key=lambda r: (r.processed_at, r.id)):
        latest[r.symbol, r.event_time] = r
    by_symbol, found = defaultdict(list), {}
    for r in latest.values():
        if r.symbol is not None and real(r.price):
            by_symbol[r.symbol].append(r)
    for bars in by_symbol.values():
        times, values = (np.array([getattr(r, k) for r in bars]) for k in ("event_time", "price"))
        for r in bars:
            history = values[(times >= r.event_time - timedelta(days=7)) & (times < r.event_time)]
            if len(history) >= 20:
                low, high = np.quantile(history, [0.25, 0.75])
                limits = low - 3 * (high - low), high + 3 * (high - low)
                if (r.price < limits[0] or r.price > limits[1]) and not np.isclose(r.price, limits, rtol=1e-9, atol=0).any():
                    found[r.id] = limits
    return found


def test_outliers_match_brute_force(spark, root):
    rows = Warehouse(spark, root).metrics().collect()
    found = {r.id: (r.low_limit, r.high_limit) for r in jobs.implausible_prices(spark, root).collect()}
    wanted = outliers_by_hand(rows)
    assert found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(wanted[k], rel=1e-9, abs=1e-9) for k in wanted)


def test_a_wrong_price_is_found_and_later_bars_change_nothing(spark):
    # Bars made up for the test: a steady price, once 0.50, over a stretch's edge.
    start = datetime(2026, 3, 4, 20)
    rows = [(k, "A", 0.5 if k == 300 else 200 + k % 7 / 10, start + timedelta(minutes=10 * k), start) for k in range(400)]
    rows += [(1000 + k, "B", 5.0 if k < 25 else 5.01, start + timedelta(days=k), start) for k in range(30)] + [(2000, None, 1.0, start, start), (2001, "A", float("nan"), start - timedelta(days=1), start)]
    bars = spark.createDataFrame(rows, "id long, symbol string, price double, event_time timestamp, processed_at timestamp")
    assert [r.id for r in prices.price_outliers(bars).collect()] == [300]
    assert [r.id for r in prices.price_outliers(bars.filter("id <= 300")).collect()] == [300]
    assert prices.price_outliers(bars.filter("false")).count() == 0
