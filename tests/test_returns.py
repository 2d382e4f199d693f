"""Correlations of minute returns against pandas over the same minutes."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tickflow.operators.returns import minute_returns, symbol_correlation
from tickflow.plans import jobs


def by_hand(prices):
    """Each pair's common minutes and correlation, from (symbol, minute) -> price."""
    series, last = {}, {}
    for (symbol, minute), price in sorted(prices.items()):
        if symbol in last:
            series.setdefault(symbol, {})[minute] = math.log(price) - math.log(last[symbol])
        last[symbol] = price
    found, names = {}, sorted(series)
    table = pd.DataFrame(series)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            common = table[[a, b]].dropna().to_numpy()
            if len(common):
                x, y = common.T
                varied = np.ptp(x) > 1e-14 and np.ptp(y) > 1e-14
                found[a, b] = (len(common), float(np.corrcoef(x, y)[0, 1]) if varied else None)
    return found


def same(rows, expected):
    assert len(rows) == len(expected) and {(r.symbol_a, r.symbol_b): r.minutes for r in rows} == {k: n for k, (n, _) in expected.items()}
    for r in rows:
        wanted = expected[r.symbol_a, r.symbol_b][1]
        assert r.correlation == (None if wanted is None else pytest.approx(wanted, abs=1.01e-6)), r


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_correlations_of_stored_ticks(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    prices = {(r.symbol, r.minute): r.price for r in jobs.minute_prices(spark, root).collect()}
    same(jobs.symbol_correlations(spark, root).collect(), by_hand(prices))


@pytest.mark.parametrize("block", [250, 3, 1])
def test_blocks_change_nothing(spark, block):
    # Made-up prices: S8 never moves, S9 has one return, and S7 starts on the second day.
    rng, start, prices = np.random.default_rng(5), datetime(2026, 3, 2, 22), {}
    for s in range(10):
        for m in range({7: 150, 9: 238}.get(s, 0), 240):
            prices[f"S{s}", start + timedelta(minutes=m)] = 50.0 if s == 8 else float(round(100 + s + rng.normal(), 2))
    table = spark.createDataFrame([(*k, p) for k, p in prices.items()], "symbol string, minute timestamp, price double")
    same(symbol_correlation(minute_returns(table), block).collect(), by_hand(prices))
    assert symbol_correlation(minute_returns(table.filter("false")), block).count() == 0
