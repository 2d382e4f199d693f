"""Each level of the sector rollup against exact fractions over the same bars."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from fractions import Fraction

import pytest

from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse


def rounded(value: Fraction) -> float:
    whole = math.floor(abs(value) * 10_000 + Fraction(1, 2))
    return float(Fraction(whole if value >= 0 else -whole, 10_000))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_level_is_exact(spark, data_dir, tables):
    root = os.path.join(data_dir, tables)
    w = Warehouse(spark, root)
    sectors = defaultdict(set)
    for r in w.universe().collect():
        if r.active:
            sectors[r.symbol].add(r.sector)
    latest = {(r.symbol, r.event_time): r for r in sorted(w.metrics().collect(), key=lambda r: (r.processed_at, r.id))}
    groups = defaultdict(list)
    for (symbol, minute), r in latest.items():
        day = minute.replace(hour=0, minute=0, second=0, microsecond=0) if minute else None
        for sector in sectors.get(symbol, ()):
            for key in (("day", sector, day), ("month", sector, day.replace(day=1)), ("sector", sector, None), ("total", None, None)):
                groups[key].append(r.change_pct)
    expected = {}
    for key, values in groups.items():
        known = [Fraction(repr(v)) for v in values if v is not None and v == v]
        expected[key] = (len(values), sum(v > 0 for v in known), sum(v < 0 for v in known), rounded(sum(known) / len(known)) if known else None)
    found = jobs.sector_levels(spark, root).collect()
    assert len(found) == len(expected)
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == expected
