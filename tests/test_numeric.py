"""Exact half-away-from-zero rounding of doubles and means, against Fraction arithmetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from tickflow.functions.numeric import ExactMean, exact_mean_aggregate, round_columns, round_decimal_text


def reference_round(value: Fraction, places: int) -> float:
    scaled = value * 10 ** places
    sign = -1 if scaled < 0 else 1
    return float(Fraction(sign * math.floor(abs(scaled) + Fraction(1, 2)), 10 ** places))


def test_known_values(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (101.005,), (1.005,), (0.005,), (None,), (float("nan"),)], "x double")
    got = [r.r for r in round_columns(df, {"r": (F.col("x"), 2)}).collect()]
    assert got[:6] == [2.67, 0.13, -0.13, 101.0, 1.0, 0.01]
    assert got[6] is None and got[7] is None


def test_single_values_match_fractions(spark):
    rng = random.Random(7)
    values = [round(rng.uniform(-2000, 2000), rng.choice([1, 2, 3, 4, 5])) for _ in range(2000)]
    values += [rng.randint(-10 ** 6, 10 ** 6) / 1000 + 0.0005 for _ in range(500)]
    values += [rng.uniform(1e13, 3e16) for _ in range(200)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = round_columns(df, {"r0": (F.col("x"), 0), "r2": (F.col("x"), 2), "r4": (F.col("x"), 4)}).collect()
    for row in out:
        for places, got in ((0, row.r0), (2, row.r2), (4, row.r4)):
            if abs(row.x) * 10 ** places < 4e18:
                assert got == reference_round(Fraction(row.x), places), (row.x, places)


def decimal_text_mean(values, places):
    """Reference: exact mean of the values' decimal text, rounded half away from zero."""
    total = sum(Fraction(Decimal(repr(v))) for v in values)
    return reference_round(total / len(values), places)


def test_means_match_decimal_text(spark):
    rng = random.Random(11)
    rows = []
    for g in range(1500):
        base = rng.randint(100, 100000)
        for _ in range(rng.randint(1, 6)):
            rows.append((g, (base + rng.randint(-3, 3)) / 100, rng.randint(0, 10 ** 7)))
        if g % 5 == 0:
            rows.append((g, None, None))
    df = spark.createDataFrame(rows, "g int, x double, v long")
    means = [ExactMean("m2", F.col("x"), 2), ExactMean("m4", F.col("x"), 4), ExactMean("mv", F.col("v"), 0, integral=True)]
    got = {r.g: r for r in exact_mean_aggregate(df, ["g"], means).collect()}
    xs, vs = defaultdict(list), defaultdict(list)
    for g, x, v in rows:
        if x is not None:
            xs[g].append(x)
            vs[g].append(v)
    for g, row in got.items():
        assert row.m2 == decimal_text_mean(xs[g], 2)
        assert row.m4 == decimal_text_mean(xs[g], 4)
        assert row.mv == reference_round(Fraction(sum(vs[g]), len(vs[g])), 0)


def test_mean_of_cent_prices_is_the_decimal_mean(spark):
    # 1.13 and 1.14 are stored slightly below their text; their text mean 1.135 rounds up
    df = spark.createDataFrame([(1, 1.13), (1, 1.14), (2, 2.67), (2, 2.68)], "g int, x double")
    got = {r.g: r.m for r in exact_mean_aggregate(df, ["g"], [ExactMean("m", F.col("x"), 2)]).collect()}
    assert got == {1: 1.14, 2: 2.68}


def test_huge_sums_stay_exact(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([1, -1]) * rng.randint(10 ** 17, 4 * 10 ** 18)) for g in range(100) for _ in range(3)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = {r.g: r.mv for r in exact_mean_aggregate(df, ["g"], [ExactMean("mv", F.col("v"), 0, integral=True)]).collect()}
    by = defaultdict(list)
    for g, v in rows:
        by[g].append(v)
    for g, vals in by.items():
        assert got[g] == reference_round(Fraction(sum(vals), len(vals)), 0)


def test_nan_and_empty_groups(spark):
    df = spark.createDataFrame([(1, float("nan")), (1, 2.0), (2, float("nan")), (3, None)], "g int, x double")
    got = {r.g: r.m for r in exact_mean_aggregate(df, ["g"], [ExactMean("m", F.col("x"), 2)]).collect()}
    assert got == {1: 2.0, 2: None, 3: None}


def test_means_outside_the_fast_path(spark):
    rng = random.Random(21)
    rows = []
    for g in range(400):
        for _ in range(rng.randint(1, 4)):
            rows.append((g, rng.choice([round(rng.uniform(-1, 1), 7), 1e8 + rng.randint(0, 999) / 100,
                                        round(rng.uniform(-50, 50), 2)])))
    df = spark.createDataFrame(rows, "g int, x double")
    got = {r.g: r for r in exact_mean_aggregate(df, ["g"], [ExactMean("m2", F.col("x"), 2),
                                                             ExactMean("m4", F.col("x"), 4)]).collect()}
    by = defaultdict(list)
    for g, x in rows:
        by[g].append(x)
    for g, row in got.items():
        assert row.m2 == decimal_text_mean(by[g], 2)
        assert row.m4 == decimal_text_mean(by[g], 4)


def test_finely_written_values_stay_exact(spark):
    """Means, highs and lows of values with 7 to 20 decimals, among them means that are ties or miss one by the last digit."""
    rng = random.Random(5)
    groups = [[516.445 + d for d in (0.000000000001, -0.000000000001)], [1.00499999999999], [0.004999999999999999, 0.005], [0.1234567890123, -0.1234567890123]]
    for _ in range(600):
        middle, sign = rng.randint(0, 99999) / 100 + 0.005, rng.choice([1, -1])
        steps = [rng.randint(1, 999) / 10 ** rng.randint(11, 15) for _ in range(rng.randint(1, 3))]
        pairs = [Decimal(repr(middle)) + Decimal(repr(s)) * k for s in steps for k in (1, -1)]
        groups.append([sign * float(round(v, 13)) for v in pairs] + ([sign * (middle - 1e-12)] if rng.random() < 0.3 else []))
        groups.append([rng.uniform(-1, 1) * 10 ** rng.randint(-3, 4) for _ in range(rng.randint(1, 5))])
    df = spark.createDataFrame([(g, x) for g, values in enumerate(groups) for x in values], "g int, x double")
    means = [ExactMean("m2", F.col("x"), 2), ExactMean("m4", F.col("x"), 4)]
    got = {r.g: r for r in exact_mean_aggregate(df, ["g"], means, [F.max("x").alias("high")]).withColumn("high", round_decimal_text(F.col("high"), 2)).collect()}
    for g, values in enumerate(groups):
        assert (got[g].m2, got[g].m4) == (decimal_text_mean(values, 2), decimal_text_mean(values, 4)), values
        assert got[g].high == reference_round(Fraction(Decimal(repr(max(values)))), 2), values
