"""Exact rounding, half away from zero, of doubles and of means.

Two notions of "exact" are used, each where it belongs:

* A single double is rounded on its exact binary value
  (:func:`round_columns`): 2.675 is stored as 2.67499999999999982236431605997495353221893310546875
  and rounds to 2.67, while 0.125 is exact and rounds to 0.13. Spark's
  ``round`` works on the shortest decimal text instead (2.675 -> 2.68), so the
  rounding is built from an error-free product (Dekker's algorithm): for a
  power of ten ``m``, ``x * m`` equals ``p + e`` exactly with ``p`` the rounded
  product and ``e`` its error, both doubles; with ``N = rint(p)`` the exact
  value is ``N + (p - N) + e`` and the rounding direction follows from signs
  that are computed exactly. Everything is 64-bit arithmetic in generated code.

* A mean (:class:`ExactMean`) is the exact mean of the values as written,
  the decimal text of each double (``Double.toString``), e.g. the mean of
  1.13 and 1.14 is exactly 1.135 and rounds to 1.14. Values are cast to
  decimals (NaN and infinities become null), summed exactly, with a sum of its
  own for what lies beyond ten decimals, and
  the mean is rounded with an integral division, ``(2|S| + n) div 2n``. The
  aggregate is a plain ``sum`` and ``count``, so partial (map-side)
  aggregation and streaming state work as for any ``avg``.

A single value is rounded exactly when ``|x| * 10**places < 4e18``; a larger
double has no further decimals and stays as it is. Non-finite values are treated
as missing. A mean's values count with up to 24 decimals; values from 1e13 on are
summed as doubles beside the exact sum.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dekker's splitting constant 2**27 + 1 for IEEE-754 doubles.
_SPLIT = 134217729.0
# Largest magnitude of x * 10**places that is rounded exactly.
_LIMIT = 4.0e18
# Low 31 bits of a whole part.
_LOW_MASK = (1 << 31) - 1

_counter = itertools.count()


def _tmp(label: str) -> str:
    return f"__x{next(_counter)}_{label}"


def finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))


def nan_to_null(x: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(x), x)


def _split_const(b: float) -> tuple[float, float]:
    c = _SPLIT * b
    hi = c - (c - b)
    return hi, b - hi


@dataclass(frozen=True)
class ExactMean:
    """The exact mean of ``source``, rounded half away from zero to ``places``.

    ``integral`` marks a bigint input. Use with :func:`add_mean_inputs`,
    :func:`mean_partials` and :func:`finish_means`, or all three at once with
    :func:`exact_mean_aggregate`.
    """

    name: str
    source: Column
    places: int
    integral: bool = False

    def col(self, part: str) -> str:
        return f"__m_{self.name}_{part}"

    @property
    def helpers(self) -> list[str]:
        return [self.col(k) for k in ("hi", "lo", "slow", "fine", "rough", "ok", "shi", "slo", "sslow", "sfine", "srough", "n")]


# Decimal type of a mean's input values outside the fast path.
MEAN_INPUT = "decimal(28,10)"
# A value below 1e13 with all the decimals that count, and what it has beyond ten of them.
_FULL_INPUT, _FINE_INPUT = "decimal(37,24)", "decimal(24,24)"
# From here on, values are summed as doubles: rounded results stay below 2**63.
_DECIMAL_LIMIT = 1e13
# Sums are carried with 20 integer digits, which keeps every later step
# within Spark's 38-digit decimals without any loss of scale.
_SUM_DIGITS = 30
# Fast path: a double whose decimal text has at most 6 fraction digits and
# whose magnitude is below 4.5e7 is exactly rint(x * 1e6) / 1e6.
_FAST_SCALE = 1_000_000
_FAST_LIMIT = 4.5e7


def add_mean_inputs(df: DataFrame, means: list[ExactMean]) -> DataFrame:
    """Add each mean's input in exact form; NaN and infinities become null.

    Most values take the fast path: ``N = rint(x * 1e6)`` is a bigint and
    ``N / 1e6 == x`` proves that ``N`` is the value's decimal text scaled by
    a million (no other decimal with six fraction digits is that close to
    ``x``). ``N`` is split into 31-bit limbs so that long sums cannot
    overflow. Other values are cast to ``decimal(28,10)``; what that rounds off
    is summed beside it.
    """
    cols = {}
    for m in means:
        if m.integral:
            v = m.source.cast("long")
            cols[m.col("hi")] = F.shiftright(v, 31)
            cols[m.col("lo")] = v.bitwiseAND(F.lit(_LOW_MASK))
            cols[m.col("slow")] = F.lit(None).cast(MEAN_INPUT)
            cols[m.col("fine")] = F.lit(None).cast(_FINE_INPUT)
            cols[m.col("rough")] = F.lit(None).cast("double")
            cols[m.col("ok")] = v.isNotNull()
            continue
        x = m.source.cast("double")
        ok = finite(x)
        n = F.rint(x * F.lit(float(_FAST_SCALE)))
        fast = ok & (F.abs(x) < F.lit(_FAST_LIMIT)) & ((n / F.lit(float(_FAST_SCALE))) == x)
        n_long = F.when(fast, n.cast("long"))
        cols[m.col("hi")] = F.shiftright(n_long, 31)
        cols[m.col("lo")] = n_long.bitwiseAND(F.lit(_LOW_MASK))
        slow = F.when(ok & ~fast & (F.abs(x) < F.lit(_DECIMAL_LIMIT)), x)
        cols[m.col("slow")] = slow.try_cast(MEAN_INPUT)
        cols[m.col("fine")] = (slow.try_cast(_FULL_INPUT) - slow.try_cast(MEAN_INPUT).cast(_FULL_INPUT)).cast(_FINE_INPUT)
        cols[m.col("rough")] = F.when(ok & (F.abs(x) >= F.lit(_DECIMAL_LIMIT)), x)
        cols[m.col("ok")] = ok
    return df.withColumns(cols)


def mean_partials(means: list[ExactMean]) -> list[Column]:
    """Mergeable aggregate columns of each mean: exact sums and a count."""
    aggs = []
    for m in means:
        aggs += [F.sum(m.col("hi")).alias(m.col("shi")), F.sum(m.col("lo")).alias(m.col("slo")),
                 F.sum(m.col("slow")).alias(m.col("sslow")), F.sum(m.col("fine")).alias(m.col("sfine")),
                 F.sum(m.col("rough")).alias(m.col("srough")), F.count_if(F.col(m.col("ok"))).alias(m.col("n"))]
    return aggs


def _exact_total(m: ExactMean) -> Column:
    """The exact sum of a mean's values as one decimal, from its aggregated parts."""
    limbs = (F.coalesce(F.col(m.col("shi")), F.lit(0)).cast(f"decimal({_SUM_DIGITS},0)")
             * F.lit(1 << 31).cast("decimal(10,0)")
             + F.coalesce(F.col(m.col("slo")), F.lit(0)).cast(f"decimal({_SUM_DIGITS},0)"))
    if m.integral:
        return limbs.cast(f"decimal({_SUM_DIGITS},0)")
    fast = (limbs / F.lit(_FAST_SCALE).cast("decimal(7,0)")).cast(f"decimal({_SUM_DIGITS},10)")
    slow = F.coalesce(F.col(m.col("sslow")), F.lit(0)).cast(f"decimal({_SUM_DIGITS},10)")
    return (fast + slow).cast(f"decimal({_SUM_DIGITS},10)")


def rounded_mean(total: Column, count: Column, places: int, scale: int = 10, fine: Column | None = None) -> Column:
    """``total / count`` rounded half away from zero to ``places``, exactly.

    ``total`` is an exact decimal sum with ``scale`` fraction digits. With
    ``u = count / 10**places`` the result is
    ``sign(total) * ((2|total| + u) div 2u) / 10**places``; ``div`` divides
    decimals exactly to an integer. Null when the count is 0.

    ``fine`` is a part of the sum beyond those digits. All of it that makes whole
    units of the last digit joins ``total``. The rest, at most half a unit, only
    matters by the whole units of its double, since ``2u`` is a multiple of them.
    """
    sum_type = f"decimal({_SUM_DIGITS},{scale})"
    total, rest = total.cast(sum_type), F.lit(0).cast(sum_type)
    if fine is not None:
        near = F.round(fine, scale)
        total = (total + near).cast(sum_type)
        left = (fine - near) * F.signum(total).cast("int").cast("decimal(1,0)")
        rest = F.floor(left + left, F.lit(scale)).cast(sum_type)
    t = F.abs(total)
    unit = count.cast("decimal(20,0)") / F.lit(10 ** places).cast("decimal(10,0)")
    k = F.call_function("div", t + t + rest + unit, unit + unit) * F.signum(total).cast("long")
    return F.when(count > 0, _scaled_double(k, places))


def _long_mean(m: ExactMean) -> tuple[Column, Column]:
    """The rounded mean in 64-bit arithmetic, and when that is exact.

    Exact when no value left the fast path and the limb sums are small, which
    is every group short of extreme sizes; other groups use the decimal steps.
    """
    shi, slo, n = F.col(m.col("shi")), F.col(m.col("slo")), F.col(m.col("n"))
    if m.integral and m.places != 0:
        return F.lit(None).cast("double"), F.lit(False)
    unit = 1 if m.integral else 10 ** (6 - m.places)
    usable = (F.col(m.col("sslow")).isNull() & (F.abs(shi) < F.lit(1 << 29)) & (slo < F.lit(1 << 60))
              & (n < F.lit(1 << 30)))
    a = F.when(usable, shi * F.lit(1 << 31) + slo)
    d = n * F.lit(unit)
    q = F.call_function("div", F.abs(a) * F.lit(2) + d, d * F.lit(2)) * F.signum(a).cast("long")
    return F.when(n > 0, q.cast("double") / F.lit(float(10 ** m.places))), usable


def finish_means(df: DataFrame, means: list[ExactMean]) -> DataFrame:
    """Turn the aggregated parts of each mean into its rounded value."""
    # Totals, which few groups need, are columns of their own: repeated in each formula, they make the generated code too long for the JVM.
    needed = {m.name: F.col(m.col("srough")).isNotNull() | ~F.coalesce(_long_mean(m)[1], F.lit(False)) for m in means}
    df = df.withColumns({m.col("total"): F.when(needed[m.name], _exact_total(m)) for m in means})
    cols = {}
    for m in means:
        quick, usable = _long_mean(m)
        total = F.col(m.col("total"))
        fine = None if m.integral else F.coalesce(F.col(m.col("sfine")), F.lit(0).cast(_FINE_INPUT))
        exact = rounded_mean(total, F.col(m.col("n")), m.places, 0 if m.integral else 10, fine)
        rough = F.col(m.col("srough"))
        near = F.round((total.cast("double") + rough) / F.col(m.col("n")), m.places)
        cols[m.name] = F.when(rough.isNotNull(), near).when(usable, quick).otherwise(exact)
    return df.withColumns(cols).drop(*[c for m in means for c in [*m.helpers, m.col("total")]])


def exact_mean_aggregate(df: DataFrame, keys: list[Column | str], means: list[ExactMean],
                         others: list[Column] | None = None) -> DataFrame:
    """``groupBy(keys)`` with exact rounded means plus any other aggregates."""
    prepared = add_mean_inputs(df, means)
    agg = prepared.groupBy(*keys).agg(*mean_partials(means), *(others or []))
    return finish_means(agg, means)


def round_decimal_text(x: Column, places: int) -> Column:
    """Round a double's decimal text half away from zero, as the means do.

    For a stored value that is already a cent amount this is the value itself;
    it keeps extremes (highs and lows) consistent with the means beside them.
    """
    value = x.cast("double")
    v = F.when(finite(value), value).try_cast(f"decimal(28,{places})")  # rounds the text once
    return F.when(finite(value) & (F.abs(value) >= F.lit(_DECIMAL_LIMIT)), F.round(value, places)).otherwise(v.cast("double"))


def _binary_parts(df: DataFrame, src: Column, places: int, prefix: str) -> DataFrame:
    """Per-row ``hi``, ``lo``, ``frac``, ``err`` with ``src * 10**places = hi * 2**31 + lo + frac + err``."""
    scale = float(10 ** places)
    x, p, c, ok, r, ah = (f"{prefix}_{k}" for k in ("x", "p", "c", "ok", "r", "ah"))
    bh, bl = _split_const(scale)
    out = df.withColumn(x, src.cast("double"))
    out = out.withColumns({p: F.col(x) * F.lit(scale), c: F.col(x) * F.lit(_SPLIT)})
    out = out.withColumns({
        ok: finite(F.col(x)) & (F.abs(F.col(p)) < F.lit(_LIMIT)),
        r: F.rint(F.col(p)),
        ah: F.col(c) - (F.col(c) - F.col(x)),
    })
    al = F.col(x) - F.col(ah)
    err = ((F.col(ah) * F.lit(bh) - F.col(p)) + F.col(ah) * F.lit(bl) + al * F.lit(bh)) + al * F.lit(bl)
    n_long = F.when(F.col(ok), F.col(r).cast("long"))
    return out.withColumns({
        f"{prefix}_hi": F.shiftright(n_long, 31),
        f"{prefix}_lo": n_long.bitwiseAND(F.lit(_LOW_MASK)),
        f"{prefix}_frac": F.when(F.col(ok), F.col(p) - F.col(r)),
        f"{prefix}_err": F.when(F.col(ok), err),
    }).drop(x, p, c, ok, r, ah)


def _scaled_double(k: Column, places: int) -> Column:
    """The double nearest to the decimal ``k / 10**places`` for a whole ``k``.

    Below 2**53 both ``k`` and the power of ten are exact doubles and IEEE
    division rounds correctly; larger ``k`` divide as decimals first.
    """
    m = 10 ** places
    exact = F.abs(k) < F.lit(1 << 53)
    return (F.when(exact, k.cast("double") / F.lit(float(m)))
            .otherwise((k.cast("decimal(38,0)") / F.lit(m).cast("decimal(20,0)")).cast("double")))


def round_columns(df: DataFrame, targets: dict[str, tuple[Column, int]]) -> DataFrame:
    """Add (or replace) columns rounded half away from zero on exact values.

    ``targets`` maps an output name to ``(double column, places)``; e.g.
    ``{"price": (col("last_price"), 2)}`` turns 2.675 into 2.67 and 0.125 into
    0.13. Null, NaN and infinite values give null. For one value the decision
    needs no division: with ``x * m = N + f + e`` (``N`` a bigint), the result
    is ``N``, ``N - 1`` or ``N + 1`` by the exact signs of ``f + e`` and
    ``f + e -+ 1/2``, computed in 64-bit arithmetic.
    """
    out = df
    for name, (src, places) in targets.items():
        prefix = _tmp("v")
        out = _binary_parts(out, src, places, prefix)
        t = {k: _tmp(k) for k in ("s", "bb", "tt", "n", "g", "sg")}
        f, e = F.col(f"{prefix}_frac"), F.col(f"{prefix}_err")
        # error-free sum f + e = s + tt, then move the whole part of s into N
        out = out.withColumn(t["s"], f + e)
        out = out.withColumn(t["bb"], F.col(t["s"]) - f)
        out = out.withColumns({
            t["tt"]: (f - (F.col(t["s"]) - F.col(t["bb"]))) + (e - F.col(t["bb"])),
            t["n"]: F.col(f"{prefix}_hi") * F.lit(1 << 31) + F.col(f"{prefix}_lo") + F.rint(F.col(t["s"])).cast("long"),
            t["g"]: F.col(t["s"]) - F.rint(F.col(t["s"])),
        })
        # the exact value is N + g + tt with |g| <= 1/2 and tt tiny: its sign
        n, g, h = F.col(t["n"]), F.col(t["g"]), F.col(t["tt"])
        tail = g + h
        out = out.withColumn(t["sg"], F.when(n > 0, F.lit(1)).when(n < 0, F.lit(-1))
                             .when(tail > 0, F.lit(1)).when(tail < 0, F.lit(-1)).otherwise(F.lit(0)))
        sg = F.col(t["sg"])
        # on |N| + s*g + s*tt: up when s*g + s*tt >= 1/2, down when < -1/2;
        # both differences are exact (Sterbenz), so the signs are exact.
        gs, hs = g * sg, h * sg
        up = ((gs - F.lit(0.5)) + hs) >= F.lit(0.0)
        down = ((gs + F.lit(0.5)) + hs) < F.lit(0.0)
        k = (F.abs(n) + F.when(up, F.lit(1)).when(down, F.lit(-1)).otherwise(F.lit(0))) * sg
        whole = F.when(finite(src.cast("double")), src.cast("double"))  # too large to have further decimals
        out = out.withColumn(name, F.when(f.isNotNull(), _scaled_double(k, places)).otherwise(whole))
        out = out.drop(*t.values(), *(f"{prefix}_{k}" for k in ("hi", "lo", "frac", "err")))
    return out
