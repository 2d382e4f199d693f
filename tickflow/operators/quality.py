"""Data-quality checks over the fact table and the daily mart.

Every check is one aggregate metric, a predicate on it and a message.
:func:`run_checks` evaluates any list of checks in a single pass over the
table (one ``agg``), so a suite of checks costs one scan, not one per check.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import round_columns
from tickflow.functions.text import iso_text, ts_literal, utc_micros

REQUIRED_COLUMNS = ("symbol", "price", "volume", "event_time")


@dataclass(frozen=True)
class Check:
    """A named scalar metric, the predicate it must meet and a message."""

    name: str
    metric: Column
    passes: Callable[[Column], Column]
    msg: str
    needs: str | None = None


def run_checks(df: DataFrame, checks: list[Check], first_ordinal: int = 0) -> DataFrame:
    """Evaluate every check in one aggregate and return one row per check.

    Columns: ``ordinal``, ``check``, ``value`` (the metric as text), ``status``
    (``PASS`` or ``FAIL``; a null metric fails) and ``msg``. A failing check
    does not stop the others, nor does one whose column is missing from the
    table: its value is null.
    """
    missing = [c.needs is not None and c.needs not in df.columns for c in checks]
    metrics = df.agg(*[(F.lit(None).cast("long") if gone else c.metric).alias(f"_m{i}")
                       for i, (c, gone) in enumerate(zip(checks, missing, strict=True))])
    rows = []
    for i, c in enumerate(checks):
        value = F.col(f"_m{i}")
        rows.append(F.struct(
            F.lit(first_ordinal + i).alias("ordinal"),
            F.lit(c.name).alias("check"),
            value.cast("string").alias("value"),
            F.when(c.passes(value), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
            F.lit(c.msg).alias("msg"),
        ))
    return metrics.select(F.inline(F.array(*rows)))


def schema_columns(df: DataFrame, required: tuple[str, ...] = REQUIRED_COLUMNS) -> Check:
    """How many required column names the table has; names only, no rows read."""
    present = sum(1 for name in required if name in df.columns)
    n = len(required)
    return Check("schema_columns", F.lit(present).cast("long"), lambda v: v == n,
                 f"All {n} required columns present")


def no_null_symbols() -> Check:
    """Rows whose symbol is null (empty text is not null)."""
    return Check("no_null_symbols", F.count_if(F.col("symbol").isNull()), lambda v: v == 0, "No null symbols", needs="symbol")


def bad_price(low: float = 0, high: float = 100000) -> Column:
    """``price <= low OR price > high``; null is fine, NaN is out of range."""
    p = F.col("price")
    return (p <= F.lit(low)) | (p > F.lit(high))


def price_range(low: float = 0, high: float = 100000) -> Check:
    """Rows whose price lies outside ``(low, high]``."""
    return Check("price_range", F.count_if(bad_price(low, high)), lambda v: v == 0, "All prices in valid range", needs="price")


def volume_positive() -> Check:
    """Rows with a negative volume; zero and null are fine."""
    return Check("volume_positive", F.count_if(F.col("volume") < 0), lambda v: v == 0, "All volumes non-negative", needs="volume")


def hours_since(as_of: datetime, latest: Column) -> Column:
    """Total elapsed hours from ``latest`` to ``as_of`` (microseconds / 3.6e9)."""
    return (F.lit(utc_micros(as_of)) - F.unix_micros(latest)).cast("double") / F.lit(3.6e9)


def data_freshness(as_of: datetime, max_hours: float = 2) -> Check:
    """Hours since the newest ``processed_at``; passes strictly below ``max_hours``."""
    metric = hours_since(as_of, F.max("processed_at"))
    label = f"{max_hours:g}"
    return Check("data_freshness", metric, lambda v: v < F.lit(float(max_hours)),
                 f"Data is fresh (< {label} hours old)", needs="processed_at")


def min_row_count(minimum: int = 10) -> Check:
    """Number of rows, repeated snapshots included; passes at ``minimum`` or more."""
    return Check("min_row_count", F.count(F.lit(1)), lambda v: v >= minimum, f"At least {minimum} rows in table")


def symbol_coverage(minimum: int = 40) -> Check:
    """Exact number of distinct non-null symbols over the whole mart."""
    return Check("symbol_coverage", F.count_distinct(F.col("symbol")), lambda v: v >= minimum,
                 f"At least {minimum} symbols in mart")


def fact_checks(metrics: DataFrame, as_of: datetime) -> list[Check]:
    """The six fact-table checks of the suite, in report order."""
    return [schema_columns(metrics), no_null_symbols(), price_range(), volume_positive(),
            data_freshness(as_of), min_row_count()]


def single_check(df: DataFrame, check: Check) -> DataFrame:
    """One check as a one-row frame of ``check, value, status, msg``."""
    return run_checks(df, [check]).drop("ordinal")


def quality_report(metrics: DataFrame, mart: DataFrame, as_of: datetime) -> DataFrame:
    """The seven-check suite report: one row.

    ``checks`` lists the six fact-table checks and the mart's symbol coverage
    in order; ``summary`` is ``<passed>/<total> checks passed``; ``status`` is
    ``PASS`` only when every check passes. ``run_time`` is ``as_of`` as ISO
    text. The fact table is scanned once for all six of its checks.
    """
    rows = run_checks(metrics, fact_checks(metrics, as_of)).unionByName(
        run_checks(mart, [symbol_coverage()], first_ordinal=6))
    entry = F.struct("ordinal", "check", "value", "status", "msg")
    summary = rows.agg(
        F.sort_array(F.collect_list(entry)).alias("_checks"),
        F.count_if(F.col("status") == "PASS").alias("_passed"),
        F.count(F.lit(1)).alias("_total"),
    )
    return summary.select(
        iso_text(ts_literal(as_of)).alias("run_time"),
        F.format_string("%d/%d checks passed", "_passed", "_total").alias("summary"),
        F.when(F.col("_passed") == F.col("_total"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.transform("_checks", lambda c: F.struct(c["check"].alias("check"), c["value"].alias("value"),
                                                  c["status"].alias("status"), c["msg"].alias("msg"))).alias("checks"),
    )


def gate_errors(nulls: Column, bad: Column, hours: Column, rounded_hours: Column, max_hours: float) -> Column:
    """The gate's error list, in order, each only when it applies."""
    return F.array_compact(F.array(
        F.when(nulls > 0, F.format_string("NULL symbols: %d", nulls)),
        F.when(bad > 0, F.format_string("Bad prices: %d", bad)),
        F.when(hours > F.lit(float(max_hours)), F.format_string("Stale data: last record %.1fh ago", rounded_hours)),
    ))


def _gate_report(counts: DataFrame, as_of: Column | None, max_hours: float, keys: list[str]) -> DataFrame:
    """Gate report columns from ``total_rows``, ``_nulls``, ``_bad`` and ``_latest``."""
    when = as_of if as_of is not None else F.col("_as_of")
    hours = (F.unix_micros(when) - F.unix_micros("_latest")).cast("double") / F.lit(3.6e9)
    with_hours = round_columns(counts.withColumn("_hours", hours), {"_hours1": (F.col("_hours"), 1)})
    errors = gate_errors(F.col("_nulls"), F.col("_bad"), F.col("_hours"), F.col("_hours1"), max_hours)
    return with_hours.select(
        *keys,
        F.col("total_rows"),
        errors.alias("errors"),
        F.when(F.size(errors) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
    )


def quality_gate(metrics: DataFrame, as_of: datetime, max_hours: float = 2,
                 low: float = 0, high: float = 100000) -> DataFrame:
    """The hourly gate: one row of ``total_rows, errors, status``.

    Errors, in order: ``NULL symbols: <n>``, ``Bad prices: <n>`` and
    ``Stale data: last record <h>h ago`` when the total elapsed hours since the
    newest ``processed_at`` exceed ``max_hours`` (shown to one decimal). An
    empty table has no staleness error. One aggregate over the table.
    """
    counts = metrics.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("symbol").isNull()).alias("_nulls"),
        F.count_if(bad_price(low, high)).alias("_bad"),
        F.max("processed_at").alias("_latest"),
    )
    return _gate_report(counts, ts_literal(as_of), max_hours, [])


def gate_history(metrics: DataFrame, runs: DataFrame, max_hours: float = 2,
                 low: float = 0, high: float = 100000, bucket: str = "hour") -> DataFrame:
    """The gate replayed at each run's ``as_of``, over rows with ``processed_at <= as_of``.

    ``runs`` has ``run_key`` and ``as_of``. Rather than joining every run with
    every earlier row, rows are summed per time bucket; each run takes the
    running totals of all earlier buckets plus the rows of its own bucket up
    to its ``as_of`` (an equi-join on the bucket). The bucket table has one
    row per bucket in the time span, whatever the data volume.
    """
    rows = metrics.select(
        F.col("processed_at").alias("_t"),
        F.when(F.col("symbol").isNull(), 1).otherwise(0).alias("_null"),
        F.when(bad_price(low, high), 1).otherwise(0).alias("_isbad"),
    ).withColumn("_b", F.date_trunc(bucket, "_t"))
    runs_b = runs.select("run_key", "as_of").withColumn("_b", F.date_trunc(bucket, "as_of"))

    per_bucket = rows.groupBy("_b").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_null").alias("_nn"), F.sum("_isbad").alias("_nb"),
        F.max("_t").alias("_mt"))
    run_buckets = runs_b.select("_b").distinct().select(
        "_b", F.lit(0).cast("long").alias("_n"), F.lit(0).cast("long").alias("_nn"),
        F.lit(0).cast("long").alias("_nb"), F.lit(None).cast("timestamp").alias("_mt"))
    buckets = per_bucket.unionByName(run_buckets).groupBy("_b").agg(
        F.sum("_n").alias("_n"), F.sum("_nn").alias("_nn"), F.sum("_nb").alias("_nb"), F.max("_mt").alias("_mt"))
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = buckets.select(
        "_b",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pn"),
        F.coalesce(F.sum("_nn").over(earlier), F.lit(0)).alias("_pnn"),
        F.coalesce(F.sum("_nb").over(earlier), F.lit(0)).alias("_pnb"),
        F.max("_mt").over(earlier).alias("_pmt"),
    )

    own = (rows.join(runs_b, on="_b", how="inner").filter(F.col("_t") <= F.col("as_of"))
           .groupBy("run_key").agg(
               F.count(F.lit(1)).alias("_on"), F.sum("_null").alias("_onn"), F.sum("_isbad").alias("_onb"),
               F.max("_t").alias("_omt")))

    joined = (runs_b.join(prefix, on="_b", how="left").join(own, on="run_key", how="left"))
    counts = joined.select(
        "run_key",
        F.col("as_of").alias("_as_of"),
        (F.col("_pn") + F.coalesce(F.col("_on"), F.lit(0))).cast("long").alias("total_rows"),
        (F.col("_pnn") + F.coalesce(F.col("_onn"), F.lit(0))).cast("long").alias("_nulls"),
        (F.col("_pnb") + F.coalesce(F.col("_onb"), F.lit(0))).cast("long").alias("_bad"),
        F.greatest(F.col("_pmt"), F.col("_omt")).alias("_latest"),
    )
    return _gate_report(counts, None, max_hours, ["run_key"])


def stale_symbols(metrics: DataFrame, universe: DataFrame, as_of: datetime, max_hours: float = 2) -> DataFrame:
    """Per active universe symbol: its newest fact row and whether it is stale.

    Columns ``symbol``, ``rows`` (fact rows of the symbol, repeated snapshots
    included), ``last_event_time``, ``last_processed_at``, ``hours_since``
    (total hours from ``last_processed_at`` to ``as_of``) and ``stale`` (no row,
    or ``hours_since`` above ``max_hours``). Fact rows are aggregated per symbol
    (map-side first); the universe is joined to that one-row-per-symbol result.
    """
    per_symbol = metrics.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("last_event_time"),
        F.max("processed_at").alias("last_processed_at"))
    active = universe.filter(F.col("active")).select("symbol").distinct()
    joined = active.join(per_symbol, on="symbol", how="left")
    hours = hours_since(as_of, F.col("last_processed_at"))
    return joined.select(
        "symbol",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        "last_event_time", "last_processed_at",
        hours.alias("hours_since"),
        (F.col("last_processed_at").isNull() | (hours > F.lit(float(max_hours)))).alias("stale"),
    )
