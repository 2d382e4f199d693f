"""Ticks to one-minute bars, and bars to fact-table rows.

The same functions serve batch and Structured Streaming: a streaming input
gives a stateful windowed aggregate whose state is bounded by the watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import ExactMean, add_mean_inputs, finish_means, mean_partials
from tickflow.schemas import BAR_FIELDS, METRICS_FIELDS


def bar_means() -> list[ExactMean]:
    """The five bar measures: exact means rounded half away from zero."""
    return [
        ExactMean("avg_price", F.col("price"), 2),
        ExactMean("avg_prev_close", F.col("previous_close"), 2),
        ExactMean("avg_change_pct", F.col("change_pct"), 4),
        ExactMean("total_volume", F.col("volume"), 0, integral=True),
        ExactMean("avg_market_cap", F.col("market_cap"), 0, integral=True),
    ]


def window_bars(ticks: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Aggregate ticks per (tumbling event-time window, symbol).

    Returns the nested ``window`` struct with the aggregated mean parts and
    ``event_count`` (all ticks of the group, nulls included). Rows without an
    event time join no window; a null symbol is its own group. Only mergeable
    sums and counts are aggregated, so the shuffle carries one partial row per
    key and map task, and a stream keeps the same small state.
    """
    means = bar_means()
    prepared = add_mean_inputs(ticks.filter(F.col("event_time").isNotNull()), means)
    return (prepared.groupBy(F.window("event_time", duration).alias("window"), F.col("symbol"))
            .agg(*mean_partials(means), F.count(F.lit(1)).alias("event_count")))


def flatten_bars(windowed: DataFrame) -> DataFrame:
    """Round the means, unnest the window and fix the bar column order."""
    done = finish_means(windowed, bar_means())
    return done.select(
        "symbol", "avg_price", "avg_prev_close", "avg_change_pct", "total_volume", "avg_market_cap",
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "event_count",
    ).select(*BAR_FIELDS)


def minute_bars(ticks: DataFrame, duration: str = "1 minute") -> DataFrame:
    """One-minute bars per symbol from parsed ticks.

    ``avg_price`` and ``avg_prev_close`` to 2 places, ``avg_change_pct`` to 4,
    ``total_volume`` (the mean volume, as the feed's volume is a three-month
    average) and ``avg_market_cap`` to 0; NaN counts as null, a mean over no
    values is null. Windows are ``[start, start + 1 minute)`` on whole UTC
    minutes.
    """
    return flatten_bars(window_bars(ticks, duration))


def _zero_as_null(c: Column, enabled: bool) -> Column:
    return F.when(c != 0, c) if enabled else c


def metric_id(epoch_id: Column | int) -> Column:
    """A unique id of a bar row: its epoch, one of 32,768 buckets and its place there.

    Places follow window start and symbol, which no two bars of an epoch share,
    so the same epoch written again gets the same ids and a replay replaces rows
    instead of adding new ones. An epoch may hold about 30 billion bars; one with a
    full bucket fails instead of repeating an id.
    """
    epoch = epoch_id if isinstance(epoch_id, Column) else F.lit(int(epoch_id))
    bucket = F.pmod(F.xxhash64("window_start", "symbol"), F.lit(1 << 15))
    group = [epoch_id, bucket] if isinstance(epoch_id, Column) else [bucket]
    place = F.row_number().over(Window.partitionBy(*group).orderBy("window_start", "symbol")) - 1
    whole = F.shiftleft(epoch.cast("long"), 35) + F.shiftleft(bucket, 20) + place
    return F.when(place < 1 << 20, whole).otherwise(F.raise_error(F.lit("more bars in one epoch than it has ids for")).cast("long"))


def to_metrics(bars: DataFrame, processed_at: Column, epoch_id: Column | int = 0,
               zero_as_null: bool = True) -> DataFrame:
    """Fact rows of bars, as the store keeps them.

    The five measures are renamed, volume and market cap cast to bigint, and
    each zero stored as null (``zero_as_null``); ``event_time`` is the window
    start and ``source`` is ``spark_stream``.
    """
    z = zero_as_null
    volume = F.col("total_volume").try_cast("long")
    cap = F.col("avg_market_cap").try_cast("long")
    return bars.select(
        metric_id(epoch_id).alias("id"),
        F.col("symbol"),
        _zero_as_null(F.col("avg_price"), z).alias("price"),
        _zero_as_null(F.col("avg_prev_close"), z).alias("previous_close"),
        _zero_as_null(F.col("avg_change_pct"), z).alias("change_pct"),
        _zero_as_null(volume, z).alias("volume"),
        _zero_as_null(cap, z).alias("market_cap"),
        F.col("window_start").alias("event_time"),
        processed_at.cast("timestamp").alias("processed_at"),
        F.lit("spark_stream").alias("source"),
    ).select(*METRICS_FIELDS)


def corrected_bars(ticks: DataFrame, duration: str = "1 minute") -> DataFrame:
    """Bars over all ticks, however late, with each broker record counted once.

    ``ticks`` carry their record's ``topic``, ``partition`` and ``offset``. A
    stream drops ticks that arrive after their window has closed and counts a
    redelivered record again; these bars do neither. Copies of a record hold the
    same tick, so its symbol and time can be keys beside the record's identity: only
    numbers are left to carry, and Spark hashes the topic instead of sorting it.
    """
    measures = ["price", "previous_close", "change_pct", "volume", "market_cap"]
    once = (ticks.filter(F.col("event_time").isNotNull()).groupBy("topic", "partition", "offset", "symbol", "event_time")
            .agg(*[F.first(c).alias(c) for c in measures]))
    return minute_bars(once, duration)
