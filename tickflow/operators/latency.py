"""How long ticks take from quote to broker, from one small summary for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a day's quantile sketch. Ranks are then off by about 0.1 % at most, and a sketch stays below 150 KB.
SKETCH_SIZE = 4096


def latency_summary(ticks: DataFrame) -> DataFrame:
    """Number of ticks and a sketch of their delays for each UTC day of event time.

    A delay is broker time minus event time in seconds, and negative where the quote's
    clock ran ahead. ``ticks`` carry their record's identity; a record delivered again
    counts once. Ticks without one of the two times take no part.
    """
    delay = (F.unix_micros("kafka_ts") - F.unix_micros("event_time")) / F.lit(1e6)
    once = ticks.dropDuplicates(["topic", "partition", "offset"]).select(F.to_date("event_time").alias("day"), delay.alias("delay")).filter(F.col("delay").isNotNull())
    return once.groupBy("day").agg(F.count("*").alias("ticks"), F.kll_sketch_agg_double("delay", SKETCH_SIZE).alias("delays"))


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("ticks").alias("ticks"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))


def add_latency(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The ``stored`` summary with that of new records added, also those of days long past; no old tick is read again."""
    return _merged(stored.unionByName(fresh), "day")


def latency_report(summaries: DataFrame) -> DataFrame:
    """Ticks and the median, 95th and 99th percentile of their delay for each day and each week from Monday."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "day").alias("period_start")) for p in ("day", "week")])
    merged = _merged(summaries.select("ticks", "delays", F.inline(periods)), "period", "period_start")
    quantile = lambda q: F.kll_sketch_get_quantile_double("delays", F.lit(q))
    return merged.select("period", "period_start", "ticks", quantile(0.5).alias("median_seconds"), quantile(0.95).alias("p95_seconds"), quantile(0.99).alias("p99_seconds"))
