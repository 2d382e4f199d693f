"""Models over the fact table: staging, the daily mart, exports and compaction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numeric import ExactMean, add_mean_inputs, exact_mean_aggregate, finish_means, mean_partials, nan_to_null, round_decimal_text
from tickflow.functions.text import iso_text, partition_key, ts_literal
from tickflow.schemas import DAILY_FIELDS, EXPORT_FIELDS, METRICS_FIELDS

STAGING_VIEW = "stg_stock_metrics"


def clean_metrics(metrics: DataFrame) -> DataFrame:
    """Fact rows with both a price and a symbol (empty text is a symbol)."""
    return metrics.filter(F.col("price").isNotNull() & F.col("symbol").isNotNull()).select(*METRICS_FIELDS)


def with_direction(metrics: DataFrame) -> DataFrame:
    """``up`` for a positive change, ``down`` for a negative one, else ``flat``.

    A null change is ``flat``; NaN compares greater than every number, so it
    is ``up``.
    """
    c = F.col("change_pct")
    return metrics.withColumn("direction", F.when(c > 0, "up").when(c < 0, "down").otherwise("flat"))


def staged_metrics(metrics: DataFrame) -> DataFrame:
    """The staging model: cleaned fact rows with their direction."""
    return with_direction(clean_metrics(metrics))


def staging_view(metrics: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Register the staging model as a temp view that SQL can query; return it."""
    staged_metrics(metrics).createOrReplaceTempView(name)
    return metrics.sparkSession.table(name)


def daily_means() -> list[ExactMean]:
    return [
        ExactMean("avg_price", F.col("price"), 2),
        ExactMean("avg_change_pct", F.col("change_pct"), 4),
    ]


def symbol_daily(staged: DataFrame) -> DataFrame:
    """Per (symbol, UTC day of ``event_time``): the daily mart rows.

    Mean, greatest and least price (2 places), mean change (4 places), summed
    volume, row count and the latest ``processed_at``. Every stored snapshot
    counts; means are unweighted and exact, NaN counts as null. The aggregate
    is made of mergeable parts, so a hot symbol is combined map-side before
    the shuffle.
    """
    keyed = staged.withColumn("trade_date", F.date_trunc("day", F.col("event_time")))
    agg = exact_mean_aggregate(
        keyed, ["symbol", "trade_date"], daily_means(),
        [
            F.max(nan_to_null(F.col("price"))).alias("_high"),
            F.min(nan_to_null(F.col("price"))).alias("_low"),
            F.sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("event_count"),
            F.max("processed_at").alias("last_updated"),
        ],
    )
    rounded = agg.withColumns({"high_price": round_decimal_text(F.col("_high"), 2),
                               "low_price": round_decimal_text(F.col("_low"), 2)})
    return rounded.select(*DAILY_FIELDS)


def order_daily(mart: DataFrame) -> DataFrame:
    """Newest day first, then symbol (nulls as a PostgreSQL ``ORDER BY`` puts them)."""
    return mart.orderBy(F.col("trade_date").desc_nulls_first(), F.col("symbol").asc_nulls_last())


def daily_mart(metrics: DataFrame) -> DataFrame:
    """Fact table to ordered daily mart: staging, roll-up and order in one plan."""
    return order_daily(symbol_daily(staged_metrics(metrics)))


def recent_metrics(metrics: DataFrame, as_of: datetime, hours: int = 24) -> DataFrame:
    """Fact rows processed at or after ``as_of - hours``, with the export columns.

    No upper bound; null prices and symbols are kept. The cut-off is a
    literal, so it reaches the Parquet scan as a pushed filter.
    """
    cutoff = as_of - timedelta(hours=hours)
    return metrics.filter(F.col("processed_at") >= ts_literal(cutoff)).select(*EXPORT_FIELDS)


def order_export(metrics: DataFrame) -> DataFrame:
    """Ascending event time with nulls last, then symbol."""
    return metrics.orderBy(F.col("event_time").asc_nulls_last(), F.col("symbol").asc_nulls_last())


def export_records(metrics: DataFrame, *keep: str) -> DataFrame:
    """Export rows with ``event_time`` as zone-less ISO text, and the columns named in ``keep``."""
    return metrics.select(*keep, *[iso_text(F.col(c)).alias(c) if c == "event_time" else F.col(c) for c in EXPORT_FIELDS])


def latest_snapshots(metrics: DataFrame, keys: tuple[str, ...] = ("symbol", "event_time")) -> DataFrame:
    """The latest stored snapshot per key: greatest ``processed_at``, then greatest ``id``.

    A null key is its own group. ``max_by`` is a mergeable aggregate, so each
    map task sends one candidate per key through the shuffle.
    """
    cols = metrics.columns
    row = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(F.col("processed_at"), F.col("id"))
    return metrics.groupBy(*keys).agg(F.max_by(row, rank).alias("_row")).select("_row.*").select(*cols)


def merge_latest(stored: DataFrame, updates: DataFrame,
                 keys: tuple[str, ...] = ("symbol", "event_time")) -> DataFrame:
    """Upsert ``updates`` into a table keyed by ``keys``: per key the newest row wins.

    "Newest" is the greatest ``processed_at``, then the greatest ``id``, so the
    result equals :func:`latest_snapshots` over both inputs together.
    """
    cols = stored.columns
    return latest_snapshots(stored.select(*cols).unionByName(updates.select(*cols)), keys)


def touched_days(metrics: DataFrame) -> DataFrame:
    """Distinct (symbol, trade_date) keys of staged fact rows."""
    return (clean_metrics(metrics)
            .select("symbol", F.date_trunc("day", F.col("event_time")).alias("trade_date"))
            .distinct())


def merge_daily(stored: DataFrame, metrics: DataFrame, changed: DataFrame) -> DataFrame:
    """Upsert the symbol-days touched by ``changed`` rows into a stored mart.

    Touched keys are recomputed from every fact row of those keys (a semi join
    on the keys), untouched mart rows are kept as they were. The first and last
    touched day limit the scan of the fact table.
    """
    keys = touched_days(changed)
    first, last = keys.agg(F.min(F.unix_micros("trade_date")), F.max(F.unix_micros("trade_date"))).first()
    if first is None:  # nothing that a day's row could change
        return stored.select(*DAILY_FIELDS)
    span = metrics.filter(F.col("event_time").between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last + 86_400_000_000 - 1))))
    staged = staged_metrics(span).withColumn("_day", F.date_trunc("day", F.col("event_time")))
    affected = (staged.join(keys.withColumnRenamed("trade_date", "_day"), on=["symbol", "_day"], how="left_semi")
                .drop("_day"))
    fresh = symbol_daily(affected)
    kept = stored.join(keys, on=["symbol", "trade_date"], how="left_anti")
    return kept.select(*DAILY_FIELDS).unionByName(fresh.select(*DAILY_FIELDS))


SESSION_OPEN_MINUTE = 13 * 60 + 30   # 13:30 UTC
SESSION_CLOSE_MINUTE = 20 * 60       # 20:00 UTC


def session_gaps(metrics: DataFrame, universe: DataFrame, open_minute: int = SESSION_OPEN_MINUTE,
                 close_minute: int = SESSION_CLOSE_MINUTE) -> DataFrame:
    """The :func:`session_days` of all symbols :func:`with_silent_days`; store the first where the fact table is large."""
    return with_silent_days(session_days(metrics, open_minute, close_minute), universe, open_minute, close_minute)


def session_days(metrics: DataFrame, open_minute: int = SESSION_OPEN_MINUTE, close_minute: int = SESSION_CLOSE_MINUTE) -> DataFrame:
    """Per (symbol, UTC day): session minutes with a stored bar and the longest run without one.

    The session is ``[open_minute, close_minute)`` minutes after midnight UTC
    (13:30 to 20:00 by default, 390 minutes). Only fact rows with a symbol and
    an event time inside the session count; repeated snapshots of a minute
    count once. ``longest_gap_minutes`` includes the stretches before the first
    and after the last bar of the session. Windows are partitioned by
    (symbol, day), so no partition exceeds one session's minutes.
    """
    minute_of_day = F.hour("event_time") * 60 + F.minute("event_time")
    minutes = (metrics.filter(F.col("symbol").isNotNull())
               .select("symbol", F.date_trunc("day", "event_time").alias("trade_date"),
                       minute_of_day.alias("_m"))
               .filter((F.col("_m") >= open_minute) & (F.col("_m") < close_minute))
               .distinct())
    w = Window.partitionBy("symbol", "trade_date").orderBy("_m")
    gaps = minutes.withColumn("_gap", F.col("_m") - F.coalesce(F.lag("_m").over(w), F.lit(open_minute - 1)) - 1)
    per_day = gaps.groupBy("symbol", "trade_date").agg(
        F.count(F.lit(1)).alias("bar_minutes"),
        F.max("_gap").alias("_inner"),
        F.min("_m").alias("_first"),
        F.max("_m").alias("_last"),
    )
    tail = F.lit(close_minute - 1) - F.col("_last")
    return per_day.select(
        "symbol", "trade_date", "bar_minutes",
        (F.lit(close_minute - open_minute) - F.col("bar_minutes")).alias("missing_minutes"),
        F.greatest(F.col("_inner"), tail).cast("long").alias("longest_gap_minutes"),
        (F.col("trade_date") + F.make_dt_interval(mins=F.col("_first"))).alias("first_bar"),
        (F.col("trade_date") + F.make_dt_interval(mins=F.col("_last"))).alias("last_bar"),
    )


def with_silent_days(found: DataFrame, universe: DataFrame, open_minute: int = SESSION_OPEN_MINUTE, close_minute: int = SESSION_CLOSE_MINUTE) -> DataFrame:
    """``found`` session days and, where any symbol has one, those of active symbols without a bar, with the whole session missing."""
    first, last = found.agg(F.min(F.to_date("trade_date")), F.max(F.to_date("trade_date"))).first()
    if first is None:
        return found
    session = F.lit(close_minute - open_minute)
    days = F.explode(F.sequence(F.lit(first), F.lit(last)).cast("array<timestamp>")).alias("trade_date")
    silent = (universe.filter(F.col("active") & F.col("symbol").isNotNull()).select("symbol").distinct().select("symbol", days)
              .join(found.select("trade_date").distinct(), "trade_date", "left_semi")
              .join(found, ["symbol", "trade_date"], "left_anti")
              .select("symbol", "trade_date", F.lit(0).cast("long").alias("bar_minutes"), session.cast("long").alias("missing_minutes"),
                      session.cast("long").alias("longest_gap_minutes"), F.lit(None).cast("timestamp").alias("first_bar"), F.lit(None).cast("timestamp").alias("last_bar")))
    return found.unionByName(silent)


def reconcile_exports(records: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per nightly export: written records against the fact rows that belong to it.

    A fact row belongs to the export of the first 01:00 UTC after its
    ``processed_at``. ``missing_rows`` counts fact rows without a record of
    their own with equal fields (null equals null, NaN equals NaN), so a record
    written twice doesn't hide a lost one. ``status`` is ``failed`` without any
    record, ``partial`` with missing rows, else ``complete``.
    """
    run_day = F.date_trunc("day", F.col("processed_at") + F.expr("INTERVAL 23 HOURS"))
    due = export_records(metrics.filter(F.col("processed_at").isNotNull()).select(*EXPORT_FIELDS, run_day.alias("_run")), "_run")
    due = due.select(partition_key("processed", F.col("_run")).alias("export_key"), *EXPORT_FIELDS, F.lit(0).alias("_written"), F.lit(1).alias("_due"))
    written = records.filter(F.col("export_key").isNotNull()).select("export_key", *EXPORT_FIELDS, F.lit(1).alias("_written"), F.lit(0).alias("_due"))
    equal = written.unionByName(due).groupBy("export_key", *EXPORT_FIELDS).agg(F.sum("_written").alias("w"), F.sum("_due").alias("d"))
    counts = equal.groupBy("export_key").agg(F.sum("w").alias("exported_rows"), F.sum("d").alias("fact_rows"), F.sum(F.greatest(F.col("d") - F.col("w"), F.lit(0))).alias("missing_rows"))
    return counts.withColumn("status", F.when(F.col("exported_rows") == 0, "failed").when(F.col("missing_rows") > 0, "partial").otherwise("complete"))


def sector_daily(mart: DataFrame, universe: DataFrame) -> DataFrame:
    """Per sector and day: symbols in the daily mart, how many rose and fell, and their mean change.

    Only active symbols of the universe count, matched as exact text. The mean
    is unweighted, exact and rounded to 4 places; null changes are left out.
    """
    sectors = universe.filter(F.col("active") & F.col("symbol").isNotNull()).select("symbol", "sector").distinct()
    change = F.col("avg_change_pct")
    report = exact_mean_aggregate(mart.select("symbol", "trade_date", change.alias("_change")).join(sectors, "symbol"), ["sector", "trade_date"], [ExactMean("avg_change_pct", F.col("_change"), 4)],
                                  [F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("_change") > 0).alias("advancers"), F.count_if(F.col("_change") < 0).alias("decliners")])
    return report.select("sector", "trade_date", "symbols", "advancers", "decliners", "avg_change_pct")


def sector_rollup(metrics: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars, risers, fallers and their mean change for each sector's days and months, each sector and all sectors, in one pass.

    Counts the latest snapshot of each minute of active symbols. The means are exact at
    every level, not means of means, and rounded to 4 places; null changes are left
    out. ``period_start`` is null for levels without a period, ``sector`` for the total.
    """
    sectors = universe.filter(F.col("active") & F.col("symbol").isNotNull()).select("symbol", "sector").distinct()
    bars = latest_snapshots(metrics.filter(F.col("symbol").isNotNull())).join(sectors, "symbol")
    means = [ExactMean("avg_change_pct", F.col("change_pct"), 4)]
    periods = {p: F.date_trunc(p, "event_time") for p in ("month", "day")}
    change = nan_to_null(F.col("change_pct"))
    levels = (add_mean_inputs(bars.withColumns(periods), means).rollup("sector", "month", "day")
              .agg(*mean_partials(means), F.grouping_id().alias("_id"), F.count("*").alias("bars"), F.count_if(change > 0).alias("risers"), F.count_if(change < 0).alias("fallers")))
    level = F.when(F.col("_id") == 0, "day").when(F.col("_id") == 1, "month").when(F.col("_id") == 3, "sector").otherwise("total")
    return finish_means(levels, means).select(level.alias("level"), "sector", F.coalesce("day", "month").alias("period_start"), "bars", "risers", "fallers", "avg_change_pct")
