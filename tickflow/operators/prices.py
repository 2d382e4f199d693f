"""Prices over time: ticks beside the polls they came from, a price for every session minute, and implausible prices."""

from __future__ import annotations

from bisect import bisect_left, insort
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numeric import finite
from tickflow.operators.models import SESSION_CLOSE_MINUTE, SESSION_OPEN_MINUTE, latest_snapshots
from tickflow.operators.ticks import broadcast_if_small
from tickflow.operators.timeline import as_of

RECORD = ["topic", "partition", "offset"]


def quote_at_tick(ticks: DataFrame, polls: DataFrame) -> DataFrame:
    """Each tick beside its symbol's latest poll with a price at that time, to audit what was published.

    ``ticks`` carry their record's identity; a record delivered again counts once.
    Ticks without a symbol or event time are left out, those without a price stay.
    Of several polls of one time, the greatest price counts.
    """
    records = ticks.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull()).select(*RECORD, "symbol", "event_time", "price").dropDuplicates(RECORD)
    quotes = polls.filter(F.col("last_price").isNotNull() & ~F.isnan("last_price")).groupBy("symbol", "quoted_at").agg(F.max("last_price").alias("last_price"))
    return as_of(records, quotes, "symbol", "event_time", "quoted_at", ["last_price"])


def session_minutes(universe: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Every active symbol with every minute of the trading sessions, Monday to Friday."""
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    minutes = F.explode(F.sequence(F.lit(SESSION_OPEN_MINUTE), F.lit(SESSION_CLOSE_MINUTE - 1))).alias("m")
    return (universe.filter(F.col("active") & F.col("symbol").isNotNull()).select("symbol").distinct().select("symbol", days)
            .filter(F.weekday("day") < 5).select("symbol", "day", minutes)
            .select("symbol", (F.col("day").cast("timestamp") + F.make_dt_interval(mins=F.col("m"))).alias("minute")))


def filled_minutes(ticks: DataFrame, universe: DataFrame, first_day: date, last_day: date, max_price: float = 100000) -> DataFrame:
    """A price for each active symbol and session minute: the latest one before the minute's end, however old.

    Only ticks with a price above 0 and up to ``max_price`` count, and no simulated ones. A symbol
    has no rows before its first such tick. ``ticks`` counts the minute's own records,
    each once. Of ticks with one event time, the one that reached the broker last
    counts. Ticks are reduced to their minute's last one before any sorting.
    """
    grid = session_minutes(universe, first_day, last_day)
    usable = ticks.filter(F.col("event_time").isNotNull() & (F.col("price") > 0) & (F.col("price") <= max_price) & ~F.col("source").eqNullSafe("simulated"))
    usable = usable.join(broadcast_if_small(universe.filter("active").select("symbol").distinct()), "symbol", "left_semi").dropDuplicates(RECORD)
    last = F.max(F.struct("event_time", "kafka_ts", *RECORD, "price"))
    minutes = (usable.groupBy("symbol", F.date_trunc("minute", "event_time").alias("priced_minute")).agg(last.alias("last"), F.count("*").alias("ticks"))
               .select("symbol", "priced_minute", F.col("last.price").alias("price"), F.col("last.event_time").alias("price_time"), "ticks"))
    found = as_of(grid, minutes, "symbol", "minute", "priced_minute", ["price", "price_time", "ticks"], bucket="day").filter(F.col("priced_minute").isNotNull())
    return found.select("symbol", "minute", "price", "price_time", F.when(F.col("priced_minute") == F.col("minute"), F.col("ticks")).otherwise(0).alias("ticks"))


def price_outliers(metrics: DataFrame, days: int = 7, least_history: int = 20, reach: float = 3.0) -> DataFrame:
    """Stored bars whose price lies far outside what their symbol cost in the ``days`` before.

    The limits are the quartiles of those days' prices, widened by ``reach`` times
    their distance. A bar needs ``least_history`` earlier ones to be judged, and a price
    on a limit, but for rounding, is no outlier. Only the latest snapshot of a minute
    counts; bars without a symbol or a finite price take no part.

    Each bar goes to its own stretch of ``days`` and, as history, to the next one. So a
    task gathers two stretches of one symbol, however long the table is, and
    keeps their prices sorted while it moves along.
    """
    span = days * 86_400_000_000

    def judged(bars: pd.DataFrame) -> pd.DataFrame:
        # Defined here, so that workers get it with the job and need not import this library.
        bars = bars.sort_values("at", ignore_index=True)
        at, prices, own = bars["at"].tolist(), bars["price"].tolist(), bars["own"].tolist()
        history, oldest, found = [], 0, []
        for k, price in enumerate(prices):
            while at[oldest] < at[k] - span:
                del history[bisect_left(history, prices[oldest])]
                oldest += 1
            if own[k] and len(history) >= least_history:
                quartiles = []
                for q in (0.25, 0.75):
                    place = q * (len(history) - 1)
                    low = int(place)
                    quartiles.append(history[low] + (place - low) * (history[low + 1] - history[low]))
                width = reach * (quartiles[1] - quartiles[0])
                limits = quartiles[0] - width, quartiles[1] + width
                if not limits[0] <= price <= limits[1] and all(abs(price - x) > 1e-9 * max(abs(price), abs(x)) for x in limits):
                    found.append((k, *limits))
            insort(history, price)
        out = bars.loc[[k for k, _, _ in found], ["id", "symbol", "at", "price"]]
        return out.assign(low_limit=[x for _, x, _ in found], high_limit=[x for _, _, x in found])

    bars = latest_snapshots(metrics).filter(F.col("symbol").isNotNull() & finite(F.col("price"))).select("id", "symbol", "price", F.unix_micros("event_time").alias("at"))
    start = F.col("at") - F.pmod("at", F.lit(span))
    dealt = bars.select("*", F.explode(F.array(start, start + span)).alias("stretch")).withColumn("own", F.col("stretch") <= F.col("at"))
    found = dealt.groupBy("symbol", "stretch").applyInPandas(judged, "id long, symbol string, at long, price double, low_limit double, high_limit double")
    return found.select("id", "symbol", F.timestamp_micros("at").alias("event_time"), "price", "low_limit", "high_limit")
