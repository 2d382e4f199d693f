"""Running "as of" aggregates over a time order, without a single global sort.

A running maximum over a whole feed in time order is, written naively, one
window with no partition: every row passes through one task. Here the time
axis is cut into buckets. Within a bucket a partitioned window gives the
running value; across buckets a small summary (one row per bucket, bounded
by the time span, not by the data) gives the prefix of all earlier buckets,
itself computed per day plus a prefix over days. The three parts are joined
back on their bucket keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_US_PER_DAY = 86_400_000_000


def prior_max(df: DataFrame, order_col: str, value_col: str, out: str,
              bucket_us: int = 1_000_000) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` over rows with a strictly smaller ``order_col``.

    ``order_col`` is a timestamp; rows with equal ``order_col`` do not see each
    other. Null when no earlier row exists. ``bucket_us`` is the width of the
    fine buckets (one second by default).
    """
    o = F.unix_micros(F.col(order_col))
    base = df.withColumn("_o_us", o).withColumn("_bucket", F.floor(F.col("_o_us") / F.lit(bucket_us)).cast("long"))
    base = base.withColumn("_day", F.floor(F.col("_bucket") * F.lit(bucket_us) / F.lit(_US_PER_DAY)).cast("long"))

    # 1. inside a bucket: rows strictly earlier in the same bucket
    inner = Window.partitionBy("_bucket").orderBy("_o_us").rangeBetween(Window.unboundedPreceding, -1)
    base = base.withColumn("_m_in", F.max(value_col).over(inner))

    # 2. earlier buckets of the same day
    buckets = base.groupBy("_bucket", "_day").agg(F.max(value_col).alias("_bmax"))
    same_day = Window.partitionBy("_day").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_m_day", F.max("_bmax").over(same_day))

    # 3. earlier days: one row per day, so the unpartitioned window is tiny
    days = buckets.groupBy("_day").agg(F.max("_bmax").alias("_dmax"))
    earlier = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_m_days", F.max("_dmax").over(earlier)).select("_day", "_m_days")

    joined = (base.join(buckets.select("_bucket", "_m_day"), on="_bucket", how="left")
              .join(days, on="_day", how="left"))
    result = joined.withColumn(out, F.greatest("_m_in", "_m_day", "_m_days"))
    return result.drop("_o_us", "_bucket", "_day", "_m_in", "_m_day", "_m_days")


def as_of(rows: DataFrame, history: DataFrame, key: str, time: str, history_time: str, values: list[str], bucket: str = "hour") -> DataFrame:
    """``rows`` with the ``values`` of their key's latest ``history`` row at or before their ``time``.

    ``history`` has at most one row for each key and time. ``values`` are null where
    no earlier row exists. Both sides are cut into buckets of time, so that a busy key
    is spread over many tasks; each bucket begins with the last row of those before
    it, which comes from a summary with one row for each key and bucket.
    """
    both = F.struct(history_time, *values)
    of = lambda c: F.date_trunc(bucket, F.col(c)).alias("_bucket")
    past = history.filter(F.col(key).isNotNull() & F.col(history_time).isNotNull()).select(F.col(key), F.col(history_time).alias("_time"), of(history_time), both.alias("_past"))
    now = rows.select(F.col(key), F.col(time).alias("_time"), of(time), F.struct(*rows.columns).alias("_row"))
    # The last history row of each bucket, carried on to the next ones that need it.
    ends = past.groupBy(key, "_bucket").agg(F.max_by("_past", "_time").alias("_last"))
    needed = now.select(key, "_bucket").distinct().withColumn("_last", F.lit(None).cast(ends.schema["_last"].dataType))
    order = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = ends.unionByName(needed).groupBy(key, "_bucket").agg(F.first("_last", ignorenulls=True).alias("_last"))
    carried = buckets.withColumn("_past", F.last("_last", ignorenulls=True).over(order)).filter(F.col("_past").isNotNull()).select(key, F.lit(None).cast("timestamp").alias("_time"), "_bucket", "_past")
    # History rows come first among equal times, carried ones first of all.
    joined = past.unionByName(carried).withColumn("_row", F.lit(None).cast(now.schema["_row"].dataType)).unionByName(now.withColumn("_past", F.lit(None).cast(past.schema["_past"].dataType)))
    until = Window.partitionBy(key, "_bucket").orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = joined.withColumn("_past", F.last("_past", ignorenulls=True).over(until)).filter(F.col("_row").isNotNull())
    return found.select("_row.*", *[F.col(f"_past.{c}").alias(c) for c in [history_time, *values]])
