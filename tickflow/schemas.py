"""Fixed schemas of every relation the jobs read or write.

Schemas are applied on read, never inferred; every column is nullable.
"""

from pyspark.sql import types as T

# A quote as the quote API returns it, one poll of one symbol.
QUOTE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("last_price", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("three_month_average_volume", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("quoted_at", T.TimestampType()),
])

# A broker record of the tick topic.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# The JSON payload of one tick message.
TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
])
TICK_FIELDS = [f.name for f in TICK.fields]

# A one-minute bar of one symbol.
BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("avg_prev_close", T.DoubleType()),
    T.StructField("avg_change_pct", T.DoubleType()),
    T.StructField("total_volume", T.DoubleType()),
    T.StructField("avg_market_cap", T.DoubleType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("event_count", T.LongType()),
])
BAR_FIELDS = [f.name for f in BAR.fields]

# The stored fact table: one row per emitted bar snapshot.
METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("previous_close", T.DoubleType()),
    T.StructField("change_pct", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("market_cap", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
])
METRICS_FIELDS = [f.name for f in METRICS.fields]

# The per-symbol daily mart.
DAILY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("avg_change_pct", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("event_count", T.LongType()),
    T.StructField("last_updated", T.TimestampType()),
])
DAILY_FIELDS = [f.name for f in DAILY.fields]

# Columns of the nightly export.
EXPORT_FIELDS = ["symbol", "price", "previous_close", "change_pct", "volume",
                 "market_cap", "event_time", "source"]

# A record of a written nightly export, with the export's folder.
EXPORT_RECORD = T.StructType([T.StructField("export_key", T.StringType())] + [
    T.StructField(f, T.StringType() if f == "event_time" else METRICS[f].dataType) for f in EXPORT_FIELDS])

# One data-quality check result.
CHECK = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("msg", T.StringType()),
])

SUITE_REPORT = T.StructType([
    T.StructField("run_time", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("checks", T.ArrayType(CHECK)),
])

GATE_REPORT = T.StructType([
    T.StructField("total_rows", T.LongType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])

SYMBOL_UNIVERSE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("active", T.BooleanType()),
])

DAG_RUNS = T.StructType([
    T.StructField("run_key", T.LongType()),
    T.StructField("dag_id", T.StringType()),
    T.StructField("logical_date", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("state", T.StringType()),
    T.StructField("run_type", T.StringType()),
])
