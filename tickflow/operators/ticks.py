"""Quotes to ticks, broker records to parsed ticks, and checks on the tick feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.functions.numeric import finite, round_columns
from tickflow.functions.text import iso_text
from tickflow.operators.timeline import prior_max
from tickflow.schemas import TICK, TICK_FIELDS

# Universe tables at most this many rows are broadcast to the join.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The count runs on the (small, static) side only. A larger side is left to
    the planner, which then shuffles both sides of the join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def change_pct(df: DataFrame, price: str = "price", previous_close: str = "previous_close",
               out: str = "change_pct") -> DataFrame:
    """``(price - previous_close) / previous_close * 100`` rounded to 4 places.

    Computed in double arithmetic from the already rounded prices, then rounded
    half away from zero on the exact value. Null when either input is null or
    not finite, or when ``previous_close`` is 0.
    """
    p, q = F.col(price), F.col(previous_close)
    raw = F.when(finite(p) & finite(q) & (q != 0), ((p - q) / q) * F.lit(100.0))
    return round_columns(df, {out: (raw, 4)})


def _whole_or_zero(x: Column) -> Column:
    """Truncate toward zero to a bigint; null or NaN become 0, out-of-range null."""
    return (F.when(x.isNull() | F.isnan(x), F.lit(0).cast("long"))
            .otherwise(x.try_cast("long")))


def normalize_quotes(quotes: DataFrame) -> DataFrame:
    """Turn quote polls into ticks.

    Prices are rounded to cents (half away from zero on the exact double), the
    change percent is derived from the rounded prices, volume and market cap
    are truncated to integers with missing values as 0, ``timestamp`` is the
    poll time as zone-less ISO text and ``source`` is ``live``. A missing or
    NaN price stays null: no value is invented.
    """
    rounded = round_columns(quotes, {
        "price": (F.col("last_price"), 2),
        "previous_close": (F.col("previous_close"), 2),
    }).select(
        F.col("symbol"),
        F.col("price"),
        F.col("previous_close").alias("previous_close"),
        _whole_or_zero(F.col("three_month_average_volume")).alias("volume"),
        _whole_or_zero(F.col("market_cap")).alias("market_cap"),
        iso_text(F.col("quoted_at")).alias("timestamp"),
        F.lit("live").alias("source"),
    )
    return change_pct(rounded).select(*TICK_FIELDS)


def restrict_to_universe(quotes: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the quotes whose symbol exactly equals an active universe symbol.

    A left-semi join: every quote appears at most once however the universe
    repeats a symbol. Matching is exact text (case, spaces, Unicode). The
    universe side is broadcast after a size check.
    """
    active = universe.filter(F.col("active")).select("symbol").filter(F.col("symbol").isNotNull())
    return quotes.join(broadcast_if_small(active), on="symbol", how="left_semi")


def with_event_time(ticks: DataFrame, source: str = "timestamp", out: str = "event_time") -> DataFrame:
    """Event time from the payload's text timestamp, not from the broker.

    Zone-less text is UTC (the session zone is pinned to UTC), ``Z`` and
    offsets are honoured, and unparsable text gives null, so the row joins no
    window instead of failing the query.
    """
    # Text with a time alone would be cast to that time today.
    dated = F.col(source).cast("string").rlike(r"^\s*\d{4}-\d{1,2}-\d{1,2}")
    return ticks.withColumn(out, F.when(dated, F.col(source).try_cast("timestamp")))


_RECORD = T.ArrayType(TICK)
# The parser turns any JSON value of a text field into text. Only text of this form can come from a number, a word, an object or a list.
_MAYBE_NOT_TEXT = r'^\s*(?:[\[{"]|(?:[-+]?(?:[\d.][\d.eE+-]*|NaN|INF|Infinity)|true|false)\s*$)'
# JSON proper has no such words. In its place, 0 keeps the type of every text.
_BARE_WORD = r"[-+]?\b(?:NaN|INF|Infinity)\b"


def _is_text(name: str) -> Column:
    """Whether the record in ``_json`` holds text in the field ``name``."""
    record = F.try_parse_json(F.regexp_replace("_json", _BARE_WORD, "0"))
    # A record with repeated keys can't be looked up; the last one counts.
    last = F.regexp_extract("_json", rf'(?s).*(?<!\\)"{name}"\s*:\s*(.)', 1)
    return F.coalesce(F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant")) == "STRING", last == '"')


def _field(name: str, type_: T.DataType) -> Column:
    """One field of the parsed record in ``_tick``; null where the JSON holds another type.

    Only values that could come from another type are looked up in the record again.
    """
    value = F.col("_tick")[name]
    if type_ == T.StringType():
        # A branch of its own, as Spark may compute all parts of a first condition for every row.
        return F.when(value.isNull() | ~value.rlike(_MAYBE_NOT_TEXT), value).when(_is_text(name), value).alias(name)
    if type_ == T.DoubleType():
        # The parser takes the text "NaN" for the bare word.
        quoted = F.isnan(value) | (F.abs(value) == float("inf"))
        return F.when(~quoted | ~F.col("_json").rlike(rf'(?<!\\)"{name}"\s*:\s*"'), value).alias(name)
    return value.alias(name)


def parse_ticks(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode each record's UTF-8 JSON value against the fixed tick schema.

    Missing, null or wrongly typed fields become null, unknown fields are
    ignored, and a value that is null, empty or anything but one JSON object
    gives every field null. The broker time is kept as ``kafka_ts``;
    ``event_time`` comes from the payload. ``keep`` names envelope columns to
    carry along (e.g. offsets).
    """
    text = F.col("value").cast("string")
    # Few records have white space around the object, so few need the patterns.
    braced = (text.startswith("{") | text.rlike(r"^\s*\{")) & (text.endswith("}") | text.rlike(r"\}\s*$"))
    # As the only element of a list, the object can't be followed by anything else.
    data = F.when(braced, F.from_json(F.concat(F.lit("["), text, F.lit("]")), _RECORD, {"allowSingleQuotes": "false"}))
    # Behind a generator the record is parsed once, also when a later filter uses its fields.
    parsed = envelopes.select(*keep, F.col("timestamp").alias("kafka_ts"), text.alias("_json"), F.explode(F.array(data)).alias("_ticks"))
    # A column of its own keeps the generated code of the fields short enough for the JVM to compile.
    single = parsed.select(*keep, "kafka_ts", "_json", F.when(F.size("_ticks") == 1, F.get("_ticks", F.lit(0))).alias("_tick"))
    return with_event_time(single.select(*keep, *[_field(f.name, f.dataType) for f in TICK.fields], "kafka_ts"))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Broker records of ticks: key the UTF-8 symbol, value the JSON tick.

    The value holds the eight tick fields with nulls written explicitly;
    doubles are written in shortest round-trip form and NaN as a bare ``NaN``,
    so :func:`parse_ticks` gives the same fields back.
    """
    quoted = F.to_json(F.struct(*[F.col(f) for f in TICK_FIELDS]), {"ignoreNullFields": "false"})
    value = F.regexp_replace(quoted, r'(?<!\\)("(?:price|previous_close|change_pct)":)"(NaN|-?Infinity)"', "$1$2")
    return ticks.select(F.col("symbol").cast("binary").alias("key"), value.cast("binary").alias("value"))


def daily_ohlc(ticks: DataFrame) -> DataFrame:
    """Open, high, low and close of each symbol and UTC day, from single ticks.

    ``ticks`` are parsed with their record identity (topic, partition, offset).
    Simulated ticks and those without a symbol, event time or price don't
    count. Ticks are ordered by event time, then broker time and identity;
    ``tick_count`` counts a record once however often it was delivered.
    """
    usable = ticks.filter(F.col("symbol").isNotNull() & F.col("event_time").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price")
                          & ~F.col("source").eqNullSafe("simulated"))
    record = F.struct("topic", "partition", "offset")
    order = F.struct("event_time", "kafka_ts", "topic", "partition", "offset")
    # One row per record first, so that the count needs no set of all identities in a group.
    once = usable.groupBy("symbol", F.date_trunc("day", "event_time").alias("trade_date"), record.alias("record")).agg(
        F.min(F.struct(order.alias("at"), "price")).alias("first"), F.max(F.struct(order.alias("at"), "price")).alias("last"),
        F.max("price").alias("high"), F.min("price").alias("low"))
    return once.groupBy("symbol", "trade_date").agg(
        F.min("first")["price"].alias("open_price"), F.max("high").alias("high_price"), F.min("low").alias("low_price"),
        F.max("last")["price"].alias("close_price"), F.count("*").alias("tick_count"))


def ingest_rate(ticks: DataFrame) -> DataFrame:
    """Number of ticks, seconds between first and last event time, ticks per minute.

    Rows without an event time are not counted. ``events_per_minute`` is
    ``events / elapsed_seconds * 60`` rounded half away from zero, computed
    exactly in integers; null when the span is 0 or there are no rows.
    """
    timed = ticks.filter(F.col("event_time").isNotNull())
    agg = timed.agg(
        F.count(F.lit(1)).alias("events"),
        F.min(F.unix_micros("event_time")).alias("_first"),
        F.max(F.unix_micros("event_time")).alias("_last"),
    )
    span = (F.col("_last") - F.col("_first"))
    num = F.col("events").cast("decimal(38,0)") * F.lit(60_000_000).cast("decimal(20,0)")
    den = span.cast("decimal(20,0)")
    # round half away from zero of num / den for num >= 0, den > 0: (2 num + den) div (2 den)
    rate = F.call_function("div", num * F.lit(2) + den, den * F.lit(2))
    return agg.select(
        F.col("events"),
        (span.cast("double") / F.lit(1e6)).alias("elapsed_seconds"),
        F.when(span > 0, rate.cast("double")).alias("events_per_minute"),
    )


def tick_quarantine(envelopes: DataFrame) -> DataFrame:
    """Broker records that can join no bar, each with the reason.

    ``no_value`` for a null or empty value, ``not_json`` when no tick field
    could be read, otherwise ``bad_timestamp``. Repeated deliveries repeat.
    """
    parsed = parse_ticks(envelopes, keep=("topic", "partition", "offset", "value"))
    no_field = F.lit(True)
    for f in TICK_FIELDS:
        no_field = no_field & F.col(f).isNull()
    reason = (F.when(F.col("value").isNull() | (F.length("value") == 0), F.lit("no_value"))
              .when(no_field, F.lit("not_json"))
              .otherwise(F.lit("bad_timestamp")))
    return (parsed.filter(F.col("event_time").isNull())
            .select("topic", "partition", "offset", "kafka_ts", reason.alias("reason"), "value"))


def late_ticks(ticks: DataFrame, delay_seconds: int = 30, window_seconds: int = 60) -> DataFrame:
    """Ticks whose window can already be closed when they arrive in broker order.

    ``M`` is the greatest event time among ticks with a strictly earlier
    broker time; a tick is listed when its window end is at or before
    ``M - delay``. ``lag_seconds`` is ``M - event_time``. The running maximum
    is computed by :func:`prior_max`, which never sorts the whole feed in one
    task.
    """
    timed = ticks.filter(F.col("event_time").isNotNull())
    with_m = prior_max(timed, order_col="kafka_ts", value_col="event_time", out="_m")
    window_end_us = (F.floor(F.unix_micros("event_time") / F.lit(window_seconds * 1_000_000)) + 1) * F.lit(window_seconds * 1_000_000)
    m_us = F.unix_micros("_m")
    late = F.col("_m").isNotNull() & (window_end_us.cast("long") <= m_us - F.lit(delay_seconds * 1_000_000))
    return with_m.filter(late).select(
        "topic", "partition", "offset", "symbol", "event_time", "kafka_ts",
        ((m_us - F.unix_micros("event_time")).cast("double") / F.lit(1e6)).alias("lag_seconds"),
    )


def redelivered_records(envelopes: DataFrame) -> DataFrame:
    """Record identities ``(topic, partition, offset)`` delivered more than once."""
    return (envelopes.groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("deliveries"))
            .filter(F.col("deliveries") > 1))
