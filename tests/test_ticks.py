"""Quotes to ticks, record parsing and the tick-feed checks, on small built rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import ticks
from tickflow.schemas import ENVELOPE, QUOTE

# All payloads, symbols and prices below are made up for the tests; some are
# deliberately broken to exercise the parser.


def envelopes(spark, values, start=datetime(2026, 3, 2, 14, 0, 0), step_s=1):
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        ts = utc(start.replace(tzinfo=timezone.utc).timestamp() + i * step_s)
        rows.append((b"K", raw, "topic", 0, i, ts))
    return spark.createDataFrame(rows, ENVELOPE)


def utc(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, timezone.utc).replace(tzinfo=None)


def tick(symbol="AAA", price=10.0, ts="2026-03-02T14:00:07", **extra):
    d = {"symbol": symbol, "price": price, "previous_close": 9.5, "change_pct": 5.2632,
         "volume": 1000, "market_cap": 5_000_000_000, "timestamp": ts, "source": "live"}
    d.update(extra)
    return json.dumps(d)


def test_parse_bad_values(spark):
    values = ["junk", '{"symbol":"A","price":"x","volume":3}', '{"symbol":"A","price":"101.5","volume":3.5}',
              '{"symbol":"A","price":NaN}', '{"symbol": "A", "price": 1.5', "", None,
              '{"symbol":"A","price":2,"unknown":"' + "z" * 5000 + '"}']
    rows = ticks.parse_ticks(envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert all(getattr(rows[0], f) is None for f in ("symbol", "price", "volume", "event_time"))
    assert rows[1].symbol == "A" and rows[1].price is None and rows[1].volume == 3
    assert rows[2].price is None and rows[2].volume is None
    assert rows[3].price != rows[3].price  # NaN is kept
    assert rows[4].symbol is None and rows[5].symbol is None and rows[6].symbol is None
    assert rows[7].price == 2.0
    assert rows[0].kafka_ts is not None


def test_event_time_zones(spark):
    values = [tick(ts="2026-03-02T16:00:07.5+02:00"), tick(ts="2026-03-02T14:00:07Z"),
              tick(ts="2026-03-02T09:00:07-05:00"), tick(ts="2026-03-02T14:00:07"), tick(ts="n/a"),
              tick(ts=None)]
    rows = ticks.parse_ticks(envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert rows[0].event_time == datetime(2026, 3, 2, 14, 0, 7, 500000)
    assert rows[1].event_time == rows[2].event_time == rows[3].event_time == datetime(2026, 3, 2, 14, 0, 7)
    assert rows[4].event_time is None and rows[5].event_time is None


def test_a_record_is_one_object_and_fields_have_their_type(spark):
    values = ['{"symbol":"A","price":1}{"symbol":"B"}', '{"symbol":"A"} x', '{"symbol":"A"},{"symbol":"B"}', '[{"symbol":"A"}]', "{'symbol':'A'}",
              '{"symbol":"123","extra":{"symbol":5}}', '{"symbol":5}', '{"symbol":true}', '{"symbol":{"a":1}}', '{"symbol":"true"}', '{"symbol":"-1","price":NaN}', '{"symbol":"B","price":"NaN"}']
    rows = ticks.parse_ticks(envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r.symbol for r in rows] == [None] * 5 + ["123", None, None, None, "true", "-1", "B"]
    assert rows[10].price != rows[10].price and rows[11].price is None


def test_normalize_quotes(spark):
    rows = [("AAA", 101.004, 100.0, None, None, datetime(2026, 3, 2, 14, 0, 0)),
            ("BBB", 2.675, 0.0, 1234.9, 5.5e9, datetime(2026, 3, 2, 14, 0, 0, 250000)),
            ("CCC", float("nan"), None, float("nan"), -3.7, datetime(2026, 3, 2, 14, 0, 1)),
            ("DDD", 101.125, 100.0, 10.0, 10.0, datetime(2026, 3, 2, 14, 0, 1))]
    out = ticks.normalize_quotes(spark.createDataFrame(rows, QUOTE)).collect()
    a, b, c, d = out
    assert (a.price, a.previous_close, a.change_pct, a.volume, a.market_cap) == (101.0, 100.0, 1.0, 0, 0)
    assert a.timestamp == "2026-03-02T14:00:00" and a.source == "live"
    assert (b.price, b.change_pct, b.volume, b.market_cap) == (2.67, None, 1234, 5_500_000_000)
    assert b.timestamp == "2026-03-02T14:00:00.250000"
    assert (c.price, c.previous_close, c.change_pct, c.volume, c.market_cap) == (None, None, None, 0, -3)
    assert d.price == 101.13 and d.change_pct == 1.13


def test_restrict_to_universe_is_exact_and_never_duplicates(spark):
    quotes = spark.createDataFrame([(s, 1.0, 1.0, 1.0, 1.0, datetime(2026, 3, 2)) for s in
                                    ["AAA", "aaa", " AAA", "ＡＡＡ", "OLD", "AAA", None]], QUOTE)
    universe = spark.createDataFrame([("AAA", "A Co", "Tech", True), ("AAA", "A Co", "Tech", True),
                                      ("OLD", "Old Co", "Tech", False)],
                                     "symbol string, company_name string, sector string, active boolean")
    got = [r.symbol for r in ticks.restrict_to_universe(quotes, universe).collect()]
    assert sorted(got) == ["AAA", "AAA"]


def test_encode_then_parse_round_trip(spark):
    values = [tick(price=float("nan")), tick(symbol="ÄÖ ü", price=0.1 + 0.2, volume=None), tick(change_pct=None)]
    parsed = ticks.parse_ticks(envelopes(spark, values)).select(*[f for f in ticks.TICK_FIELDS])
    encoded = ticks.encode_ticks(parsed)
    back = ticks.parse_ticks(encoded.withColumn("timestamp", F.current_timestamp())).select(*ticks.TICK_FIELDS)
    a, b = parsed.collect(), back.collect()
    for x, y in zip(a, b):
        for f in ticks.TICK_FIELDS:
            u, v = getattr(x, f), getattr(y, f)
            assert (u == v) or (u != u and v != v), (f, u, v)
    assert encoded.first().key == b"AAA"


def test_ingest_rate(spark):
    values = [tick(ts="2026-03-02T14:00:00"), tick(ts="2026-03-02T14:00:30"), tick(ts="2026-03-02T14:01:00"),
              tick(ts="bad")]
    row = ticks.ingest_rate(ticks.parse_ticks(envelopes(spark, values))).first()
    assert (row.events, row.elapsed_seconds, row.events_per_minute) == (3, 60.0, 3.0)
    one = ticks.ingest_rate(ticks.parse_ticks(envelopes(spark, [tick()]))).first()
    assert (one.events, one.elapsed_seconds, one.events_per_minute) == (1, 0.0, None)
    none = ticks.ingest_rate(ticks.parse_ticks(envelopes(spark, ["junk"]))).first()
    assert (none.events, none.elapsed_seconds, none.events_per_minute) == (0, None, None)


def test_quarantine_reasons(spark):
    values = [None, "", "junk", tick(ts="n/a"), tick(), b"\xff\xfe\x00"]
    got = [(r.offset, r.reason) for r in ticks.tick_quarantine(envelopes(spark, values)).orderBy("offset").collect()]
    assert got == [(0, "no_value"), (1, "no_value"), (2, "not_json"), (3, "bad_timestamp"), (5, "not_json")]


def brute_force_late(rows, delay=30):
    """rows: (offset, kafka_ts seconds, event_time seconds)."""
    out = {}
    for off, k, e in rows:
        earlier = [e2 for _, k2, e2 in rows if k2 < k]
        if not earlier:
            continue
        m = max(earlier)
        window_end = (e // 60 + 1) * 60
        if window_end <= m - delay:
            out[off] = m - e
    return out


def test_late_ticks_match_brute_force(spark):
    import random

    rng = random.Random(5)
    base = datetime(2026, 3, 2, 14, 0, 0, tzinfo=timezone.utc).timestamp()
    rows, values, stamps = [], [], []
    t = 0.0
    for i in range(400):
        t += rng.choice([0.0, 0.4, 1.3, 7.0])
        event = t - (rng.choice([0, 0, 0, 45, 100, 4000]) if i > 3 else 0)
        rows.append((i, round(t, 6), round(event, 6)))
        ts = utc(base + event).isoformat()
        values.append(tick(ts=ts))
        stamps.append(utc(base + t))
    df = spark.createDataFrame([(b"K", v.encode(), "topic", 0, i, stamps[i]) for i, v in enumerate(values)], ENVELOPE)
    parsed = ticks.parse_ticks(df, keep=("topic", "partition", "offset"))
    got = {r.offset: r.lag_seconds for r in ticks.late_ticks(parsed).collect()}
    expected = brute_force_late([(i, base + k, base + e) for i, k, e in rows])
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-5


def test_redelivered_records(spark):
    rows = [(b"K", b"v", "t", 0, 1, datetime(2026, 3, 2)), (b"K", b"v", "t", 0, 1, datetime(2026, 3, 2)),
            (b"K", b"v", "t", 0, 2, datetime(2026, 3, 2)), (b"K", b"v", "t", 1, 1, datetime(2026, 3, 2))]
    got = ticks.redelivered_records(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert [(r.topic, r.partition, r.offset, r.deliveries) for r in got] == [("t", 0, 1, 2)]


def test_change_pct_from_rounded_prices(spark):
    df = spark.createDataFrame([(32.01, 32.0), (10.0, 0.0), (None, 1.0)], "price double, previous_close double")
    got = [r.change_pct for r in ticks.change_pct(df).collect()]
    assert got[1] is None and got[2] is None
    assert got[0] == 0.0312  # (32.01 - 32.0) / 32.0 * 100 = 0.031249999999993783 in doubles
    assert T.DoubleType() == ticks.change_pct(df).schema["change_pct"].dataType


def test_parse_checks_the_type_of_each_field(spark):
    """Values made up to hold a wrong type, or text around the object."""
    values = ['{"symbol":123,"price":1.5,"timestamp":20260302,"source":{"a":1}}', '{"symbol":"123","price":"Infinity","source":"[x"}',
              '{"symbol":"A","price":2.5} trailing', '[{"symbol":"A"}]', '{"symbol":"B","price":NaN,"source":"\\"symbol\\": 5"}', '{"symbol" : true, "price":"NaN", "timestamp":"12:30:00"}']
    rows = ticks.parse_ticks(envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [(r.symbol, r.source, r.timestamp) for r in rows] == [(None, None, None), ("123", "[x", None), (None, None, None), (None, None, None), ("B", '"symbol": 5', None), (None, None, "12:30:00")]
    assert [str(r.price) for r in rows] == ["1.5", "None", "None", "None", "nan", "None"]
    assert all(r.event_time is None for r in rows)


def test_records_hold_a_bare_nan_and_are_parsed_once(spark):
    parsed = ticks.parse_ticks(envelopes(spark, ['{"symbol":"A","price":NaN}']))
    value = bytes(ticks.encode_ticks(parsed).first()["value"]).decode()
    assert '"price":NaN,' in value
    plan = ticks.ingest_rate(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") + plan.count("jsontostructs") == 1


def test_daily_ohlc_counts_a_record_once_and_skips_simulated_ticks(spark):
    day = "2026-03-02T"
    values = [f'{{"symbol":"A","price":{p},"timestamp":"{day}{t}","source":{s}}}' for p, t, s in
              [(5.0, "10:00:00", '"live"'), (9.0, "09:00:00", "null"), (1.0, "11:00:00", '"live"'), (99.0, "12:00:00", '"simulated"'), ("NaN", "13:00:00", '"live"')]]
    df = envelopes(spark, values)
    parsed = ticks.parse_ticks(df.union(df), keep=("topic", "partition", "offset"))
    row = ticks.daily_ohlc(parsed).collect()
    assert [tuple(r)[2:] for r in row] == [(9.0, 9.0, 1.0, 1.0, 3)]


def test_text_fields_are_parsed_as_text_and_others_told_apart(spark):
    """Values made up so that text and other types look alike."""
    values = ['{"symbol":"5","source":5}', '{"symbol":"[1]","source":[1]}', '{"extra":{"symbol":"x"},"price":NaN,"symbol":1e5,"source":"NaN, 7"}', '{"symbol":5,"symbol":"5"}', '{"symbol":"5","symbol":5}', '{"symbol":"","source":" "}']
    parsed = ticks.parse_ticks(envelopes(spark, values), keep=("offset",))
    rows = parsed.orderBy("offset").collect()
    assert [(r.symbol, r.source) for r in rows] == [("5", None), ("[1]", None), (None, "NaN, 7"), ("5", None), (None, None), ("", " ")]
    # A variant for each text field of every record took a third of the parsing time.
    assert "StructField(symbol,VariantType" not in parsed._jdf.queryExecution().optimizedPlan().toString()
