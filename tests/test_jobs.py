"""The batch jobs over the smallest stored tables: columns, brute-force checks, plans."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tickflow.operators import quality, ticks
from tickflow.plans import jobs
from tickflow.plans.warehouse import Warehouse

COLUMNS = {
    jobs.quote_ticks: "symbol price previous_close change_pct volume market_cap timestamp source",
    jobs.configured_quotes: "symbol last_price previous_close three_month_average_volume market_cap quoted_at",
    jobs.republish_ticks: "key value",
    jobs.parsed_ticks: "symbol price previous_close change_pct volume market_cap timestamp source kafka_ts event_time",
    jobs.batch_minute_bars: "symbol avg_price avg_prev_close avg_change_pct total_volume avg_market_cap window_start window_end event_count",
    jobs.feed_rate: "events elapsed_seconds events_per_minute",
    jobs.quarantine_ticks: "topic partition offset kafka_ts reason value",
    jobs.late_tick_report: "topic partition offset symbol event_time kafka_ts lag_seconds",
    jobs.redeliveries: "topic partition offset deliveries",
    jobs.produce_quotes: "key value",
    jobs.staging: "id symbol price previous_close change_pct volume market_cap event_time processed_at source direction",
    jobs.refresh_daily_mart: "symbol trade_date avg_price high_price low_price avg_change_pct total_volume event_count last_updated",
    jobs.dq_suite: "run_time summary status checks",
    jobs.dq_gate: "total_rows errors status",
    jobs.recent_export: "symbol price previous_close change_pct volume market_cap event_time source",
    jobs.symbol_refresh: "symbols updated",
    jobs.check_price_range: "check value status msg",
    jobs.dq_gate_history: "run_key total_rows errors status",
    jobs.fact_table: "id symbol price previous_close change_pct volume market_cap event_time processed_at source",
    jobs.append_batch_metrics: "id symbol price previous_close change_pct volume market_cap event_time processed_at source",
    jobs.archive_batch_bars: "symbol avg_price avg_prev_close avg_change_pct total_volume avg_market_cap window_start window_end event_count",
    jobs.json_records: "id json",
    jobs.storage_keys: "id raw_key processed_key suite_key gate_key",
    jobs.compact_snapshots: "id symbol price previous_close change_pct volume market_cap event_time processed_at source",
    jobs.export_backfill: "run_key export_key id symbol price previous_close change_pct volume market_cap event_time source",
}


@pytest.mark.parametrize("job", list(COLUMNS), ids=lambda j: j.__name__)
def test_job_columns(spark, small, job):
    df = job(spark, small)
    assert df.columns == COLUMNS[job].split()
    df.write.format("noop").mode("overwrite").save()


def rounded(value: Fraction, places: int) -> float:
    scaled = value * 10 ** places
    sign = -1 if scaled < 0 else 1
    return float(Fraction(sign * math.floor(abs(scaled) + Fraction(1, 2)), 10 ** places))


def test_minute_bars_match_python(spark, small):
    parsed = jobs.parsed_ticks(spark, small).filter(F.col("event_time").isNotNull()).collect()
    groups = defaultdict(list)
    for r in parsed:
        minute = r.event_time.replace(second=0, microsecond=0)
        groups[(r.symbol, minute)].append(r)
    bars = jobs.batch_minute_bars(spark, small).collect()
    assert len(bars) == len(groups)

    def mean(values, places):
        vals = [Fraction(Decimal(repr(v))) for v in values if v is not None and v == v]
        return rounded(sum(vals) / len(vals), places) if vals else None

    for b in bars:
        g = groups[(b.symbol, b.window_start)]
        assert b.event_count == len(g)
        assert b.avg_price == mean([r.price for r in g], 2)
        assert b.avg_prev_close == mean([r.previous_close for r in g], 2)
        assert b.avg_change_pct == mean([r.change_pct for r in g], 4)
        assert b.total_volume == mean([r.volume for r in g], 0)
        assert b.avg_market_cap == mean([r.market_cap for r in g], 0)


def test_normalize_quotes_match_python(spark, small):
    quotes = Warehouse(spark, small).quotes().collect()
    out = jobs.quote_ticks(spark, small).collect()
    assert len(out) == len(quotes)
    by_key = defaultdict(list)
    for o in out:
        by_key[(o.symbol, o.timestamp)].append(o)
    for q in quotes:
        price = rounded(Fraction(q.last_price), 2) if q.last_price is not None and q.last_price == q.last_price else None
        prev = rounded(Fraction(q.previous_close), 2) if q.previous_close is not None and q.previous_close == q.previous_close else None
        change = None
        if price is not None and prev is not None and prev != 0:
            change = rounded(Fraction(((price - prev) / prev) * 100), 4)
        stamp = q.quoted_at.isoformat()
        candidates = by_key[(q.symbol, stamp)]
        assert any(c.price == price and c.previous_close == prev and c.change_pct == change for c in candidates), q


def test_incremental_merge_equals_full_refresh(spark, small):
    full = sorted(jobs.refresh_daily_mart(spark, small).collect())
    merged = sorted(jobs.incremental_mart(spark, small).collect())
    assert merged == full


def test_published_ticks_parse_back(spark, small):
    records = jobs.republish_ticks(spark, small)
    back = ticks.parse_ticks(records.withColumn("timestamp", F.current_timestamp())).select(*ticks.TICK_FIELDS)
    original = jobs.parsed_ticks(spark, small).filter(F.col("symbol").isNotNull()).select(*ticks.TICK_FIELDS)

    def key(r):
        return json.dumps([("nan" if isinstance(v, float) and v != v else v) for v in r], default=str)

    assert sorted(map(key, back.collect())) == sorted(map(key, original.collect()))


def test_export_backfill_matches_brute_force(spark, small):
    w = Warehouse(spark, small)
    runs = [r for r in w.dag_runs().collect()
            if r.dag_id == "recent_export_nightly" and r.state == "success" and r.started_at is not None]
    facts = w.metrics().select("id", "processed_at").collect()
    expected = set()
    for run in runs:
        for f in facts:
            if (run.started_at - f.processed_at).total_seconds() >= 0 and \
                    (run.started_at - f.processed_at).total_seconds() <= 86400:
                expected.add((run.run_key, f.id))
    got = {(r.run_key, r.id) for r in jobs.export_backfill(spark, small).collect()}
    assert got == expected


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, small):
    for job in (jobs.daily_summary_from_ticks, jobs.batch_minute_bars, jobs.late_tick_report, jobs.dq_gate_history,
                jobs.quote_ticks):
        text = plan_text(job(spark, small))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_filters_reach_the_scan(spark, small):
    from tickflow.operators.models import recent_metrics

    df = recent_metrics(Warehouse(spark, small).metrics(), datetime(2026, 3, 27, 22, tzinfo=timezone.utc))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(processed_at), GreaterThanOrEqual(processed_at" in text


def test_fact_checks_scan_once(spark, small):
    m = Warehouse(spark, small).metrics()
    text = plan_text(quality.run_checks(m, quality.fact_checks(m, datetime(2026, 3, 27, 22))))
    assert text.count("stock_metrics.parquet") == 1


@pytest.mark.parametrize("job", list(COLUMNS) + [jobs.daily_summary_from_ticks, jobs.incremental_mart,
                                                 jobs.trading_session_gaps, jobs.symbol_freshness],
                         ids=lambda j: j.__name__)
def test_no_pairwise_joins(spark, small, job):
    text = plan_text(job(spark, small))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_custom_checks_report_in_order(spark, small):
    rows = jobs.custom_checks(spark, small).orderBy("ordinal").collect()
    assert [r.ordinal for r in rows] == list(range(9))
    ids = [r.id for r in Warehouse(spark, small).metrics().collect()]
    assert rows[-1].check == "unique_ids" and int(rows[-1].value) == len(ids) - len(set(ids))


def test_bars_and_mart_aggregate_map_side(spark, small):
    from tickflow.operators.models import daily_mart

    for name, df in (("bars", jobs.batch_minute_bars(spark, small)),
                     ("mart", daily_mart(Warehouse(spark, small).metrics())),
                     ("summary", jobs.daily_summary_from_ticks(spark, small))):
        df.write.format("noop").mode("overwrite").save()
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_sum" in text and "partial_count" in text, name
