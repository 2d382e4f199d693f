"""DataFrame -> DataFrame operators: ticks, bars, models and quality checks."""

from tickflow.operators.bars import flatten_bars, minute_bars, to_metrics, window_bars
from tickflow.operators.models import (
    clean_metrics,
    daily_mart,
    export_records,
    latest_snapshots,
    merge_daily,
    order_daily,
    order_export,
    recent_metrics,
    staged_metrics,
    staging_view,
    symbol_daily,
    with_direction,
)
from tickflow.operators.quality import Check, gate_history, quality_gate, quality_report, run_checks, stale_symbols
from tickflow.operators.ticks import (
    change_pct,
    encode_ticks,
    ingest_rate,
    late_ticks,
    normalize_quotes,
    parse_ticks,
    redelivered_records,
    restrict_to_universe,
    tick_quarantine,
    with_event_time,
)
from tickflow.operators.timeline import prior_max

__all__ = [
    "flatten_bars", "minute_bars", "to_metrics", "window_bars", "clean_metrics", "daily_mart",
    "export_records", "latest_snapshots", "merge_daily", "order_daily", "order_export",
    "recent_metrics", "staged_metrics", "staging_view", "symbol_daily", "with_direction", "Check",
    "gate_history", "quality_gate", "quality_report", "run_checks", "stale_symbols", "change_pct", "encode_ticks",
    "ingest_rate", "late_ticks", "normalize_quotes", "parse_ticks", "redelivered_records",
    "restrict_to_universe", "tick_quarantine", "with_event_time", "prior_max",
]
