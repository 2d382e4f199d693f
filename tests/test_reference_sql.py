"""Spark jobs against their DuckDB reference statements, over the smallest tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb
import pytest

from tickflow.plans import jobs
from tickflow.plans.reference_sql import reference_sql

TABLES = ["tick_envelopes", "quote_polls", "stock_metrics", "symbol_universe", "dag_runs"]

CASES = {
    "redelivered_records": jobs.redeliveries,
    "configured_quotes": jobs.configured_quotes,
    "fact_table": jobs.fact_table,
    "staged_metrics": jobs.staging,
    "schema_columns": jobs.check_schema_columns,
    "no_null_symbols": jobs.check_no_null_symbols,
    "price_range": jobs.check_price_range,
    "volume_positive": jobs.check_volume_positive,
    "min_row_count": jobs.check_min_row_count,
    "symbol_coverage": jobs.check_symbol_coverage,
    "storage_keys": jobs.storage_keys,
    "latest_snapshots": jobs.compact_snapshots,
    "quality_gate": jobs.dq_gate,
    "gate_history": jobs.dq_gate_history,
    "export_backfill": jobs.export_backfill,
    "recent_export": jobs.recent_export,
    "symbol_snapshot": jobs.symbol_refresh,
    "feed_rate": jobs.feed_rate,
    "late_ticks": jobs.late_tick_report,
    "symbol_freshness": jobs.symbol_freshness,
    "session_gaps": jobs.trading_session_gaps,
}


def norm(v):
    if isinstance(v, datetime):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def tables_dir(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        folder = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", list(CASES))
def test_job_equals_reference(spark, tables_dir, duck, name):
    rel = duck.sql(reference_sql(name))
    expected = Counter(tuple(norm(v) for v in row) for row in rel.fetchall())
    df = CASES[name](spark, tables_dir)
    assert df.columns == list(rel.columns)
    got = Counter(tuple(norm(v) for v in row) for row in df.collect())
    assert got == expected
