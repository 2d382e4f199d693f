"""File sinks: epoch partitions, dated archives and exports, versioned tables."""

# Symbols, prices and times below are made up for the tests.

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickflow.operators.bars import to_metrics
from tickflow.schemas import BAR, DAILY, EXPORT_FIELDS, METRICS
from tickflow.sources import tables

WHEN = datetime(2026, 3, 27, 22, 0)


def bars(spark, n=3):
    start = datetime(2026, 3, 2, 14, 30)
    rows = [(f"S{i}", 1.0 + i, 1.0, 0.0, 0.0, None, start, start + timedelta(minutes=1), 1) for i in range(n)]
    return spark.createDataFrame(rows, BAR)


def test_archive_keeps_zeros_and_nulls(spark, scratch):
    path = tables.archive_batch(bars(spark), scratch, 4, WHEN)
    assert path.endswith("raw/2026/03/27/epoch=4")
    text = spark.read.text(path).first().value
    assert '"avg_market_cap":null' in text and '"avg_change_pct":0.0' in text
    assert '"window_start":"2026-03-02T14:30:00"' in text
    back = tables.read_archive(spark, path).collect()
    assert len(back) == 3 and back[0].total_volume == 0.0


def test_same_epoch_twice_leaves_one_copy(spark, scratch):
    facts = to_metrics(bars(spark), F.col("window_end") + F.expr("INTERVAL 10 SECONDS"), 0)
    target = f"{scratch}/facts"
    tables.append_metrics(facts, target, 0)
    tables.append_metrics(facts, target, 0)
    later = to_metrics(bars(spark), F.col("window_end") + F.expr("INTERVAL 10 SECONDS"), 1)
    tables.append_metrics(later, target, 1)
    back = tables.read_appended(spark, target)
    assert back.count() == 6 and back.select("id").distinct().count() == 6


def test_export_rerun_replaces_the_day(spark, scratch):
    rows = [(i, "A", 1.0, None, None, 5, None, WHEN, WHEN - timedelta(hours=1), "spark_stream") for i in range(4)]
    metrics = spark.createDataFrame(rows, METRICS)
    first = tables.export_recent(metrics, scratch, WHEN)
    second = tables.export_recent(metrics.limit(2), scratch, WHEN + timedelta(hours=1))
    assert first == second and first.endswith("processed/2026/03/27")
    assert tables.read_export(spark, first).count() == 2


def test_versioned_table_readers_see_whole_versions(spark, scratch):
    target = f"{scratch}/mart"
    table = tables.VersionedTable(spark, target, DAILY)
    assert table.read().count() == 0
    day = datetime(2026, 3, 2)
    row = ("A", day, 1.0, 1.0, 1.0, 0.0, 5, 1, day)
    table.replace(spark.createDataFrame([row], DAILY))
    table.replace(spark.createDataFrame([row, ("B",) + row[1:]], DAILY))
    assert table.versions() == [1, 2]
    assert table.read().count() == 2


def test_reports_and_snapshot_paths(spark, scratch):
    assert tables.report_path(scratch, WHEN, "suite").endswith("dq_reports/ge_20260327_220000")
    assert tables.report_path(scratch, WHEN, "gate").endswith("dq_reports/2026/03/27/2200")
    universe = spark.createDataFrame([("B", "b", "x", True), ("A", "a", "x", True), ("A", "a", "x", True),
                                      ("Z", "z", "x", False)], "symbol string, company_name string, sector string, active boolean")
    snap = tables.symbol_snapshot(universe, WHEN).first()
    assert list(snap.symbols) == ["A", "B"] and snap.updated == "2026-03-27T22:00:00"


def test_many_exports_in_one_job(spark, scratch):
    # Made-up rows for two days, dealt over several files in no order.
    start = datetime(2026, 3, 2)
    rows = [(f"processed/2026/03/0{3 + k % 2}", "AB"[k % 3 % 2], float(k), start + timedelta(minutes=k * 37 % 101) if k else None) for k in range(300)]
    table = spark.createDataFrame(rows, "export_key string, symbol string, price double, event_time timestamp").repartition(7)
    whole = table.select("*", *[F.lit(None).cast(METRICS[c].dataType).alias(c) for c in EXPORT_FIELDS if c not in table.columns])
    keys = tables.export_days(whole, scratch)
    assert keys == ["processed/2026/03/03", "processed/2026/03/04"]
    for key in keys:
        folder = f"{scratch}/{key}".removeprefix("file:")
        written = [json.loads(line) for name in sorted(os.listdir(folder)) if name.startswith("part-") for line in open(f"{folder}/{name}", encoding="utf-8")]
        found = [(r["event_time"] or "9", r["symbol"]) for r in written]
        assert found == sorted(found) and list(written[0]) == EXPORT_FIELDS
        assert sorted(r["price"] for r in written) == sorted(price for k, _, price, _ in rows if k == key)
