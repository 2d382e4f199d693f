"""The fact table rebuilt from the archive, and the programs that fill both."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickflow.__main__ import main
from tickflow.operators.bars import minute_bars
from tickflow.operators.models import latest_snapshots
from tickflow.operators.ticks import parse_ticks
from tickflow.plans.warehouse import Warehouse
from tickflow.schemas import METRICS_FIELDS
from tickflow.sources.tables import read_appended, restore_metrics
from tickflow.streaming.consumer import fan_out
from tickflow.streaming.service import store_sinks

LASTING = [c for c in METRICS_FIELDS if c != "processed_at"]


def test_restored_rows_equal_the_lost_ones(spark, data_dir, scratch):
    bars = minute_bars(parse_ticks(Warehouse(spark, f"{data_dir}/odd").envelopes())).persist()
    sinks = store_sinks(f"{scratch}/store")
    times = iter([datetime(2026, 3, 2, 23, 59), datetime(2026, 3, 3), datetime(2026, 3, 3, 0, 1)])
    sinks.clock = lambda: next(times)
    # The second batch changes each bar of the first one, the third adds the rest.
    first = F.xxhash64("window_start", "symbol") % 2 == 0
    for epoch, batch in enumerate([bars.filter(first), bars.filter(first).withColumn("avg_price", F.col("avg_price") + 1), bars.filter(~first)]):
        fan_out(batch, epoch, sinks)
    lost, target = read_appended(spark, sinks.facts), f"{scratch}/restored"
    for _ in range(2):
        restore_metrics(spark, sinks.archive_root, target)
        restored = read_appended(spark, target)
        assert restored.count() == lost.count() > bars.count()
        assert restored.select(LASTING).exceptAll(lost.select(LASTING)).count() == 0
    assert latest_snapshots(restored).select(LASTING).exceptAll(latest_snapshots(lost).select(LASTING)).count() == 0
    assert restored.select("id").distinct().count() == restored.count()


def test_polls_become_bars_through_the_programs(spark, scratch):
    # A made-up warehouse with two polls a minute of one configured symbol, and one of an unknown symbol.
    start = datetime(2026, 3, 2, 15)
    polls = [("A", 100.0 + k % 2, 100.0, 5.0, 7.0, start + timedelta(seconds=30 * k)) for k in range(6)] + [("X", 1.0, 1.0, 1.0, 1.0, start)]
    root, topic, store = f"{scratch}/warehouse", f"{scratch}/topic", f"{scratch}/store"
    spark.createDataFrame(polls, "symbol string, last_price double, previous_close double, three_month_average_volume double, market_cap double, quoted_at timestamp").write.parquet(f"{root}/quote_polls.parquet")
    spark.createDataFrame([("A", "A plc", "Energy", True)], "symbol string, company_name string, sector string, active boolean").write.parquet(f"{root}/symbol_universe.parquet")
    for _ in range(2):  # a second start finds nothing new
        assert main(["produce", root, topic, "--checkpoint", f"{scratch}/sent", "--once"]) == 0
        assert main(["consume", topic, store, "--once"]) == 0
        facts = read_appended(spark, f"{store}/stock_metrics").orderBy("event_time").collect()
        assert [(r.symbol, r.price, r.event_time) for r in facts] == [("A", 100.5, start + timedelta(minutes=m)) for m in range(3)]
    assert main(["restore", store, f"{scratch}/again"]) == 0
    assert read_appended(spark, f"{scratch}/again").count() == 3
