"""The tick consumer: broker records to one-minute bars as a stateful stream.

``run_pipeline`` declares source -> parse -> watermark -> windowed aggregate
and starts it in update mode; every micro-batch goes to a ``foreachBatch``
sink. The checkpoint carries offsets, the watermark and the open windows, so
restarting on it (``resume_pipeline``) continues without losing or doubling
ticks, and the sinks replace their per-epoch output when a batch is replayed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions.text import ts_literal
from tickflow.operators.bars import minute_bars, to_metrics
from tickflow.operators.ticks import parse_ticks
from tickflow.schemas import BAR_FIELDS
from tickflow.sources import fs
from tickflow.sources.tables import append_metrics, archive_batch

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
WATERMARK_DELAY = "30 seconds"
BAR_DURATION = "1 minute"
TRIGGER = "10 seconds"


def with_lateness(ticks: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermark on ``event_time`` shared by all symbols.

    Bounds the state: a window is dropped once the watermark passes its end,
    and later ticks of it are dropped silently (counted in the query
    progress as ``numRowsDroppedByWatermark``).
    """
    return ticks.withWatermark("event_time", delay)


def stream_bars(envelopes: DataFrame, delay: str = WATERMARK_DELAY, duration: str = BAR_DURATION) -> DataFrame:
    """Bars of a streaming envelope source: parse, watermark, windowed aggregate.

    The aggregate keeps only mergeable sums and counts per (window, symbol)
    in the state store.
    """
    return minute_bars(with_lateness(parse_ticks(envelopes), delay), duration)


def bar_updates(bars: DataFrame):
    """A writer that re-emits, per micro-batch, the cumulative bar of every window it changed.

    Update mode: a window appears in each micro-batch that added ticks to it,
    with its values so far, and disappears from the state once the watermark
    passes its end.
    """
    return bars.writeStream.outputMode("update")


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB (off-heap, on local disk) instead of the JVM heap.

    Worth it when the open windows of many symbols outgrow executor memory.
    Set before a query's first start; the provider is then recorded in its
    checkpoint.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_pipeline(bars: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 trigger: str | None = TRIGGER, available_now: bool = False,
                 query_name: str | None = None) -> StreamingQuery:
    """Start the bar stream in update mode with ``sink`` called per micro-batch.

    ``trigger`` is the processing-time interval (10 seconds by default);
    ``available_now`` processes what is available in bounded micro-batches and
    stops, for backfills and tests. Each changed window is re-emitted with its
    cumulative values in the batch that changed it. The number of state
    partitions is the session's ``spark.sql.shuffle.partitions`` at the first
    start, fixed from then on by the checkpoint; size it for the peak number
    of open (symbol, minute) windows.
    """
    writer = bar_updates(bars).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def resume_pipeline(bars: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                    **kwargs) -> StreamingQuery:
    """Restart the pipeline on an existing checkpoint.

    Structured Streaming restores offsets, watermark and window state from
    ``checkpoint``; a batch that was planned but not committed is replayed
    with the same epoch id and the same input.
    """
    return run_pipeline(bars, sink, checkpoint, **kwargs)


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass
class ConsumerSinks:
    """The consumer's two sinks: the raw JSON archive and the fact table.

    ``archive_root`` receives ``raw/YYYY/MM/DD/epoch=N`` folders, ``facts`` the
    ``epoch=N`` partitions of the fact table, and ``markers`` one small file
    per epoch holding the time of its first attempt. A replayed epoch reuses
    that time, so it lands in the same dated folder with the same
    ``processed_at``, replacing its earlier output. Use a fresh set of folders
    with a fresh checkpoint: a new checkpoint starts again at epoch 0.
    """

    archive_root: str
    facts: str
    markers: str
    clock: Callable[[], datetime] = field(default=utc_now)
    facts_format: str = "parquet"
    facts_options: dict = field(default_factory=dict)

    def written_at(self, batch: DataFrame, epoch_id: int) -> datetime:
        spark = batch.sparkSession
        marker = f"{self.markers.rstrip('/')}/epoch={int(epoch_id)}"
        fs.write_text_once(spark, marker, self.clock().isoformat())
        return datetime.fromisoformat(fs.read_text(spark, marker).strip())

    def archive(self, batch: DataFrame, epoch_id: int, written_at: datetime) -> None:
        archive_batch(batch, self.archive_root, epoch_id, written_at, known_non_empty=True)

    def append(self, batch: DataFrame, epoch_id: int, written_at: datetime) -> None:
        append_metrics(to_metrics(batch, ts_literal(written_at), epoch_id), self.facts, epoch_id, self.facts_format, self.facts_options)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        fan_out(batch, epoch_id, self)


def fan_out(batch: DataFrame, epoch_id: int, sinks: ConsumerSinks) -> None:
    """Send one non-empty micro-batch to the archive, then to the fact table.

    The batch is persisted so that the stateful plan runs once for both
    writes. An empty batch writes nothing. Errors propagate, so a failed batch
    is not committed and is replayed on restart.
    """
    batch = batch.select(*BAR_FIELDS).persist()
    try:
        if batch.isEmpty():
            return
        written_at = sinks.written_at(batch, epoch_id)
        sinks.archive(batch, epoch_id, written_at)
        sinks.append(batch, epoch_id, written_at)
    finally:
        batch.unpersist()


@dataclass
class ChangelogSink:
    """Stores every micro-batch's emitted bars under ``root/epoch=N``.

    The stored changelog is the bar stream's update history: one row per
    window per batch that changed it, with the batch's ``epoch``.
    """

    root: str

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch.select(*BAR_FIELDS).write.mode("overwrite").parquet(f"{self.root.rstrip('/')}/epoch={int(epoch_id)}")


def read_changelog(spark, root: str) -> DataFrame:
    """The stored changelog with its ``epoch`` column."""
    return spark.read.option("basePath", root).parquet(root).select(F.col("epoch").cast("long"), *BAR_FIELDS)


def final_bars(changelog: DataFrame) -> DataFrame:
    """The last emitted values of each window: the row of its greatest epoch."""
    row = F.struct(*[F.col(c) for c in BAR_FIELDS])
    return (changelog.groupBy("symbol", "window_start").agg(F.max_by(row, F.col("epoch")).alias("_b"))
            .select("_b.*").select(*BAR_FIELDS))
