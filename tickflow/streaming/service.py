"""The two programs that run all the time: the tick consumer and the quote producer.

The topic is a Kafka topic if ``brokers`` are given, and otherwise a folder of files.
``once`` handles what is there and stops, for catching up or a trial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.sources.broker import publish_stream, read_tick_stream
from tickflow.streaming.consumer import TRIGGER, ConsumerSinks, run_pipeline, stream_bars
from tickflow.streaming.producer import quote_records, read_quote_stream


def store_sinks(store: str) -> ConsumerSinks:
    """The archive (``raw/``), fact table and batch times of a consumer that keeps everything in ``store``."""
    store = store.rstrip("/")
    return ConsumerSinks(archive_root=store, facts=f"{store}/stock_metrics", markers=f"{store}/_batches")


def start_consumer(spark: SparkSession, topic: str, store: str, brokers: str | None = None, once: bool = False) -> StreamingQuery:
    """Turn the topic's ticks into bars in ``store``; a later start goes on where the last one stopped."""
    if brokers:
        ticks = read_tick_stream(spark, options={"kafka.bootstrap.servers": brokers, "subscribe": topic})
    else:
        ticks = read_tick_stream(spark, format="parquet", path=topic)
    return run_pipeline(stream_bars(ticks), store_sinks(store), f"{store.rstrip('/')}/_checkpoint", available_now=once)


def start_producer(spark: SparkSession, polls: str, universe: DataFrame, topic: str, checkpoint: str, brokers: str | None = None, once: bool = False) -> StreamingQuery:
    """Publish the quote polls that arrive as files in ``polls``, if their symbol is in the ``universe``."""
    records = quote_records(read_quote_stream(spark, polls), universe)
    trigger = {"availableNow": True} if once else {"processingTime": TRIGGER}
    if brokers:
        return publish_stream(records, checkpoint, options={"kafka.bootstrap.servers": brokers, "topic": topic}, trigger=trigger)
    return publish_stream(records, checkpoint, format="parquet", path=topic, trigger=trigger)
