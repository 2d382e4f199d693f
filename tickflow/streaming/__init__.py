"""Structured Streaming jobs: the tick consumer and the quote producer."""

from tickflow.streaming.consumer import (
    ChangelogSink,
    bar_updates,
    ConsumerSinks,
    fan_out,
    final_bars,
    read_changelog,
    resume_pipeline,
    run_pipeline,
    stream_bars,
    use_rocksdb_state,
    with_lateness,
)

__all__ = ["ChangelogSink", "ConsumerSinks", "fan_out", "final_bars", "read_changelog",
           "resume_pipeline", "run_pipeline", "use_rocksdb_state", "with_lateness"
           ]
