"""Named access to the stored tables of one warehouse folder.

A warehouse folder holds one Parquet table per relation, ``<name>.parquet``:
``tick_envelopes`` (the landed tick topic), ``quote_polls``, ``stock_metrics``
(the fact table), ``symbol_universe``, ``dag_runs`` (the scheduler log) and
``export_records`` (the records of all nightly exports).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schemas import DAG_RUNS, ENVELOPE, EXPORT_RECORD, METRICS, QUOTE, SYMBOL_UNIVERSE
from tickflow.session import ensure_utc, new_run_dir, table_path
from tickflow.sources.tables import read_metrics

# The evaluation time the jobs use when none is given: the close of the last
# full session of the stored span (2026-03-27 22:00 UTC). Scheduled runs pass
# their own time instead.
EVALUATION_TIME = datetime(2026, 3, 27, 22, 0, 0)
# Default split point of the incremental mart refresh.
MERGE_CUTOFF = datetime(2026, 3, 20, 0, 0, 0)
# First and last day of the filled minutes.
FIRST_DAY, LAST_DAY = date(2026, 3, 2), date(2026, 3, 27)


def _typed(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def __post_init__(self):
        ensure_utc(self.spark)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def envelopes(self) -> DataFrame:
        return _typed(self.spark.read.parquet(self.path("tick_envelopes")), ENVELOPE)

    def quotes(self) -> DataFrame:
        return _typed(self.spark.read.parquet(self.path("quote_polls")), QUOTE)

    def metrics(self) -> DataFrame:
        return read_metrics(self.spark, self.path("stock_metrics"))

    def stored_metrics(self) -> DataFrame:
        """The fact table with the columns that it really has, for checks of the table itself."""
        stored = self.spark.read.parquet(self.path("stock_metrics"))
        types = {f.name: f.dataType for f in METRICS.fields}
        return stored.select(*[F.col(f"`{c}`").cast(types.get(c, stored.schema[c].dataType)).alias(c) for c in stored.columns])

    def universe(self) -> DataFrame:
        return _typed(self.spark.read.parquet(self.path("symbol_universe")), SYMBOL_UNIVERSE)

    def dag_runs(self) -> DataFrame:
        return _typed(self.spark.read.parquet(self.path("dag_runs")), DAG_RUNS)

    def export_records(self) -> DataFrame:
        return _typed(self.spark.read.parquet(self.path("export_records")), EXPORT_RECORD)

    def output(self, label: str) -> str:
        """A fresh folder for this run's output under the checkpoint root."""
        return new_run_dir(self.spark, label)
