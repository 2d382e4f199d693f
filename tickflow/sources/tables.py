"""Reading and writing the stored tables and the dated JSON layers.

File outputs are idempotent by construction: every write targets a folder
that identifies it (an epoch, a day, a report time) and replaces that folder,
so a replayed batch or a rerun on the same day lands once.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.text import JSON_OPTIONS, iso_text, key_for, ts_literal, with_iso_timestamps
from tickflow.operators.bars import to_metrics
from tickflow.operators.models import export_records, order_export, recent_metrics
from tickflow.schemas import BAR, DAILY, METRICS, METRICS_FIELDS
from tickflow.sources import fs


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/")] + [p.strip("/") for p in parts])


def read_metrics(spark: SparkSession, location: str, format: str = "parquet",
                 options: dict | None = None) -> DataFrame:
    """Scan the fact table with its fixed schema.

    ``format="parquet"`` (default) reads files; filters and column pruning of
    later steps reach the scan. ``format="jdbc"`` reads a database table in
    parallel: pass ``url`` and ``dbtable`` plus ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions`` in ``options``.
    """
    if format == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).load()
    else:
        df = spark.read.options(**(options or {})).format(format).load(location)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in METRICS.fields])


def append_metrics(metrics: DataFrame, target: str, epoch_id: int, format: str = "parquet",
                   options: dict | None = None) -> str:
    """Write one micro-batch of fact rows into its own epoch partition.

    A rewrite of the same epoch replaces the partition, so a replayed batch
    lands once. With ``format="jdbc"`` the rows are appended to a database
    table in batches (at-least-once: a replay appends again). Errors propagate.
    """
    rows = metrics.select(*METRICS_FIELDS)
    if format == "jdbc":
        rows.write.format("jdbc").options(**(options or {})).mode("append").save()
        return target
    path = _join(target, f"epoch={int(epoch_id)}")
    rows.write.mode("overwrite").format(format).save(path)
    return path


def read_appended(spark: SparkSession, target: str) -> DataFrame:
    """The fact rows of every epoch partition written by :func:`append_metrics`."""
    return read_metrics(spark, target, options={"basePath": target}).select(*METRICS_FIELDS)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON lines with explicit nulls and zone-less ISO timestamps."""
    with_iso_timestamps(df).write.mode(mode).options(**JSON_OPTIONS).json(path)
    return path


def archive_batch(bars: DataFrame, root: str, epoch_id: int, written_at: datetime,
                  known_non_empty: bool = False) -> str | None:
    """Archive one micro-batch of bars as JSON lines under ``raw/YYYY/MM/DD/epoch=N``.

    The folder is dated by write time; zeros stay zero and nulls are written
    explicitly. An empty batch writes nothing and returns None
    (``known_non_empty`` skips that check when the caller has made it).
    """
    if not known_non_empty and bars.isEmpty():
        return None
    path = _join(root, key_for("raw", written_at), f"epoch={int(epoch_id)}")
    return write_json_lines(bars, path)


def read_archive(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read archived bars back, window bounds as the ISO text that was written."""
    schema = ", ".join(
        f"{f.name} {'string' if f.name in ('window_start', 'window_end') else f.dataType.simpleString()}"
        for f in BAR.fields)
    return spark.read.schema(schema).options(**options).json(path)


def restore_metrics(spark: SparkSession, archive_root: str, target: str) -> str:
    """Rebuild the fact table at ``target`` from every archived micro-batch under ``archive_root``.

    Needs neither the topic nor what is left of the lost table. One fact row per
    archived bar, with the id it had; ``processed_at`` is the day of the archive's folder plus
    the epoch in microseconds, as bars don't hold their time of writing. Each epoch gets its
    own partition and replaces the one that is there, so a second restore adds nothing
    and the consumer can go on with the same table. Partitions of epochs that the archive
    doesn't have stay as they are.
    """
    bars = read_archive(spark, _join(archive_root, "raw"), recursiveFileLookup="true").select("*", F.col("_metadata.file_path").alias("file"))
    place = lambda group: F.regexp_extract("file", r"/raw/(\d+/\d+/\d+)/epoch=(\d+)/[^/]*$", group)
    dated = bars.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BAR.fields], F.to_timestamp(place(1), "yyyy/MM/dd").alias("day"), place(2).cast("long").alias("epoch"))
    facts = to_metrics(dated, F.timestamp_micros(F.unix_micros("day") + F.col("epoch")), F.col("epoch"))
    # Ids begin with the epoch. Rebalancing gives small epochs one file each and large ones several.
    whole = facts.withColumn("epoch", F.shiftright("id", 35)).hint("rebalance", F.col("epoch"))
    whole.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(target)
    return target


EXPORT_SCHEMA = ("symbol string, price double, previous_close double, change_pct double, "
                 "volume bigint, market_cap bigint, event_time string, source string")


def export_recent(metrics: DataFrame, root: str, as_of: datetime, hours: int = 24) -> str:
    """Write the fact rows processed in the last ``hours`` under ``processed/YYYY/MM/DD``.

    Rows are ordered by event time (nulls last), then symbol; the range sort
    writes ordered part files. A rerun on the same day replaces that day.
    """
    path = _join(root, key_for("processed", as_of))
    rows = export_records(order_export(recent_metrics(metrics, as_of, hours)))
    rows.write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def export_days(rows: DataFrame, root: str) -> list[str]:
    """Write many exports in one job, each to the folder under ``root`` that its ``export_key`` names.

    Rows are ordered as in :func:`export_recent`. ``root`` must not hold these
    folders yet. Returns their names.
    """
    spark, staged = rows.sparkSession, _join(root, "_days")
    ordered = rows.orderBy("export_key", F.col("event_time").asc_nulls_last(), F.col("symbol").asc_nulls_last())
    export_records(ordered, "export_key").write.partitionBy("export_key").options(**JSON_OPTIONS).json(staged)
    days = [name for name in fs.list_names(spark, staged) if name.startswith("export_key=")]
    keys = [unquote(name.removeprefix("export_key=")) for name in days]
    for name, key in zip(days, keys):
        fs.move(spark, f"{staged}/{name}", _join(root, key))
    return sorted(keys)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """An export read back, in export order."""
    df = spark.read.schema(EXPORT_SCHEMA).json(path)
    return df.orderBy(F.col("event_time").cast("timestamp").asc_nulls_last(), F.col("symbol").asc_nulls_last())


def report_path(root: str, as_of: datetime, kind: str) -> str:
    """``dq_reports/ge_YYYYMMDD_HHMMSS`` for a suite, ``dq_reports/YYYY/MM/DD/HHMM`` for a gate."""
    return _join(root, key_for("suite" if kind == "suite" else "gate", as_of))


def write_report(report: DataFrame, root: str, as_of: datetime, kind: str) -> str:
    """Store a one-row report as JSON under its dated name."""
    path = report_path(root, as_of, kind)
    report.coalesce(1).write.mode("overwrite").options(**JSON_OPTIONS).json(path)
    return path


def symbol_snapshot(symbols: DataFrame, as_of: datetime) -> DataFrame:
    """One row: the sorted distinct active symbols and the update time as ISO text.

    Takes any table with ``symbol`` (and optionally ``active``). Sorting is by
    code point, which is Spark's binary string order.
    """
    active = symbols.filter(F.col("active")) if "active" in symbols.columns else symbols
    return active.agg(F.sort_array(F.collect_set("symbol")).alias("symbols")).select(
        "symbols", iso_text(ts_literal(as_of)).alias("updated"))


def write_symbol_snapshot(snapshot: DataFrame, root: str) -> str:
    path = _join(root, "config", "symbols")
    snapshot.coalesce(1).write.mode("overwrite").json(path)
    return path


class VersionedTable:
    """A table replaced in full by writing a new version folder.

    Each write goes to ``path/v=NNNNNNNN``; readers take the newest version
    whose ``_SUCCESS`` marker exists, which Spark writes only after every part
    file is committed. So readers never see a partly written table, and the
    previous version stays readable until the new one is complete.
    """

    def __init__(self, spark: SparkSession, path: str, schema=DAILY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        out = []
        for name in fs.list_names(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if fs.exists(self.spark, f"{self.path}/{name}/_SUCCESS"):
                    out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> str | None:
        versions = self.versions()
        return f"{self.path}/v={versions[-1]:08d}" if versions else None

    def read(self) -> DataFrame:
        current = self.current()
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(current)

    def replace(self, df: DataFrame) -> str:
        taken = [int(n[2:]) for n in fs.list_names(self.spark, self.path) if n.startswith("v=") and n[2:].isdigit()]
        nxt = (max(taken) + 1) if taken else 1
        target = f"{self.path}/v={nxt:08d}"
        df.write.mode("errorifexists").parquet(target)
        return target


def refresh_mart(mart: DataFrame, target: str) -> str:
    """Rebuild the daily mart in full as a new version of the table at ``target``."""
    spark = mart.sparkSession
    return VersionedTable(spark, target, DAILY).replace(mart)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    """The current daily mart in its stored order (newest day first, then symbol)."""
    df = VersionedTable(spark, target, DAILY).read()
    return df.orderBy(F.col("trade_date").desc_nulls_first(), F.col("symbol").asc_nulls_last())
