"""The pipeline's batch jobs over a warehouse folder.

Each job takes ``(spark, root)``, where ``root`` holds the stored tables (see
:mod:`tickflow.plans.warehouse`), runs as Spark jobs over the whole tables
and returns the result as a DataFrame. Jobs that write (exports, archives,
reports, the mart) write under a fresh folder of the session's checkpoint
root and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.text import partition_key, to_json_records, ts_literal
from tickflow.operators import bars as bar_ops
from tickflow.operators import latency, models, prices, quality, returns, ticks
from tickflow.plans.warehouse import EVALUATION_TIME, FIRST_DAY, LAST_DAY, MERGE_CUTOFF, Warehouse
from tickflow.schemas import GATE_REPORT, METRICS, METRICS_FIELDS, SUITE_REPORT
from tickflow.sources import tables
from tickflow.sources.broker import publish_ticks
from tickflow.streaming.producer import quote_records


# ---------------------------------------------------------------- ingest

def quote_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every quote poll as a tick: cents, change percent, integer volume, ISO time."""
    return ticks.normalize_quotes(Warehouse(spark, root).quotes())


def configured_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The quote polls of active configured symbols, unchanged."""
    w = Warehouse(spark, root)
    return ticks.restrict_to_universe(w.quotes(), w.universe())


def parsed_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Every landed broker record decoded into tick fields, broker time and event time."""
    return ticks.parse_ticks(Warehouse(spark, root).envelopes())


def _published(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    topic = f"{out}/topic"
    publish_ticks(records, format="parquet", path=topic)
    return spark.read.parquet(topic).select("key", "value")


def republish_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode the parsed ticks with a symbol as broker records and publish them.

    The records go to a file copy of the tick topic; with ``format="kafka"``
    :func:`tickflow.sources.broker.publish_ticks` sends them with
    ``acks=all`` and 3 retries.
    """
    w = Warehouse(spark, root)
    parsed = ticks.parse_ticks(w.envelopes()).filter(F.col("symbol").isNotNull())
    return _published(spark, ticks.encode_ticks(parsed), w.output("published-ticks"))


def produce_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Quote polls of active symbols, normalised, encoded and published."""
    w = Warehouse(spark, root)
    return _published(spark, quote_records(w.quotes(), w.universe()), w.output("quote-producer"))


def feed_rate(spark: SparkSession, root: str) -> DataFrame:
    """Ticks, seconds between first and last event time, and ticks per minute."""
    return ticks.ingest_rate(ticks.parse_ticks(Warehouse(spark, root).envelopes()))


def quarantine_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Records that can join no bar, with the reason, written to their own table."""
    w = Warehouse(spark, root)
    out = f"{w.output('quarantine')}/tick_quarantine"
    ticks.tick_quarantine(w.envelopes()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def late_tick_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticks a 30-second watermark may drop, with how far behind they arrived."""
    w = Warehouse(spark, root)
    # The report reads the ticks three times, so the topic is parsed once into a narrow table.
    timed = f"{w.output('late-ticks')}/timed_ticks"
    parsed = ticks.parse_ticks(w.envelopes(), keep=("topic", "partition", "offset")).filter(F.col("event_time").isNotNull())
    parsed.select("topic", "partition", "offset", "symbol", "event_time", "kafka_ts").write.parquet(timed)
    return ticks.late_ticks(spark.read.parquet(timed))


def redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Record identities delivered more than once, with their delivery count."""
    return ticks.redelivered_records(Warehouse(spark, root).envelopes())


def daily_candles(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's daily open, high, low and close from the single ticks, which means of minutes can't give."""
    return ticks.daily_ohlc(ticks.parse_ticks(Warehouse(spark, root).envelopes(), keep=("topic", "partition", "offset")))


def quote_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each published tick beside its symbol's latest quote poll at that time."""
    w = Warehouse(spark, root)
    return prices.quote_at_tick(ticks.parse_ticks(w.envelopes(), keep=("topic", "partition", "offset")), w.quotes())


def minute_prices(spark: SparkSession, root: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """A price for every active symbol and session minute, the last one carried on."""
    w = Warehouse(spark, root)
    return prices.filled_minutes(ticks.parse_ticks(w.envelopes(), keep=("topic", "partition", "offset")), w.universe(), first_day, last_day)


def symbol_correlations(spark: SparkSession, root: str, first_day: date = FIRST_DAY, last_day: date = LAST_DAY) -> DataFrame:
    """How the minute returns of every two active symbols move together."""
    stored = f"{Warehouse(spark, root).output('returns')}/minute_returns"
    returns.minute_returns(minute_prices(spark, root, first_day, last_day)).write.parquet(stored)
    return returns.symbol_correlation(spark.read.parquet(stored))


def feed_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long ticks took from quote to broker, per day and week, from stored daily summaries."""
    w = Warehouse(spark, root)
    summary = latency.latency_summary(ticks.parse_ticks(w.envelopes(), keep=("topic", "partition", "offset")))
    table = tables.VersionedTable(spark, f"{w.output('latency')}/daily_latency", summary.schema)
    table.replace(summary)
    return latency.latency_report(table.read())


def implausible_prices(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars with a price far from their symbol's last week, written to their own table and read back."""
    w = Warehouse(spark, root)
    found = prices.price_outliers(w.metrics())
    table = tables.VersionedTable(spark, f"{w.output('outliers')}/price_outliers", found.schema)
    table.replace(found)
    return table.read()


# ---------------------------------------------------------------- bars

def batch_minute_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars per symbol over every landed tick, as one batch."""
    return bar_ops.minute_bars(ticks.parse_ticks(Warehouse(spark, root).envelopes()))


def _batch_facts(w: Warehouse) -> DataFrame:
    """Bars of all ticks as one micro-batch (epoch 0), converted to fact rows.

    ``processed_at`` is the window end plus 10 seconds, the time a stream with
    a 10-second trigger would first store the bar.
    """
    bars = bar_ops.minute_bars(ticks.parse_ticks(w.envelopes()))
    return bar_ops.to_metrics(bars, F.col("window_end") + F.expr("INTERVAL 10 SECONDS"), epoch_id=0)


def append_batch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Bars of all ticks appended to a fact table as epoch 0, read back."""
    w = Warehouse(spark, root)
    target = f"{w.output('facts')}/stock_metrics"
    facts = _batch_facts(w)
    tables.append_metrics(facts, target, 0)
    return tables.read_appended(spark, target)


def archive_batch_bars(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """Bars of all ticks archived as JSON lines under ``raw/YYYY/MM/DD/epoch=0``, read back."""
    w = Warehouse(spark, root)
    bars = bar_ops.minute_bars(ticks.parse_ticks(w.envelopes()))
    path = tables.archive_batch(bars, w.output("archive"), 0, as_of)
    if path is None:
        return bars.limit(0)
    return tables.read_archive(spark, path)


def correct_stored_bars(spark: SparkSession, root: str, stored: DataFrame, epoch_id: int, processed_at: datetime) -> DataFrame:
    """The ``stored`` bars with the ticks that the stream dropped and without redelivered records, as a new table.

    One row per symbol and minute. The corrected bars come from the whole topic
    under ``epoch_id``, which the stream must not have used, and win over those
    stored before ``processed_at``.
    """
    w = Warehouse(spark, root)
    bars = bar_ops.corrected_bars(ticks.parse_ticks(w.envelopes(), keep=("topic", "partition", "offset")))
    table = tables.VersionedTable(spark, f"{w.output('corrected')}/stock_metrics_latest", METRICS)
    table.replace(models.merge_latest(stored, bar_ops.to_metrics(bars, ts_literal(processed_at), epoch_id)))
    return table.read()


def daily_summary_from_ticks(spark: SparkSession, root: str) -> DataFrame:
    """End to end: raw tick topic -> bars -> fact rows -> staging -> daily mart."""
    return models.daily_mart(_batch_facts(Warehouse(spark, root)))


# ---------------------------------------------------------------- models

def fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact table with its fixed schema, as stored."""
    return Warehouse(spark, root).metrics()


def staging(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fact rows with a direction, registered as ``stg_stock_metrics``."""
    models.staging_view(Warehouse(spark, root).metrics())
    return spark.sql(f"SELECT * FROM {models.STAGING_VIEW}")


def refresh_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the daily mart from the fact table, replace it in full, read it back."""
    w = Warehouse(spark, root)
    target = f"{w.output('mart')}/mart_symbol_daily"
    tables.refresh_mart(models.daily_mart(w.metrics()), target)
    return tables.read_mart(spark, target)


def sector_report(spark: SparkSession, root: str) -> DataFrame:
    """Risers, fallers and mean change per sector and day, from the stored mart under its SQL name ``mart_symbol_daily``."""
    refresh_daily_mart(spark, root).createOrReplaceTempView("mart_symbol_daily")
    return models.sector_daily(spark.table("mart_symbol_daily"), Warehouse(spark, root).universe())


def sector_levels(spark: SparkSession, root: str) -> DataFrame:
    """Bars and exact mean change per sector and day, month and in all, from the fact table."""
    w = Warehouse(spark, root)
    return models.sector_rollup(w.metrics(), w.universe())


def incremental_mart(spark: SparkSession, root: str, cutoff: datetime = MERGE_CUTOFF) -> DataFrame:
    """Build the mart from rows processed before ``cutoff``, then merge in the rest.

    Only the symbol-days touched by the newer rows are recomputed (from all of
    their rows); the merged mart is stored as a new version and read back.
    """
    w = Warehouse(spark, root)
    metrics = w.metrics()
    target = f"{w.output('mart-merge')}/mart_symbol_daily"
    cut = ts_literal(cutoff)
    tables.refresh_mart(models.daily_mart(metrics.filter(F.col("processed_at") < cut)), target)
    stored = tables.read_mart(spark, target)
    merged = models.merge_daily(stored, metrics, metrics.filter(F.col("processed_at") >= cut))
    tables.refresh_mart(models.order_daily(merged), target)
    return tables.read_mart(spark, target)


def compact_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows merged into a table keyed by (symbol, minute), newest snapshot kept, read back."""
    w = Warehouse(spark, root)
    table = tables.VersionedTable(spark, f"{w.output('compacted')}/stock_metrics_latest", METRICS)
    table.replace(models.merge_latest(table.read(), w.metrics()))
    return table.read()


def json_records(spark: SparkSession, root: str) -> DataFrame:
    """Every fact row as a JSON record with explicit nulls and ISO timestamps."""
    return to_json_records(Warehouse(spark, root).metrics().select(*METRICS_FIELDS), key="id")


def storage_keys(spark: SparkSession, root: str) -> DataFrame:
    """The raw, processed, suite and gate prefixes of each fact row's ``processed_at``."""
    m = Warehouse(spark, root).metrics()
    t = F.col("processed_at")
    return m.select("id", partition_key("raw", t).alias("raw_key"), partition_key("processed", t).alias("processed_key"),
                    partition_key("suite", t).alias("suite_key"), partition_key("gate", t).alias("gate_key"))


# ---------------------------------------------------------------- exports

def recent_export(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The nightly export of the last 24 hours of fact rows, written and read back."""
    w = Warehouse(spark, root)
    path = tables.export_recent(w.metrics(), w.output("export"), as_of)
    return tables.read_export(spark, path)


def symbol_refresh(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The active symbol list with its update time, written as JSON and read back."""
    w = Warehouse(spark, root)
    path = tables.write_symbol_snapshot(tables.symbol_snapshot(w.universe(), as_of), w.output("symbols"))
    return spark.read.schema("symbols array<string>, updated string").json(path)


def export_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay the nightly export for every successful export run of the scheduler log.

    A run at ``as_of`` exports the rows with ``as_of - 24h <= processed_at <=
    as_of``. Each fact row can only belong to runs on its own processing day
    or the next, so the rows are joined to runs on those two candidate days
    (an equi-join) and then filtered exactly, instead of pairing every row
    with every run. The whole backfill is written once as a table partitioned
    by export day; one more job writes each day's latest run to the day's folder.
    """
    w = Warehouse(spark, root)
    out = w.output("export-backfill")
    runs = (w.dag_runs()
            .filter((F.col("dag_id") == "recent_export_nightly") & (F.col("state") == "success")
                    & F.col("started_at").isNotNull())
            .select("run_key", F.col("started_at").alias("as_of"))
            .withColumn("export_key", partition_key("processed", F.col("as_of")))
            .withColumn("_day", F.to_date("as_of")))
    facts = w.metrics().withColumn(
        "_day", F.explode(F.array(F.to_date("processed_at"), F.date_add(F.to_date("processed_at"), 1))))
    rows = (facts.join(runs, on="_day", how="inner")
            .filter((F.col("processed_at") >= F.col("as_of") - F.expr("INTERVAL 24 HOURS"))
                    & (F.col("processed_at") <= F.col("as_of")))
            .select("run_key", "export_key", "id", "symbol", "price", "previous_close", "change_pct",
                    "volume", "market_cap", "event_time", "source", "as_of"))
    log = f"{out}/backfill"
    rows.write.partitionBy("export_key").parquet(log)
    stored = spark.read.schema(rows.schema).parquet(log).select(*rows.columns)
    latest = stored.groupBy("export_key").agg(F.max_by("run_key", F.struct("as_of", "run_key")).alias("run_key"))
    tables.export_days(stored.join(latest, ["export_key", "run_key"], "left_semi"), out)
    return stored.drop("as_of")


def export_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Which nightly exports failed or miss fact rows."""
    w = Warehouse(spark, root)
    return models.reconcile_exports(w.export_records(), w.metrics())


# ---------------------------------------------------------------- quality

def _check(spark: SparkSession, root: str, build) -> DataFrame:
    m = Warehouse(spark, root).metrics()
    return quality.single_check(m, build(m))


def check_schema_columns(spark: SparkSession, root: str) -> DataFrame:
    """The fact table has the four required columns (names only)."""
    m = Warehouse(spark, root).stored_metrics()
    return quality.single_check(m.limit(0), quality.schema_columns(m))


def check_no_null_symbols(spark: SparkSession, root: str) -> DataFrame:
    """No fact row has a null symbol."""
    return _check(spark, root, lambda m: quality.no_null_symbols())


def check_price_range(spark: SparkSession, root: str) -> DataFrame:
    """Every fact price lies in (0, 100000]."""
    return _check(spark, root, lambda m: quality.price_range())


def check_volume_positive(spark: SparkSession, root: str) -> DataFrame:
    """No fact row has a negative volume."""
    return _check(spark, root, lambda m: quality.volume_positive())


def check_data_freshness(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The newest fact row was processed less than two hours before ``as_of``."""
    return _check(spark, root, lambda m: quality.data_freshness(as_of))


def check_min_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The fact table holds at least ten rows."""
    return _check(spark, root, lambda m: quality.min_row_count())


def check_symbol_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The daily mart covers at least forty distinct symbols over all its days."""
    mart = models.symbol_daily(models.staged_metrics(Warehouse(spark, root).metrics()))
    return quality.single_check(mart, quality.symbol_coverage())


def custom_checks(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The six suite checks plus three more: no missing event times, at most 5% of rows without a change percent, and no repeated ids.

    Counting distinct ids shuffles every id, so that check has a pass of its own
    and the others stay one aggregate that is combined before the shuffle.
    """
    m = Warehouse(spark, root).metrics()
    extra = [
        quality.Check("no_null_event_time", F.count_if(F.col("event_time").isNull()), lambda v: v == 0,
                      "No null event times"),
        quality.Check("change_pct_coverage", F.avg(F.col("change_pct").isNull().cast("double")),
                      lambda v: v <= 0.05, "At most 5% of rows lack a change percent"),
    ]
    one_pass = quality.fact_checks(m, as_of) + extra
    unique = quality.Check("unique_ids", F.count("id") - F.count_distinct("id"), lambda v: v == 0, "Ids are unique")
    return quality.run_checks(m, one_pass).unionByName(quality.run_checks(m, [unique], first_ordinal=len(one_pass)))


def dq_suite(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The seven-check suite over the fact table and its mart, stored as JSON, read back."""
    w = Warehouse(spark, root)
    metrics = w.stored_metrics()
    whole = metrics.withColumns({f.name: F.lit(None).cast(f.dataType) for f in METRICS.fields if f.name not in metrics.columns})
    mart = models.symbol_daily(models.staged_metrics(whole))
    report = quality.quality_report(metrics, mart, as_of)
    path = tables.write_report(report, w.output("dq"), as_of, "suite")
    return spark.read.schema(SUITE_REPORT).json(path)


class QualityGateFailed(RuntimeError):
    """Raised by :func:`run_quality_gate` after the report was stored."""


def dq_gate(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """The hourly gate's report, stored as JSON and read back (never raises)."""
    w = Warehouse(spark, root)
    report = quality.quality_gate(w.metrics(), as_of)
    path = tables.write_report(report, w.output("gate"), as_of, "gate")
    return spark.read.schema(GATE_REPORT).json(path)


def run_quality_gate(spark: SparkSession, root: str, reports: str, as_of: datetime) -> DataFrame:
    """The scheduled gate: store the report under ``reports``, then fail on any error."""
    w = Warehouse(spark, root)
    report = quality.quality_gate(w.metrics(), as_of)
    path = tables.write_report(report, reports, as_of, "gate")
    stored = spark.read.schema(GATE_REPORT).json(path)
    errors = stored.first()["errors"]
    if errors:
        raise QualityGateFailed(f"the fact table has errors, see the report at {path}: {'; '.join(errors)}")
    return stored


def dq_gate_history(spark: SparkSession, root: str) -> DataFrame:
    """The gate replayed at the start of every gate run, seeing only rows stored by then."""
    w = Warehouse(spark, root)
    runs = (w.dag_runs().filter((F.col("dag_id") == "quality_gate_hourly") & F.col("started_at").isNotNull())
            .select("run_key", F.col("started_at").alias("as_of")))
    return quality.gate_history(w.metrics(), runs)


def symbol_freshness(spark: SparkSession, root: str, as_of: datetime = EVALUATION_TIME) -> DataFrame:
    """Each active symbol's newest fact row and whether it is more than two hours old."""
    w = Warehouse(spark, root)
    return quality.stale_symbols(w.metrics(), w.universe(), as_of)


def trading_session_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and day: session minutes with a stored bar, missing minutes and the longest gap."""
    w = Warehouse(spark, root)
    # Stored, as it is read again to find the days on which a symbol was silent.
    found = f"{w.output('session-gaps')}/session_days"
    models.session_days(w.metrics()).write.parquet(found)
    return models.with_silent_days(spark.read.parquet(found), w.universe())
