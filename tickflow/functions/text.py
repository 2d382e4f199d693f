"""Text renderings shared by every file sink: ISO times, JSON records, dated keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"


def iso_text(ts: Column) -> Column:
    """Zone-less ISO text of a UTC timestamp, as Python's ``isoformat``.

    ``2026-03-02T14:30:00`` when the fraction is zero, otherwise six fraction
    digits: ``2026-03-02T14:30:00.500000``. Null stays null.
    """
    has_fraction = (F.unix_micros(ts) % F.lit(1000000)) != 0
    return (F.when(ts.isNull(), F.lit(None).cast("string"))
            .when(has_fraction, F.date_format(ts, _SECONDS + ".SSSSSS"))
            .otherwise(F.date_format(ts, _SECONDS)))


def raw_key(ts: Column) -> Column:
    """``raw/YYYY/MM/DD``: the archive prefix of bars written at ``ts``."""
    return F.concat(F.lit("raw/"), F.date_format(ts, "yyyy/MM/dd"))


def processed_key(ts: Column) -> Column:
    """``processed/YYYY/MM/DD``: the prefix of the export run at ``ts``."""
    return F.concat(F.lit("processed/"), F.date_format(ts, "yyyy/MM/dd"))


def suite_key(ts: Column) -> Column:
    """``dq_reports/ge_YYYYMMDD_HHMMSS``: the name of a suite report run at ``ts``."""
    return F.concat(F.lit("dq_reports/ge_"), F.date_format(ts, "yyyyMMdd_HHmmss"))


def gate_key(ts: Column) -> Column:
    """``dq_reports/YYYY/MM/DD/HHMM``: the name of a gate report run at ``ts``."""
    return F.concat(F.lit("dq_reports/"), F.date_format(ts, "yyyy/MM/dd/HHmm"))


def partition_key(layer: str, ts: Column, epoch_id: Column | int | None = None) -> Column:
    """The dated storage prefix of ``layer`` (raw, processed, suite or gate).

    With ``epoch_id`` the prefix continues with the micro-batch's folder,
    ``raw/YYYY/MM/DD/epoch=N``.
    """
    keys = {"raw": raw_key, "processed": processed_key, "suite": suite_key, "gate": gate_key}
    key = keys[layer](ts)
    if epoch_id is None:
        return key
    epoch = epoch_id if isinstance(epoch_id, Column) else F.lit(int(epoch_id))
    return F.concat(key, F.lit("/epoch="), epoch.cast("string"))


_PY_FORMATS = {"raw": "raw/%Y/%m/%d", "processed": "processed/%Y/%m/%d",
               "suite": "dq_reports/ge_%Y%m%d_%H%M%S", "gate": "dq_reports/%Y/%m/%d/%H%M"}


def key_for(layer: str, when) -> str:
    """The same prefix as :func:`partition_key` for one known UTC datetime.

    Used to name the folder a job writes to, where the time is a parameter
    rather than a column.
    """
    return when.strftime(_PY_FORMATS[layer])


def with_iso_timestamps(df: DataFrame) -> DataFrame:
    """Replace every timestamp column by its zone-less ISO text."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(iso_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_records(df: DataFrame, key: str | None = "id") -> DataFrame:
    """Render rows as JSON objects: explicit nulls, zone-less ISO timestamps.

    Returns ``key`` (when given) and ``json``. Strings keep their exact text;
    doubles are written in shortest round-trip form, so parsing gives the
    stored values back.
    """
    formatted = with_iso_timestamps(df)
    record = F.to_json(F.struct(*[F.col(c) for c in formatted.columns]), JSON_OPTIONS).alias("json")
    if key:
        return formatted.select(F.col(key), record)
    return formatted.select(record)


def utc_micros(when) -> int:
    """Epoch microseconds of a datetime; a naive datetime is taken as UTC."""
    from datetime import timezone
    if when.tzinfo is None:
        when = when.replace(tzinfo=timezone.utc)
    delta = when - when.__class__(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts_literal(when) -> Column:
    """A timestamp literal that does not depend on any process or session zone."""
    return F.timestamp_micros(F.lit(utc_micros(when)))
