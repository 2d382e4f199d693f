"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.session import new_run_dir, table_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` of the corpus folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    This cuts the lineage: a lost executor costs the rows it held, not the
    steps before, and row numbers assigned earlier cannot change any more.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def keyed_rows(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a row number in column ``name``.

    The number identifies rows even where their own ids are null or repeated.
    It is stable as long as ``docs`` is a stored table, which gives the same
    rows in the same order each time it is read.
    """
    return docs.withColumn(name, F.monotonically_increasing_id())


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
