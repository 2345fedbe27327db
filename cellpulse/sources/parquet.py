"""Parquet tables: reading records as stored, writing new tables, date partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.functions.timecols import utc_date
from cellpulse.schema import KEY, RECORD_COLUMNS


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A stored table exactly as it is: no filter, no cleaning."""
    return spark.read.parquet(path)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unpartitioned to the new folder ``path`` and return it read back.

    Fails, writing nothing, if ``path`` exists.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_date(records: DataFrame) -> DataFrame:
    """Add the UTC ``date`` of each record's slot."""
    return records.withColumn("date", utc_date("slot_ms"))


def write_by_date(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a table with a ``date`` column as Parquet with one folder per date.

    Rows are range-partitioned on (date, cell, slot) first: each task then writes
    one or two date folders with files of similar size, and every file is sorted
    by cell and slot, so Parquet statistics prune well.  Without this, every task
    would write a small file into every date folder.  ``mode="overwrite"`` with
    dynamic partition overwrite replaces only the dates present in ``df``.
    """
    ordered = df.repartitionByRange("date", *[k for k in KEY if k in df.columns][:2])
    writer = ordered.sortWithinPartitions("date", *[k for k in KEY if k in df.columns]).write
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.mode(mode).partitionBy("date").parquet(path)


def read_by_date(spark: SparkSession, path: str, columns=RECORD_COLUMNS) -> DataFrame:
    """Read a date-partitioned table; ``date`` is typed as a date."""
    df = spark.read.parquet(path)
    return df.select(*columns, F.col("date").cast("date").alias("date"))


def write_clean_by_date(clean: DataFrame, path: str) -> DataFrame:
    """Store clean records partitioned by UTC date in the new folder ``path``; return them read back."""
    write_by_date(with_date(clean), path)
    return read_by_date(clean.sparkSession, path)
