"""Keyed updates of stored tables: append what landed, resolve keys when reading.

The clean table is a table of daily batches.  Merging a batch writes that batch
alone, however large the days it touches are.  A key that several batches hold is
resolved on reading, in the days concerned only, by the rule of ``clean_rows``.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from cellpulse.functions.timecols import MS_PER_DAY
from cellpulse.operators.cleaning import clean_rows, deduplicate_records
from cellpulse.operators.records import mask_cell_ids
from cellpulse.operators.usage import daily_activity
from cellpulse.schema import RECORD_COLUMNS, RECORD_SCHEMA, key_not_null
from cellpulse.sources import daytable
from cellpulse.sources.daytable import DAY

DAILY_SCHEMA = StructType().add("cell_id", StringType()).add("activity", DoubleType())


def slot_day() -> Column:
    """Number of the UTC day of ``slot_ms``, from 1970-01-01; any 64-bit slot has one."""
    return F.expr(f"slot_ms div {MS_PER_DAY} - if(slot_ms % {MS_PER_DAY} < 0, 1, 0)")


def date_of_day() -> Column:
    return F.date_from_unix_date(F.col(DAY).try_cast("int")).alias("date")


def with_day(derived: DataFrame) -> DataFrame:
    """Results with a ``date`` made ready for storing by day; slots beyond the calendar have no date and go."""
    return derived.withColumn(DAY, F.unix_date("date").cast("bigint")).drop("date").where(F.col(DAY).isNotNull())


def upsert_clean(
    spark: SparkSession, table_path: str, batch: DataFrame, name: str | None = None, salt: str | None = None
) -> list[int]:
    """Merge a batch of raw records into a stored clean table, keyed by (cell, slot, country).

    Rows with a null key are set aside (use ``null_key_rows`` to keep them).  A new
    key is inserted; a known key is replaced only by a greater filled measure tuple,
    so merging the same batch twice changes nothing.  A batch with a ``name`` is
    stored once, however often it is merged.  With a ``salt`` the table holds masked
    cell ids; only clean rows are masked, as that costs more than cleaning them.
    Returns the numbers of the batch's days.
    """
    incoming = clean_rows(batch.select(*RECORD_COLUMNS))
    if salt is not None:
        incoming = mask_cell_ids(incoming, salt)
    return daytable.append(incoming.withColumn(DAY, slot_day()), table_path, name or uuid.uuid4().hex).days


def read_clean_table(spark: SparkSession, table_path: str, days=None) -> DataFrame:
    """The clean records of a stored table, one row per key."""
    return daytable.read_merged(spark, table_path, RECORD_SCHEMA, deduplicate_records, days)


def compact_clean_table(spark: SparkSession, table_path: str) -> None:
    """Resolve the keys of all days that several batches hold, so that reading needn't."""
    daytable.compact(spark, table_path, RECORD_SCHEMA, deduplicate_records, slot_day)


def store_daily_activity(daily: DataFrame, stored_path: str, name: str, replaces=()) -> None:
    """Store daily cell totals (``cell_id, date, activity``), replacing the given days."""
    daytable.append(with_day(daily), stored_path, name, replaces)


def read_daily_activity(spark: SparkSession, stored_path: str, days=None) -> DataFrame:
    """Stored daily cell totals."""
    return daytable.read(spark, stored_path, DAILY_SCHEMA, days).select(
        "cell_id", date_of_day(), "activity"
    )


def backfill_daily_activity(
    spark: SparkSession, records: DataFrame, stored_path: str, landed_since: dt.datetime
) -> DataFrame:
    """Recompute stored daily cell totals only for the dates late records touch.

    Touched dates are the UTC dates of keyed rows landed at or after
    ``landed_since``.  For those dates the daily totals are recomputed over all
    records (the slot filter is pushed to the scan) and replace the stored ones at
    once.  Returns the recomputed rows.
    """
    since = F.lit(landed_since.isoformat()).cast("timestamp")
    late = records.where(key_not_null() & (F.col("landed_at") >= since)).select(slot_day().alias(DAY))
    days = [r[DAY] for r in late.distinct().collect()]  # at most one per calendar day
    touched = F.lit(False)
    for day in days:  # ranges of the raw column, so that Parquet can skip row groups
        touched |= F.col("slot_ms").between(day * MS_PER_DAY, (day + 1) * MS_PER_DAY - 1)
    recomputed = daily_activity(clean_rows(records.select(*RECORD_COLUMNS).where(touched)))
    store_daily_activity(recomputed, stored_path, uuid.uuid4().hex, replaces=days)
    return read_daily_activity(spark, stored_path, days)
