"""Data-quality reports: late deliveries, grid coverage, duplicate keys, slot coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.timecols import SLOT_MS, utc_date
from cellpulse.operators.cleaning import duplicate_conflicts
from cellpulse.operators.usage import slot_completeness

MS_PER_HOUR = 3_600_000.0


def late_arrivals(records: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Per UTC date of traffic: rows, rows landed late and the greatest delay in hours.

    The delay is ``landed_at`` minus the end of the slot.  ``landed_at`` is read as
    an instant (``unix_micros``), so the result does not depend on the session zone.
    Repeated rows count; only rows without a slot are left out.
    """
    delay = (
        F.unix_micros(F.col("landed_at")) / F.lit(1000.0)
        - (F.col("slot_ms") + F.lit(SLOT_MS))
    ) / F.lit(MS_PER_HOUR)
    return (
        records.where(F.col("slot_ms").isNotNull())
        .select(utc_date("slot_ms").alias("date"), delay.alias("_delay"))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.when(F.col("_delay") > late_after_hours, 1).otherwise(0))
            .cast("long")
            .alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
        )
    )


def grid_coverage_gaps(
    clean: DataFrame, grid: DataFrame, first_date: dt.date | str, last_date: dt.date | str
) -> DataFrame:
    """Grid cells that reported nothing on a date of ``[first_date, last_date]``.

    The expected (cell, date) pairs are generated per grid cell with
    ``explode(sequence(...))``; the reported pairs are removed with an anti join.
    Cell ids match exactly, so padded or zero-led variants do not count.
    """
    first = F.lit(str(first_date)).cast("date")
    last = F.lit(str(last_date)).cast("date")
    expected = grid.select(
        "cell_id", F.explode(F.sequence(first, last)).alias("date")
    )
    reported = clean.select("cell_id", utc_date("slot_ms").alias("date")).distinct()
    return expected.join(reported, ["cell_id", "date"], "left_anti")


__all__ = [
    "duplicate_conflicts",
    "grid_coverage_gaps",
    "late_arrivals",
    "slot_completeness",
]
