"""Row-level operators that keep one output row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.masking import mask_cell_id
from cellpulse.functions.measures import band, total_activity
from cellpulse.functions.timecols import calendar_parts, local_date, local_hour
from cellpulse.schema import KEY


def with_total(records: DataFrame, name: str = "total") -> DataFrame:
    """Add the total activity (nulls read as zero, NaN propagates)."""
    return records.withColumn(name, total_activity())


def total_activity_rows(records: DataFrame) -> DataFrame:
    """Key columns and the total of each input row; repeated rows and null keys kept."""
    return records.select(*KEY, total_activity().alias("total"))


def date_hour_columns(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Key columns plus the calendar date and hour of the slot in ``tz``."""
    return records.select(
        *KEY,
        local_date("slot_ms", tz).alias("date"),
        local_hour("slot_ms", tz).alias("hour"),
    )


def calendar_part_columns(records: DataFrame) -> DataFrame:
    """Key columns plus the UTC day of month, month and year of the slot."""
    parts = calendar_parts("slot_ms")
    return records.select(*KEY, *[c.alias(n) for n, c in parts.items()])


def mask_cell_ids(records: DataFrame, salt: str) -> DataFrame:
    """Replace ``cell_id`` by its salted MD5 number; every other column unchanged."""
    return records.select(
        *[
            mask_cell_id("cell_id", salt).alias("cell_id") if c == "cell_id" else F.col(c)
            for c in records.columns
        ]
    )


def activity_bands(clean: DataFrame, medium_above: float | None = 100.0) -> DataFrame:
    """Key, total and band of each clean record.

    ``medium_above=None`` gives the legacy bands, where ``low`` never occurs.
    """
    total = total_activity(fill=False)
    return clean.select(
        *KEY, total.alias("total"), band(total, medium_above=medium_above).alias("band")
    )
