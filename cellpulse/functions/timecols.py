"""Calendar columns from epoch-millisecond slots, independent of the session zone.

UTC dates and hours are pure integer arithmetic on ``slot_ms`` so they stay in
whole-stage codegen and never depend on ``spark.sql.session.timeZone``.  Other
zones go through ``TIMESTAMP_NTZ`` and ``convert_timezone``, which is also
session-zone independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
SLOT_MS = 600_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(slot_ms: str | Column = "slot_ms") -> Column:
    """UTC calendar date of an epoch-millisecond slot."""
    s = _col(slot_ms)
    days = F.floor(s / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_hour(slot_ms: str | Column = "slot_ms") -> Column:
    """UTC hour 0-23 of an epoch-millisecond slot."""
    s = _col(slot_ms)
    return (F.pmod(s, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def local_timestamp(slot_ms: str | Column = "slot_ms", tz: str = "UTC") -> Column:
    """Wall-clock time of the slot in ``tz`` as a ``TIMESTAMP_NTZ``."""
    s = _col(slot_ms)
    utc_ntz = F.timestamp_add(
        "MILLISECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    if tz.upper() == "UTC":
        return utc_ntz
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_date(slot_ms: str | Column = "slot_ms", tz: str = "UTC") -> Column:
    """Calendar date of the slot read in ``tz``."""
    if tz.upper() == "UTC":
        return utc_date(slot_ms)
    return F.to_date(local_timestamp(slot_ms, tz))


def local_hour(slot_ms: str | Column = "slot_ms", tz: str = "UTC") -> Column:
    """Hour 0-23 of the slot read in ``tz``."""
    if tz.upper() == "UTC":
        return utc_hour(slot_ms)
    return F.hour(local_timestamp(slot_ms, tz))


def week_start(date: str | Column = "date") -> Column:
    """Monday on or before ``date`` (a ``DateType`` column)."""
    return F.trunc(_col(date), "week")


def calendar_parts(slot_ms: str | Column = "slot_ms") -> dict[str, Column]:
    """UTC day of month, month and year of the slot."""
    d = utc_date(slot_ms)
    return {"day": F.dayofmonth(d), "month": F.month(d), "year": F.year(d)}
