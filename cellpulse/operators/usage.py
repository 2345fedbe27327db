"""Per-cell usage analyses: hourly, daily, peaks, averages, rankings and profiles.

All inputs are clean rows (see ``cellpulse.operators.cleaning``).  Sums are
grouped with partial aggregation before the shuffle, so the data that crosses
the network is one partial row per group and map task, not one per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import total_activity
from cellpulse.functions.timecols import SLOT_MS, local_date, local_hour, utc_date
from cellpulse.schema import KEY, MEASURES
from cellpulse.session import scratch_folder

HOURS = 24


def timed(clean: DataFrame, tz: str = "UTC", hour_tz: str | None = None) -> DataFrame:
    """Clean rows with ``date``, ``hour`` and ``total`` added.

    ``date`` is read in ``tz`` and ``hour`` in ``hour_tz`` (default ``tz``).  Mixing
    zones (``tz="Europe/Rome", hour_tz="UTC"``) gives the legacy keys: the date in
    the network's local zone but the hour in UTC.
    """
    hour_tz = hour_tz or tz
    return clean.select(
        *KEY,
        *MEASURES,
        local_date("slot_ms", tz).alias("date"),
        local_hour("slot_ms", hour_tz).alias("hour"),
        total_activity(fill=False).alias("total"),
    )


def hourly_usage(
    clean: DataFrame, tz: str = "UTC", hour_tz: str | None = None, ordered: bool = True
) -> DataFrame:
    """Total activity per (cell, date, hour); hours without rows give no row.

    With ``ordered`` the rows are sorted by cell id as text, then date and hour.
    """
    out = (
        timed(clean, tz, hour_tz)
        .groupBy("cell_id", "date", "hour")
        .agg(F.sum("total").alias("activity"))
    )
    return out.orderBy("cell_id", "date", "hour") if ordered else out


def peak_of(value: str, position: Column) -> Column:
    """Aggregate picking the greatest ``value`` (NaN greatest), the least ``position`` on ties."""
    return F.max(F.struct(F.col(value).alias("v"), (-position).alias("p")))


def hours_of_day(clean: DataFrame, tz: str = "UTC", hour_tz: str | None = None) -> DataFrame:
    """One wide row per (cell, date): total activity in columns ``h00``..``h23``; null for hours without rows.

    All hours are summed in one aggregate, so each map task sends one row per
    cell-day and no second shuffle gathers the hours of a day.
    """
    sums = [F.sum(F.when(F.col("hour") == h, F.col("total"))).alias(f"h{h:02d}") for h in range(HOURS)]
    return timed(clean, tz, hour_tz).groupBy("cell_id", "date").agg(*sums)


def daily_peak_hour(
    clean: DataFrame, tz: str = "UTC", hour_tz: str | None = None, ordered: bool = True
) -> DataFrame:
    """Per (cell, date) the busiest hour and its activity; the earliest hour wins ties."""
    hours = [
        F.when(F.col(f"h{h:02d}").isNotNull(), F.struct(F.col(f"h{h:02d}").alias("v"), F.lit(-h).alias("p")))
        for h in range(HOURS)
    ]
    out = (
        hours_of_day(clean, tz, hour_tz)
        .select("cell_id", "date", F.greatest(*hours).alias("_pk"))
        .select(
            "cell_id",
            "date",
            (-F.col("_pk.p")).cast("int").alias("peak_hour"),
            F.col("_pk.v").alias("activity"),
        )
    )
    return out.orderBy("cell_id", "date") if ordered else out


def daily_activity(clean: DataFrame) -> DataFrame:
    """Total activity per (cell, UTC date)."""
    return (
        timed(clean)
        .groupBy("cell_id", "date")
        .agg(F.sum("total").alias("activity"))
    )


def daily_average_activity(clean: DataFrame) -> DataFrame:
    """Mean total per record of each (cell, UTC date): sum over the number of clean rows."""
    return (
        timed(clean)
        .groupBy("cell_id", "date")
        .agg((F.sum("total") / F.count(F.lit(1))).alias("average_activity"))
    )


def order_by_activity(daily: DataFrame, ascending: bool = False) -> DataFrame:
    """All cell-day totals in one global order: activity, then cell id and date.

    Descending puts NaN first, since Spark orders NaN above every number;
    ``ascending=True`` is the legacy quietest-first order.
    """
    act = F.col("activity").asc() if ascending else F.col("activity").desc()
    return daily.orderBy(act, F.col("cell_id").asc(), F.col("date").asc())


def order_by_cell(clean: DataFrame) -> DataFrame:
    """Clean records sorted by cell id as text (bytes), then slot and country."""
    return clean.orderBy(*KEY)


def preview_records(clean: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` clean records in key order; a top-k, so it repeats run to run."""
    return clean.orderBy(*KEY).limit(n)


def rank_within(df: DataFrame, group: str, value: str) -> DataFrame:
    """Add ``rank``: 1 + the number of rows of the group with a strictly greater value.

    Ties share a rank and the next rank skips; NaN counts as greatest.  A plain
    ``rank()`` window; use it where a group holds a bounded number of rows.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.rank().over(w).cast("int"))


def rank_in_ranges(rows: DataFrame, group: str, value: str, key: str) -> DataFrame:
    """``rank_within`` for groups too large for one task (for example all cells of a day).

    Rows are stored in order of group, falling value and ``key``, in ranges of similar
    size; the key also splits rows of equal value.  A row's rank is its rank within its
    range plus the group's rows in earlier ranges.  Where a range begins with the value
    that the one before ended with, that value keeps the rank it first had.  Only one
    small row per range and group is joined back, by the number of the range.
    """
    order = [F.col(group), F.col(value).desc(), F.col(key)]
    path = scratch_folder(rows.sparkSession, "ranges")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    placed = rows.sparkSession.read.parquet(path).withColumn(
        "_place", F.rank().over(Window.partitionBy("_range", group).orderBy(F.col(value).desc()))
    )
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.col("_last").eqNullSafe(F.col("_first")) & F.col("_continues")  # else the last value begins in this range
    ends = (
        placed.groupBy("_range", group)
        .agg(
            F.count("*").alias("_n"),
            F.max(value).alias("_first"),
            F.min(value).alias("_last"),
            F.max("_place").alias("_last_place"),
        )
        .withColumn("_above", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .withColumn("_continues", F.coalesce(F.last("_last").over(earlier) == F.col("_first"), F.lit(False)))
        .withColumn("_began", F.when(~begun, F.col("_above") + F.col("_last_place")))
        .withColumn("_first_rank", F.when(F.col("_continues"), F.last("_began", ignorenulls=True).over(earlier)))
        .select(F.col("_range").alias("_in"), F.col(group).alias("_of"), "_first", "_above", "_first_rank")
    )
    kept = F.when(F.col(value) == F.col("_first"), F.col("_first_rank"))
    here = (F.col("_range") == F.col("_in")) & F.col(group).eqNullSafe(F.col("_of"))
    return placed.join(F.broadcast(ends), here).select(
        *rows.columns, F.coalesce(kept, F.col("_above") + F.col("_place")).cast("int").alias("rank")
    )


def daily_cell_rank(clean: DataFrame) -> DataFrame:
    """Rank the cells within each UTC day by total activity, busiest first.

    A day holds one row per cell, so it is ranked in ranges instead of in one task.
    """
    return rank_in_ranges(daily_activity(clean), "date", "activity", "cell_id")


def top_cells_per_day(clean: DataFrame, k: int = 10) -> DataFrame:
    """Cells ranked ``k`` or better on each day; ties at the boundary are all kept.

    The ``rank <= k`` filter lets Spark insert a per-partition group limit before
    the window's shuffle, so each map task forwards at most the top ``k`` (with
    ties) of each day instead of all of its cells.
    """
    ranked = rank_within(daily_activity(clean), "date", "activity")
    return ranked.where(F.col("rank") <= k)


def hourly_peak_slot(clean: DataFrame) -> DataFrame:
    """Busiest slot of each (cell, UTC date, hour) over all countries, earliest on ties."""
    slots = (
        timed(clean)
        .groupBy("cell_id", "date", "hour", "slot_ms")
        .agg(F.sum("total").alias("activity"))
    )
    return (
        slots.groupBy("cell_id", "date", "hour")
        .agg(peak_of("activity", F.col("slot_ms")).alias("_pk"))
        .select(
            "cell_id",
            "date",
            "hour",
            (-F.col("_pk.p")).alias("peak_slot_ms"),
            F.col("_pk.v").alias("activity"),
        )
    )


def cell_hour_profile(clean: DataFrame) -> DataFrame:
    """Mean hourly activity of each (cell, hour of day) over the dates having that hour."""
    hourly = hourly_usage(clean, ordered=False)
    return hourly.groupBy("cell_id", "hour").agg(
        F.count(F.lit(1)).alias("days"), F.avg("activity").alias("mean_activity")
    )


def daily_hour_profile(clean: DataFrame) -> DataFrame:
    """One wide row per (cell, date) with columns ``h00``..``h23``; null for hours without rows."""
    return hours_of_day(clean)


def daily_channel_activity(clean: DataFrame) -> DataFrame:
    """Per (cell, UTC date) the SMS, call and data volumes kept apart."""
    t = timed(clean)
    return t.groupBy("cell_id", "date").agg(
        F.sum(F.col("sms_in") + F.col("sms_out")).alias("sms"),
        F.sum(F.col("call_in") + F.col("call_out")).alias("calls"),
        F.sum("internet").alias("data"),
    )


def cell_activity_summary(clean: DataFrame) -> DataFrame:
    """One row per cell: active days, total and mean daily activity, busiest day, slot range."""
    daily = (
        timed(clean)
        .groupBy("cell_id", "date")
        .agg(
            F.sum("total").alias("activity"),
            F.min("slot_ms").alias("first_slot_ms"),
            F.max("slot_ms").alias("last_slot_ms"),
        )
    )
    per_cell = daily.groupBy("cell_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("activity").alias("activity"),
        peak_of("activity", F.unix_date(F.col("date"))).alias("_pk"),
        F.min("first_slot_ms").alias("first_slot_ms"),
        F.max("last_slot_ms").alias("last_slot_ms"),
    )
    return per_cell.select(
        "cell_id",
        "active_days",
        "activity",
        (F.col("activity") / F.col("active_days")).alias("mean_daily_activity"),
        F.date_from_unix_date((-F.col("_pk.p")).cast("int")).alias("peak_date"),
        "first_slot_ms",
        "last_slot_ms",
    )


def slot_completeness(clean: DataFrame, slots_per_day: int = 86_400_000 // SLOT_MS) -> DataFrame:
    """Share of the day's ten-minute slots each cell reported.

    ``slots`` counts distinct slot values, ``off_grid_slots`` those that are not a
    multiple of ten minutes, and ``completeness`` is the on-grid share of 144.
    """
    distinct_slots = clean.select(
        "cell_id", utc_date("slot_ms").alias("date"), "slot_ms"
    ).distinct()
    return (
        distinct_slots.groupBy("cell_id", "date")
        .agg(
            F.count(F.lit(1)).alias("slots"),
            F.sum(F.when(F.pmod("slot_ms", F.lit(SLOT_MS)) != 0, 1).otherwise(0))
            .cast("long")
            .alias("off_grid_slots"),
        )
        .withColumn(
            "completeness",
            (F.col("slots") - F.col("off_grid_slots")) / F.lit(float(slots_per_day)),
        )
    )


def local_time_hourly_usage(clean: DataFrame, tz: str = "Europe/Rome") -> DataFrame:
    """Hourly usage per cell in local time; a repeated local hour holds both real hours."""
    return hourly_usage(clean, tz=tz, ordered=False)

