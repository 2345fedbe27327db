"""Activity by neighbourhood, from the grid's area names.

Area names in the grid vary in case and spacing for the same area; they are
normalised (trimmed, inner whitespace collapsed, lower-cased) before grouping.
The grid is joined on exact cell ids, so padded or junk ids do not count.  The
join is left to the planner: the grid grows with the number of cells and is not
assumed small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellpulse.functions.timecols import week_start
from cellpulse.operators.usage import timed

HOME_COUNTRY = 39
UNKNOWN_COUNTRY = 0


def normalised_area(name: str | Column = "area_name") -> Column:
    """Area name in lower case with single spaces, no-break spaces included; null stays null."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def area_daily_activity(daily: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (area, UTC date): total activity of the area's grid cells and how many reported.

    Cells without an area name are grouped under a null area.
    """
    areas = grid.select("cell_id", normalised_area().alias("area"))
    return (
        daily.join(areas, "cell_id", "inner")
        .groupBy("area", "date")
        .agg(F.sum("activity").alias("activity"), F.count(F.lit(1)).alias("cells"))
    )


def land_use_hour_profile(hourly: DataFrame, grid: DataFrame) -> DataFrame:
    """Mean hourly activity per (land use, hour of day) over the grid cells' hourly rows.

    ``hourly`` is per (cell, date, hour); cells without a land use are grouped
    under a null land use.  ``cell_hours`` counts the hourly rows averaged.
    """
    uses = grid.select("cell_id", "land_use")
    return (
        hourly.join(uses, "cell_id", "inner")
        .groupBy("land_use", "hour")
        .agg(F.avg("activity").alias("mean_activity"), F.count(F.lit(1)).alias("cell_hours"))
    )


def visitor_share_by_area(clean: DataFrame, grid: DataFrame) -> DataFrame:
    """Per (area, week from Monday): the share of foreign traffic and its leading country.

    Visitors are all countries but the home network and the unknown one.  Records
    with a NaN total, cells off the grid and cells without an area name are left out.
    ``top_country`` has the greatest sum, the least code on ties, and is null without
    visitors; ``visitor_share`` is null where there was no activity.  Records are
    summed per cell before the grid is joined.
    """
    per_cell = (
        timed(clean)
        .where(~F.isnan("total"))
        .groupBy("cell_id", week_start("date").alias("week_start"), "country_code")
        .agg(F.sum("total").alias("activity"))
    )
    areas = grid.select("cell_id", normalised_area().alias("area")).where("area != ''")
    per_country = (
        per_cell.join(areas, "cell_id")
        .groupBy("area", "week_start", "country_code")
        .agg(F.sum("activity").alias("activity"))
    )
    visitor = ~F.col("country_code").isin(HOME_COUNTRY, UNKNOWN_COUNTRY)
    leading = F.struct("activity", (-F.col("country_code").cast("bigint")).alias("code"))
    return (
        per_country.groupBy("area", "week_start")
        .agg(
            F.sum("activity").alias("activity"),
            F.sum(F.when(visitor, F.col("activity")).otherwise(0.0)).alias("visitor_activity"),
            F.max(F.when(visitor, leading)).alias("top"),
        )
        .select(
            "area",
            "week_start",
            "activity",
            "visitor_activity",
            F.try_divide("visitor_activity", "activity").alias("visitor_share"),
            (-F.col("top.code")).cast("int").alias("top_country"),
        )
    )
