"""Outages of cells, from their hourly load counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def cell_outages(load: DataFrame) -> DataFrame:
    """Every unbroken run of silent hours between two hours in which a cell reports.

    A cell reports in a UTC clock hour when ``load`` has a finite ``load_mb`` of 0
    or more for it; null, NaN and negative readings are no reports.  Silence before
    the first report or after the last is no outage.  Repeated readings of an hour
    collapse before the window, so a window holds a cell's hours, never its rows.
    """
    hour = F.floor(F.unix_seconds("hour_start") / SECONDS_PER_HOUR)
    reported = (
        load.where((F.col("load_mb") >= 0) & (F.col("load_mb") < float("inf")))
        .select("cell_id", hour.alias("hour"))
        .distinct()
    )
    following = F.lead("hour").over(Window.partitionBy("cell_id").orderBy("hour"))
    return (
        reported.withColumn("back", following)
        .where("back > hour + 1")
        .select(
            "cell_id",
            F.timestamp_seconds((F.col("hour") + 1) * SECONDS_PER_HOUR).alias("outage_start"),
            F.timestamp_seconds(F.col("back") * SECONDS_PER_HOUR).alias("outage_end"),
            (F.col("back") - F.col("hour") - 1).alias("hours"),
        )
    )
