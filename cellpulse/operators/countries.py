"""Country and whole-network analyses: hourly totals, bands, channels and ranks.

Groups here are (country, date, hour) or (date, hour): small in number, but a
single group can hold a large share of all records (the home network carries
much of the traffic).  Partial aggregation before the shuffle keeps each group's
data crossing the network to one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.functions.measures import band
from cellpulse.operators.usage import peak_of, timed

CHANNELS = (
    ("data", ("internet",)),
    ("calls", ("call_in", "call_out")),
    ("sms", ("sms_in", "sms_out")),
)


def country_hourly_activity(clean: DataFrame) -> DataFrame:
    """Total activity of each country code per UTC date and hour, over all cells."""
    return (
        timed(clean)
        .groupBy("country_code", "date", "hour")
        .agg(F.sum("total").alias("activity"))
    )


def country_categories(clean: DataFrame, medium_above: float | None = 100.0) -> DataFrame:
    """Band each country-hour total; ``medium_above=None`` gives the legacy bands."""
    return country_hourly_activity(clean).withColumn(
        "category", band("activity", medium_above=medium_above)
    )


def country_channel_categories(clean: DataFrame) -> DataFrame:
    """Band each country-hour separately for data, calls and SMS.

    The three sums come from one aggregate; ``stack`` then turns them into three
    rows, so a channel that only carried zeros still gets its row.
    """
    t = timed(clean)
    sums = []
    for name, measures in CHANNELS:
        expr = F.col(measures[0])
        for m in measures[1:]:
            expr = expr + F.col(m)
        sums.append(F.sum(expr).alias(name))
    per_hour = t.groupBy("country_code", "date", "hour").agg(*sums)
    stacked = per_hour.select(
        "country_code",
        "date",
        "hour",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("channel"), F.col(name).alias("activity"))
                    for name, _ in CHANNELS
                ]
            )
        ).alias("_c"),
    )
    return stacked.select(
        "country_code",
        "date",
        "hour",
        F.col("_c.channel").alias("channel"),
        F.col("_c.activity").alias("activity"),
        band(F.col("_c.activity")).alias("category"),
    )


def country_daily_activity(clean: DataFrame) -> DataFrame:
    """Per (country, UTC date): activity, distinct cells and record count."""
    return (
        timed(clean)
        .groupBy("country_code", "date")
        .agg(
            F.sum("total").alias("activity"),
            F.count_distinct("cell_id").alias("cells"),
            F.count(F.lit(1)).alias("records"),
        )
    )


def daily_country_rank(clean: DataFrame) -> DataFrame:
    """Rank country codes within each UTC day by activity; ties share a rank, NaN greatest.

    The window holds one row per country and day, a bounded set.
    """
    daily = (
        timed(clean)
        .groupBy("country_code", "date")
        .agg(F.sum("total").alias("activity"))
    )
    w = Window.partitionBy("date").orderBy(F.col("activity").desc())
    return daily.withColumn("rank", F.rank().over(w).cast("int"))


def network_hourly_activity(clean: DataFrame) -> DataFrame:
    """Whole-network activity per UTC date and hour, with record and distinct cell counts."""
    return (
        timed(clean)
        .groupBy("date", "hour")
        .agg(
            F.sum("total").alias("activity"),
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("cell_id").alias("cells"),
        )
    )


def network_peak_hour(clean: DataFrame) -> DataFrame:
    """Busiest network hour of each UTC day, earliest on ties, NaN greatest."""
    hourly = (
        timed(clean).groupBy("date", "hour").agg(F.sum("total").alias("activity"))
    )
    return (
        hourly.groupBy("date")
        .agg(peak_of("activity", F.col("hour")).alias("_pk"))
        .select(
            "date",
            (-F.col("_pk.p")).cast("int").alias("peak_hour"),
            F.col("_pk.v").alias("activity"),
        )
    )
