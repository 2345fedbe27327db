"""Learned analyses: profile clusters, next-day forecasts and anomaly scores.

Features are built with DataFrame aggregates and windows over bounded groups
(a cell's days, a cell's hours of the day); models are Spark ML estimators
(k-means and linear regression), whose training passes are distributed
aggregations over the feature rows.  Nothing is collected to the driver except
the fitted coefficients and centres.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellpulse.operators.usage import HOURS, hourly_usage, hours_of_day
from cellpulse.session import scratch_folder

PROFILE_CLUSTERS = 4
SEED = 42
PRIOR_DAYS = 7  # days of the network's own shape that every cell's shape starts from
HISTORY_DAYS = 56  # days before the forecast day that a forecast looks at
HOUR_COLUMNS = [f"h{h:02d}" for h in range(HOURS)]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to shared scratch storage, so that fitting and scoring read them instead of the records."""
    folder = scratch_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _known_hours(clean: DataFrame) -> DataFrame:
    """Hourly totals per cell-day in columns ``h00``..``h23``, with NaN hours as null."""
    return hours_of_day(clean).select(
        "cell_id", "date", *[F.when(~F.isnan(h), F.col(h)).alias(h) for h in HOUR_COLUMNS]
    )


def hour_profiles(clean: DataFrame) -> DataFrame:
    """Each cell's average 24-hour shape: the share of its mean hourly activity per hour.

    Hours are averaged over the dates that have them; NaN hours are left out and
    hours a cell never reported count as zero.  ``days`` counts the dates behind each
    hour.  Cells with no positive activity have no shape and give no row.
    """
    means = [F.coalesce(F.avg(h), F.lit(0.0)) for h in HOUR_COLUMNS]
    cells = _known_hours(clean).groupBy("cell_id").agg(
        F.array(*means).alias("means"), F.array(*[F.count(h) for h in HOUR_COLUMNS]).alias("days")
    )
    total = F.aggregate("means", F.lit(0.0), lambda a, x: a + x)
    return cells.withColumn("_total", total).where("_total > 0").select(
        "cell_id", F.transform("means", lambda m: m / F.col("_total")).alias("profile"), "days"
    )


def cell_profile_clusters(clean: DataFrame, k: int = PROFILE_CLUSTERS, seed: int = SEED) -> DataFrame:
    """Cluster cells by the shape of their average day (k-means on the hourly shares).

    Shapes, not volumes, are compared, so a quiet residential cell and a busy
    one with the same evening peak fall together.  A cell with few records has a
    ragged shape by chance.  So every shape is drawn towards the network's, the more
    the fewer days it rests on, and counts in the fit by its number of hours: sparse
    cells join a cluster but form none.  Output: ``cell_id``, ``cluster``, ``peak_hour``
    of the cell's shape and the ``profile`` itself; no rows if no cell has a shape.
    """
    hours = F.aggregate("days", F.lit(0.0), lambda a, n: a + n)
    profiles = _stored(hour_profiles(clean).withColumn("hours", hours), "profiles")
    network = profiles.agg(
        F.sum("hours"), *[F.sum(F.col("profile")[h] * F.col("hours")) for h in range(HOURS)]
    ).first()
    peak = (F.array_position("profile", F.array_max("profile")) - 1).cast("int").alias("peak_hour")
    if network[0] is None:
        return profiles.select("cell_id", F.lit(0).alias("cluster"), peak, "profile")
    shape = F.array(*[F.lit(v / network[0]) for v in network[1:]])
    own = F.transform("days", lambda n: n / (n + PRIOR_DAYS))
    drawn = F.transform(
        F.arrays_zip(F.col("profile").alias("p"), shape.alias("g"), own.alias("w")),
        lambda x: x["w"] * x["p"] + (1 - x["w"]) * x["g"],
    )
    features = profiles.withColumn("features", array_to_vector(drawn))
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="hours")
    assigned = kmeans.fit(features).transform(features)
    return assigned.select("cell_id", F.col("cluster").cast("int").alias("cluster"), peak, "profile")


FORECAST_FEATURES = ("yesterday", "week_ago", "week_mean", "weekday_mean", "evening", "evening_week_ago")


def _daily_features(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every cell on every day from ``first`` to the day after ``last``, with its history before that day.

    Days without records count as zero activity.
    """
    days = F.explode(F.sequence(F.lit(first), F.lit(last + dt.timedelta(days=1)))).alias("date")
    grid = daily.select("cell_id").distinct().select("cell_id", days)
    filled = grid.join(daily, ["cell_id", "date"], "left").fillna(0.0, ["activity", "evening"])
    by_cell = Window.partitionBy("cell_id").orderBy("date")
    by_weekday = Window.partitionBy("cell_id", F.weekday("date")).orderBy("date")
    return filled.select(
        "cell_id",
        "date",
        "activity",
        F.lag("activity", 1).over(by_cell).alias("yesterday"),
        F.lag("activity", 7).over(by_cell).alias("week_ago"),
        F.avg("activity").over(by_cell.rowsBetween(-7, -1)).alias("week_mean"),
        F.avg("activity").over(by_weekday.rowsBetween(-4, -1)).alias("weekday_mean"),
        F.lag("evening", 1).over(by_cell).alias("evening"),
        F.lag("evening", 7).over(by_cell).alias("evening_week_ago"),
    )


def next_day_activity_forecast(clean: DataFrame) -> DataFrame:
    """Forecast each cell's total activity for the day after the last day with data.

    The day is the same for all cells.  A linear model is fitted over all cells and
    days of the last ``HISTORY_DAYS``, on the totals of yesterday and a week ago, the
    means of the last seven days and of the same weekday, and the totals of the evening
    hours (from 18:00 UTC) yesterday and a week ago.  Output: ``cell_id``,
    ``forecast_date``, ``forecast`` (never below 0) of every cell with records in
    that time.  With a week of data or less, the forecast is the mean of those days.
    """
    hours = [F.coalesce(F.col(h), F.lit(0.0)) for h in HOUR_COLUMNS]
    daily = _stored(
        _known_hours(clean).select(
            "cell_id", "date", sum(hours[1:], hours[0]).alias("activity"), sum(hours[19:], hours[18]).alias("evening")
        ),
        "daily-totals",
    )
    last = daily.agg(F.max("date")).first()[0]
    if last is None:
        return daily.select("cell_id", F.col("date").alias("forecast_date"), F.col("activity").alias("forecast"))
    recent = daily.where(F.col("date") > F.lit(last - dt.timedelta(days=HISTORY_DAYS)))
    first = recent.agg(F.min("date")).first()[0]
    features = _stored(_daily_features(recent, first, last), "daily-features")
    target = features.where(F.col("date") > F.lit(last))
    train = features.where(F.col("date") <= F.lit(last)).dropna(subset=list(FORECAST_FEATURES))
    if train.isEmpty():
        forecast = F.col("week_mean")
    else:
        assembler = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
        regression = LinearRegression(featuresCol="features", labelCol="activity", regParam=0.01, solver="normal")
        target = regression.fit(assembler.transform(train)).transform(
            assembler.transform(target.fillna(0.0, list(FORECAST_FEATURES)))
        )
        forecast = F.greatest("prediction", F.lit(0.0))
    return target.select("cell_id", F.col("date").alias("forecast_date"), forecast.alias("forecast"))


def learned_anomaly_scores(clean: DataFrame) -> DataFrame:
    """Score each cell-hour by how far it is from what a model trained on all cells expects.

    The model is a linear regression of ``log1p(activity)`` on the cell's usual
    level for that hour of day, the cell's overall level, and hour-of-day and
    weekday indicators, fitted over every cell-hour of the history.  The score is
    the residual in units of the residuals' standard deviation, so large
    positive scores are unusually busy hours.  NaN hours get no score.
    """
    hourly = hourly_usage(clean, ordered=False).where(~F.isnan("activity") & (F.col("activity") >= 0))
    y = F.log1p("activity")
    base = hourly.withColumn("y", y)
    by_cell_hour = Window.partitionBy("cell_id", "hour")
    by_cell = Window.partitionBy("cell_id")
    feats = base.withColumn("hour_level", F.avg("y").over(by_cell_hour)).withColumn(
        "cell_level", F.avg("y").over(by_cell)
    ).withColumn("weekday", F.dayofweek("date"))
    indicators = [(F.col("hour") == h).cast("double").alias(f"h{h}") for h in range(1, HOURS)] + [
        (F.col("weekday") == d).cast("double").alias(f"d{d}") for d in range(2, 8)
    ]
    cols = ["hour_level", "cell_level"] + [f"h{h}" for h in range(1, HOURS)] + [
        f"d{d}" for d in range(2, 8)
    ]
    table = feats.select("cell_id", "date", "hour", "activity", "y", "hour_level", "cell_level", *indicators)
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    data = assembler.transform(table)
    model = LinearRegression(featuresCol="features", labelCol="y", regParam=0.001, solver="normal").fit(data)
    scored = model.transform(data).withColumn("_res", F.col("y") - F.col("prediction"))
    spread = scored.agg(F.stddev_pop("_res")).scalar()
    return scored.select(
        "cell_id",
        "date",
        "hour",
        "activity",
        F.expm1("prediction").alias("expected"),
        (F.col("_res") / spread).alias("score"),
    )
