"""The six standard analyses of a stored clean table, each written to its own folder.

Five of the six derive from one hourly table of (cell, date, hour) with the sum
and number of records, written once to the output folder and read back by each
analysis; only the country bands need the country, and scan the clean table
again.  So all six cost two scans of the clean table, not six.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators.baselines import weekly_anomalies
from cellpulse.operators.countries import country_categories
from cellpulse.operators.usage import peak_of, timed
from cellpulse.sources.files import path_exists

REPORTS = (
    "daily_peak_hour",
    "hourly_usage",
    "order_by_activity",
    "weekly_anomalies",
    "daily_average_activity",
    "country_categories",
)


def hourly_totals(clean: DataFrame) -> DataFrame:
    """Per (cell, UTC date, hour): the activity sum and the number of records."""
    return (
        timed(clean)
        .groupBy("cell_id", "date", "hour")
        .agg(F.sum("total").alias("activity"), F.count(F.lit(1)).alias("records"))
    )


def _daily(hourly: DataFrame) -> DataFrame:
    return hourly.groupBy("cell_id", "date").agg(
        F.sum("activity").alias("activity"), F.sum("records").alias("records")
    )


def report_rows(name: str, hourly: DataFrame, clean: DataFrame) -> DataFrame:
    """One report, from the hourly totals or, for the country bands, the clean rows."""
    if name == "daily_peak_hour":
        return (
            hourly.groupBy("cell_id", "date")
            .agg(peak_of("activity", F.col("hour")).alias("_pk"))
            .select(
                "cell_id",
                "date",
                (-F.col("_pk.p")).cast("int").alias("peak_hour"),
                F.col("_pk.v").alias("activity"),
            )
            .orderBy("cell_id", "date")
        )
    if name == "hourly_usage":
        return hourly.select("cell_id", "date", "hour", "activity").orderBy(
            "cell_id", "date", "hour"
        )
    if name == "order_by_activity":
        return _daily(hourly).select("cell_id", "date", "activity").orderBy(
            F.col("activity").desc(), "cell_id", "date"
        )
    if name == "weekly_anomalies":
        return weekly_anomalies(_daily(hourly).select("cell_id", "date", "activity"))
    if name == "daily_average_activity":
        return _daily(hourly).select(
            "cell_id", "date", (F.col("activity") / F.col("records")).alias("average_activity")
        )
    if name == "country_categories":
        return country_categories(clean)
    raise ValueError(f"unknown report {name!r}; choose from {', '.join(REPORTS)} or 'all'")


def run_reports(
    spark: SparkSession, clean: DataFrame, output_root: str, which: str = "all"
) -> DataFrame:
    """Write the chosen report (or all six) under ``output_root/<report>``.

    Returns a small manifest: one row per written report with its folder and
    row count, read back from storage.
    """
    names = REPORTS if which == "all" else (which,)
    for n in names:
        if n not in REPORTS:
            raise ValueError(f"unknown report {n!r}; choose from {', '.join(REPORTS)} or 'all'")
    if path_exists(spark, output_root):
        raise FileExistsError(f"report folder already exists: {output_root}")
    root = output_root.rstrip("/")
    hourly = None
    if any(n != "country_categories" for n in names):
        hourly_path = f"{root}/_hourly_totals"
        hourly_totals(clean).write.mode("errorifexists").parquet(hourly_path)
        hourly = spark.read.parquet(hourly_path)
    manifest = []
    for n in names:
        path = f"{root}/{n}"
        report_rows(n, hourly, clean).write.mode("errorifexists").parquet(path)
        manifest.append((n, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(manifest, "report string, path string, rows long")
