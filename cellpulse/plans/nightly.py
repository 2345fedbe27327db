"""The nightly job: raw files landed since the last run, into the clean table and its reports.

A run takes the files that landed on one UTC date.  It keeps tables of daily batches
under its state folder: ``clean``, ``reports/<name>`` and, by day of landing, ``rejects``.
Only keys that are new or changed are added to the clean table, and only the days
they touch are computed again for the reports; the weekly report needs the other days
of their weeks too and takes them from the stored daily totals.

Every table knows the runs it holds.  A run that stopped halfway is repeated from the
first table that lacks it, and repeating a finished one changes nothing.  The log of
runs is kept with the clean table.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.functions.timecols import MS_PER_DAY
from cellpulse.operators.baselines import weekly_anomalies
from cellpulse.operators.cleaning import clean_rows
from cellpulse.operators.records import mask_cell_ids
from cellpulse.plans.ingest import reason_counts
from cellpulse.plans.merge import date_of_day, read_clean_table, slot_day, with_day
from cellpulse.plans.reports import REPORTS, hourly_totals, report_rows
from cellpulse.schema import KEY, MEASURES, RECORD_COLUMNS
from cellpulse.session import scratch_folder
from cellpulse.sources import daytable
from cellpulse.sources.daytable import DAY
from cellpulse.sources.files import list_files
from cellpulse.sources.lines import parse_lines, read_lines

RUN_COUNTS = ("files", "input_rows", "rejected_rows", "new_keys", "changed_keys", "touched_dates")
REJECT_COLUMNS = "file_path string, line_no bigint, reason string"
REPORT_COLUMNS = {
    "daily_peak_hour": "cell_id string, peak_hour int, activity double",
    "hourly_usage": "cell_id string, hour int, activity double",
    "order_by_activity": "cell_id string, activity double",
    "weekly_anomalies": "cell_id string, week_start date, week_end date, activity double, weekly_mean double, anomalous int",
    "daily_average_activity": "cell_id string, average_activity double",
    "country_categories": "country_code int, hour int, activity double, category string",
}
FIRST_MONDAY = 4  # day number of 1970-01-05


def _take_files(
    spark: SparkSession, files: DataFrame, landed_day: int, root: str, state: str, run: str, salt: str
) -> daytable.Batch:
    """Add the files' accepted lines to the clean table; set the rejected ones aside without their text."""
    parsed_path = scratch_folder(spark, "nightly-lines")
    parsed = mask_cell_ids(parse_lines(read_lines(files, root)), salt)
    parsed.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(parsed_path)
    parsed = spark.read.schema(parsed.schema.add("accepted", "boolean")).parquet(parsed_path)
    rejects = parsed.where("not accepted").select("file_path", "line_no", "reason")
    daytable.append(rejects.withColumn(DAY, F.lit(landed_day).cast("bigint")), f"{state}/rejects", run)
    slot_days = F.collect_set(F.when(F.col("accepted"), slot_day())).alias("days")  # at most one per calendar day
    counts = parsed.agg(*reason_counts(), slot_days).first()

    incoming = clean_rows(parsed.where("accepted").select(*RECORD_COLUMNS)).withColumn(DAY, slot_day())
    stored = read_clean_table(spark, f"{state}/clean", counts["days"]).select(*KEY, F.struct(*MEASURES).alias("held"))
    changes = (
        incoming.join(stored, list(KEY), "left")
        .where(F.col("held").isNull() | (F.struct(*MEASURES) > F.col("held")))
        .withColumn("is_new", F.col("held").isNull())
        .drop("held")
    )

    def facts(added: DataFrame) -> dict:
        found = added.agg(
            F.count_if("is_new").alias("new_keys"),
            F.count_if(~F.col("is_new")).alias("changed_keys"),
            F.collect_set(DAY).alias("touched"),
        ).first()
        return {
            "files": files.count(),
            "input_rows": counts["input_rows"],
            "rejected_rows": counts["malformed_rows"] + counts["missing_key_rows"],
            "touched_dates": len(found["touched"]),
            **found.asDict(),
        }

    return daytable.append(changes, f"{state}/clean", run, facts=facts)


def _update_reports(spark: SparkSession, state: str, run: str, days: list[int]) -> None:
    """Compute the reports again for ``days``, and the weekly one for their weeks."""
    clean = read_clean_table(spark, f"{state}/clean", days)
    hourly_path = scratch_folder(spark, "nightly-hourly")
    hourly_totals(clean).write.parquet(hourly_path)
    hourly = spark.read.parquet(hourly_path)

    def update(name: str) -> None:
        rows = report_rows(name, hourly, clean)
        daytable.append(with_day(rows), f"{state}/reports/{name}", run, replaces=days)

    with ThreadPoolExecutor(len(REPORTS)) as pool:  # small jobs, run side by side
        list(pool.map(update, [name for name in REPORTS if name != "weekly_anomalies"]))
    mondays = {d - (d - FIRST_MONDAY) % 7 for d in days}
    week_days = [monday + k for monday in mondays for k in range(7)]
    daily = read_report(spark, state, "order_by_activity", week_days)
    daytable.append(with_day(weekly_anomalies(daily)), f"{state}/reports/weekly_anomalies", run, replaces=week_days)


def read_report(spark: SparkSession, state: str, name: str, days: list[int] | None = None) -> DataFrame:
    """A stored report, in no order, with its columns as ``run_reports`` writes them but ``date`` last."""
    schema = StructType.fromDDL(REPORT_COLUMNS[name])
    rows = daytable.read(spark, f"{state.rstrip('/')}/reports/{name}", schema, days)
    return rows.select(*schema.names, date_of_day())


def run_log(spark: SparkSession, state: str) -> DataFrame:
    """One row for each run: its date, the lines it read and the keys it added or changed."""
    rows = [
        (dt.date.fromisoformat(b.name), *(b.facts[c] for c in RUN_COUNTS))
        for b in daytable.batches(spark, f"{state.rstrip('/')}/clean")
        if "files" in b.facts  # not a compaction
    ]
    return spark.createDataFrame(rows, "run_date date, " + ", ".join(f"{c} bigint" for c in RUN_COUNTS))


def read_rejects(spark: SparkSession, state: str) -> DataFrame:
    """The rejected lines of all runs: file, line number and reason."""
    schema = StructType.fromDDL(REJECT_COLUMNS)
    return daytable.read(spark, f"{state.rstrip('/')}/rejects", schema).select(*schema.names)


def nightly_refresh(spark: SparkSession, landing: str, state: str, salt: str) -> DataFrame:
    """Run once for every UTC date on which files landed and that has no finished run; return the log.

    Runs go in order of date.  Each reads the files of its own date only.  Files that
    land on a date after its run need a run of their own: land them with a later time.
    """
    if not salt:
        raise ValueError("salt is required")
    state = state.rstrip("/")
    landed = F.floor(F.unix_millis("landed_at") / MS_PER_DAY)
    files = list_files(spark, landing).withColumn("landed_day", landed)
    for row in files.select("landed_day").distinct().orderBy("landed_day").collect():
        run = (dt.date(1970, 1, 1) + dt.timedelta(days=row["landed_day"])).isoformat()
        last = daytable.batches(spark, f"{state}/reports/weekly_anomalies")
        if any(b.name == run for b in last):  # written last, so all the rest is there too
            continue
        held = [b for b in daytable.batches(spark, f"{state}/clean") if b.name == run]
        new = files.where(F.col("landed_day") == row["landed_day"]).drop("landed_day")
        batch = held[0] if held else _take_files(spark, new, row["landed_day"], landing, state, run, salt)
        _update_reports(spark, state, run, batch.facts["touched"])
    return run_log(spark, state)
