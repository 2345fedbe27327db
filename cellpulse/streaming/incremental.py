"""Incremental cleaning and analyses over records that land as files.

Each job is a Structured Streaming query over a file source.  Its micro-batches
go to ``foreachBatch``, which updates stored tables of daily batches:

* the clean rows of the batch are appended (a key keeps its greatest measure tuple), and
* each derived result is recomputed for the days the batch touched only, from
  the stored clean rows of those days, and replaces them at once.

Recomputing touched days (instead of adding deltas to running sums) keeps
results exact when a correction replaces a row and when NaN is involved.  Every
table knows the micro-batches it holds, so the replay of the last one after a
restart neither loses nor double-counts rows; the stream's checkpoint records which
files were consumed, so each file is read once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from cellpulse.functions.timecols import SLOT_MS
from cellpulse.operators.baselines import trailing_week_anomalies
from cellpulse.operators.cleaning import null_key_rows
from cellpulse.operators.countries import country_categories
from cellpulse.operators.records import mask_cell_ids
from cellpulse.operators.usage import daily_activity, hourly_usage
from cellpulse.plans.ingest import REASON_COUNTS, audit_row, reason_counts
from cellpulse.plans.merge import (
    date_of_day,
    read_clean_table,
    read_daily_activity,
    slot_day,
    store_daily_activity,
    upsert_clean,
    with_day,
)
from cellpulse.schema import KEY, RECORD_COLUMNS, STORED_RECORD_SCHEMA, key_not_null
from cellpulse.session import scratch_folder
from cellpulse.sources import daytable
from cellpulse.sources.daytable import DAY
from cellpulse.sources.files import path_exists
from cellpulse.sources.lines import parse_lines, read_lines, relative_path

# Late-data horizon of the late-dropping stream: two days behind the newest slot.
LATE_HORIZON_MS = 2 * 86_400_000
TRAILING_DAYS = 7
# Spark passes over files much older than the newest one seen, a week by default.
# A delayed file must still be read, whatever its age.
NEVER = "36500d"
# Input of one micro-batch.  Every batch computes the days it touches again, so a backlog
# of many small files must not become many batches.
BATCH_BYTES = 1_000_000_000


# --- sources and running -----------------------------------------------------

def _batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader options for micro-batches of so many files, or else of ``BATCH_BYTES``."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def record_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stored activity records arriving as Parquet files, oldest file first."""
    return (
        spark.readStream.schema(STORED_RECORD_SCHEMA)
        .options(**_batch_limit(files_per_batch))
        .option("maxFileAge", NEVER)
        .parquet(source_dir)
    )


def line_file_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw line files arriving under ``root``: their URI, size and landing time, not their content."""
    return (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .options(**_batch_limit(files_per_batch))
        .option("maxFileAge", NEVER)
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("landed_at"))
    )


def start(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    every: str = "1 minute",
    name: str | None = None,
) -> StreamingQuery:
    """Start a continuously running job that processes new files every ``every``."""
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if name:
        writer = writer.queryName(name)
    return writer.trigger(processingTime=every).start()


def run_to_completion(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    name: str | None = None,
) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(handle_batch).option(
        "checkpointLocation", checkpoint_location
    )
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _replace_days(derived: DataFrame, path: str, batch_id: int, days: list[int]) -> None:
    """Store results with a ``date`` in place of what ``path`` held for ``days``."""
    daytable.append(with_day(derived), path, f"batch-{batch_id}", replaces=days)


def _stored_days(spark: SparkSession, path: str, columns: str, days: list[int] | None = None) -> DataFrame:
    """Stored results with the given typed ``columns`` and their ``date``."""
    schema = StructType.fromDDL(columns)
    return daytable.read(spark, path, schema, days).select(*schema.names, date_of_day())


def _write_batch_rows(df: DataFrame, path: str, batch_id: int) -> None:
    """Store rows of one micro-batch under ``batch_id``, replacing a replayed batch."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


# --- clean table --------------------------------------------------------------

def clean_stream_handler(state_root: str, salt: str) -> Callable[[DataFrame, int], None]:
    """Upsert masked clean rows into ``<state_root>/clean``; null-key rows go, masked too, to ``null_keys``."""
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        records = batch.select(*RECORD_COLUMNS, "source_file", "landed_at")
        _write_batch_rows(mask_cell_ids(null_key_rows(records), salt), f"{root}/null_keys", batch_id)
        upsert_clean(spark, f"{root}/clean", records, f"batch-{batch_id}", salt)

    return handle


def clean_result(spark: SparkSession, state_root: str) -> DataFrame:
    return read_clean_table(spark, f"{state_root.rstrip('/')}/clean")


# --- derived results recomputed for touched dates ----------------------------

def _derived_handler(state_root: str, derive: Callable[[DataFrame], DataFrame], result: str):
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        days = upsert_clean(spark, f"{root}/clean", batch, f"batch-{batch_id}")
        if days:
            clean = read_clean_table(spark, f"{root}/clean", days)
            _replace_days(derive(clean), f"{root}/{result}", batch_id, days)

    return handle


def hourly_usage_handler(state_root: str):
    """Keep ``<state_root>/hourly`` equal to hourly usage of all rows seen so far."""
    return _derived_handler(
        state_root, lambda clean: hourly_usage(clean, ordered=False), "hourly"
    )


def hourly_result(spark: SparkSession, state_root: str) -> DataFrame:
    return _stored_days(
        spark, f"{state_root.rstrip('/')}/hourly", "cell_id string, hour int, activity double"
    ).select("cell_id", "date", "hour", "activity")


def country_categories_handler(state_root: str):
    """Keep ``<state_root>/country_categories`` current as rows land."""
    return _derived_handler(state_root, country_categories, "country_categories")


def country_categories_result(spark: SparkSession, state_root: str) -> DataFrame:
    return _stored_days(
        spark,
        f"{state_root.rstrip('/')}/country_categories",
        "country_code int, hour int, activity double, category string",
    ).select("country_code", "date", "hour", "activity", "category")


FLAG_COLUMNS = "cell_id string, activity double, trailing_mean double, anomalous int"


def anomaly_alerts_handler(state_root: str, days: int = TRAILING_DAYS):
    """Keep daily totals and trailing-week flags current; alerts are the flagged rows.

    A change on day d can change the flags of d .. d + days - 1, and those flags
    read totals back to d - days + 1, so the flags of that range are recomputed
    from the stored daily totals and replaced, withdrawing alerts that no
    longer hold.  ``alert_log`` tells which alerts each batch raised or withdrew.
    """
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = upsert_clean(spark, f"{root}/clean", batch, f"batch-{batch_id}")
        if not touched:
            return
        clean = read_clean_table(spark, f"{root}/clean", touched)
        store_daily_activity(daily_activity(clean), f"{root}/daily", f"batch-{batch_id}", touched)
        affected = sorted({d + k for d in touched for k in range(days)})
        window = {d - k for d in affected for k in range(days)}
        flags = trailing_week_anomalies(read_daily_activity(spark, f"{root}/daily", window), days)
        recomputed = scratch_folder(spark, "trailing")
        flags.where(F.unix_date("date").isin(affected)).write.parquet(recomputed)
        flags = spark.read.parquet(recomputed)
        _write_batch_rows(_changed_alerts(spark, root, flags, affected), f"{root}/alert_log", batch_id)
        _replace_days(flags, f"{root}/trailing", batch_id, affected)

    return handle


def _changed_alerts(spark: SparkSession, root: str, flags: DataFrame, days: list[int]) -> DataFrame:
    """Alerts that the new flags of ``days`` raise or withdraw, with ``change`` saying which."""
    columns = ["cell_id", "date", "activity", "trailing_mean"]
    old = _stored_days(spark, f"{root}/trailing", FLAG_COLUMNS, days).where("anomalous = 1").select(*columns)
    new = flags.where("anomalous = 1").select(*columns)
    raised = new.join(old, ["cell_id", "date"], "left_anti").withColumn("change", F.lit("raised"))
    withdrawn = old.join(new, ["cell_id", "date"], "left_anti").withColumn("change", F.lit("withdrawn"))
    return raised.unionByName(withdrawn)


def anomaly_alerts_result(spark: SparkSession, state_root: str) -> DataFrame:
    flags = _stored_days(spark, f"{state_root.rstrip('/')}/trailing", FLAG_COLUMNS)
    return flags.where(F.col("anomalous") == 1).select(
        "cell_id", "date", "activity", "trailing_mean"
    )


# --- late-row dropping ----------------------------------------------------------

def late_drop_handler(state_root: str, horizon_ms: int = LATE_HORIZON_MS):
    """Hourly usage that drops rows more than ``horizon_ms`` behind the newest slot seen.

    The watermark at an arrival (one ``landed_at``) is the greatest slot among
    keyed rows of strictly earlier arrivals, minus the horizon.  Each arrival's
    greatest slot is stored per batch (``<state_root>/batches``), so the files of one
    arrival may fall into several batches.  A row is dropped when its slot's end is
    at or below the watermark; dropped counts are stored as well.

    The batch is read twice: to count its rows by arrival and slot, which is all that
    watermarks and dropped counts need, and to merge the rows that stay.
    """
    root = state_root.rstrip("/")
    newest = F.max(F.when(F.col("keyed"), F.col("slot_ms"))).alias("max_slot_ms")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stats_path = f"{root}/batches"
        counted = scratch_folder(spark, "arrived-slots")
        slots = batch.groupBy("landed_at", "slot_ms").agg(F.max(key_not_null()).alias("keyed"), F.count("*").alias("rows"))
        slots.write.parquet(counted)
        slots = spark.read.schema(slots.schema).parquet(counted)
        arrivals = slots.groupBy("landed_at").agg(newest)
        if path_exists(spark, stats_path):
            # Stored arrivals before this batch's first one count as one row, without a time.
            first = arrivals.agg(F.min("landed_at")).scalar()
            stored = spark.read.parquet(stats_path).where(F.col("batch_id") < batch_id)
            stored = stored.select(F.when(F.col("landed_at") >= first, F.col("landed_at")).alias("landed_at"), "max_slot_ms")
            arrivals = stored.union(arrivals).groupBy("landed_at").agg(F.max("max_slot_ms").alias("max_slot_ms"))
        earlier = Window.orderBy(F.col("landed_at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        marks = arrivals.select("landed_at", F.max("max_slot_ms").over(earlier).alias("_seen_before"))
        late = F.col("slot_ms") + F.lit(SLOT_MS) <= F.col("_seen_before") - F.lit(horizon_ms)
        dropped = F.coalesce(late, F.lit(False))
        stats = slots.join(F.broadcast(marks), "landed_at", "left").groupBy("landed_at").agg(
            newest, F.sum(F.when(dropped, F.col("rows")).otherwise(0)).alias("dropped_rows")
        )
        _write_batch_rows(stats, stats_path, batch_id)
        kept = batch.join(F.broadcast(marks), "landed_at", "left").where(~dropped)
        days = upsert_clean(spark, f"{root}/clean", kept, f"batch-{batch_id}")
        if days:
            clean = read_clean_table(spark, f"{root}/clean", days)
            _replace_days(hourly_usage(clean, ordered=False), f"{root}/hourly", batch_id, days)

    return handle


def dropped_rows(spark: SparkSession, state_root: str) -> int:
    stats = spark.read.parquet(f"{state_root.rstrip('/')}/batches")
    return int(stats.agg(F.sum("dropped_rows")).collect()[0][0] or 0)


# --- ingest audit of landing files ------------------------------------------------

def ingest_audit_handler(state_root: str, source_root: str):
    """Running audit of landed line files: counts per batch, and the accepted keys seen so far.

    A batch adds the keys that its days didn't hold yet, as pairs of hashes, and never
    rewrites earlier ones.  Both kinds of counts are kept in the key table's log.
    """
    root = state_root.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = batch.select(relative_path(F.col("path"), source_root).alias("file_path"), "size", "landed_at")
        parsed = scratch_folder(spark, "audited-lines")
        hashes = F.xxhash64(*KEY).alias("k1"), F.xxhash64(F.lit(1), *KEY).alias("k2")
        parse_lines(read_lines(files, source_root)).select("reason", slot_day().alias(DAY), *hashes).write.parquet(parsed)
        lines = spark.read.parquet(parsed)
        counts = lines.agg(*reason_counts()).first().asDict()
        keys = lines.where(F.col("reason").isNull()).select(DAY, "k1", "k2").distinct()
        days = [r[DAY] for r in keys.select(DAY).distinct().collect()]  # at most one per calendar day
        known = daytable.read(spark, f"{root}/keys", KEY_HASHES, days).select("k1", "k2")
        new = keys.join(known, ["k1", "k2"], "left_anti")
        daytable.append(
            new, f"{root}/keys", f"batch-{batch_id}", facts=lambda added: counts | {"output_rows": added.count()}
        )

    return handle


KEY_HASHES = StructType().add("k1", LongType()).add("k2", LongType())


def ingest_audit_result(spark: SparkSession, state_root: str) -> DataFrame:
    """The audit of all files so far, summed from the log."""
    counts = [b.facts for b in daytable.batches(spark, f"{state_root.rstrip('/')}/keys")]
    total = {name: sum(c[name] for c in counts) for name in (*REASON_COUNTS, "output_rows")}
    return audit_row(spark.createDataFrame([total], ", ".join(f"{name} bigint" for name in total)))
