"""Ingest of raw line files: audits and the cleaning job that stores the clean table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellpulse.operators.cleaning import clean_rows
from cellpulse.operators.records import mask_cell_ids
from cellpulse.operators.usage import preview_records
from cellpulse.schema import KEY, RECORD_COLUMNS
from cellpulse.session import scratch_folder
from cellpulse.sources.files import path_exists
from cellpulse.sources.lines import MALFORMED, MISSING_KEY, is_data_line, parse_lines

log = logging.getLogger(__name__)


REASON_COUNTS = ("input_rows", "malformed_rows", "missing_key_rows", "accepted_rows")


def reason_counts() -> list[Column]:
    """Aggregates over parsed lines: all data lines, the rejected ones by reason, the accepted ones."""
    reason = F.col("reason")
    counted = (F.lit(1), F.when(reason == MALFORMED, 1), F.when(reason == MISSING_KEY, 1), F.when(reason.isNull(), 1))
    return [F.count(rows).alias(name) for name, rows in zip(REASON_COUNTS, counted)]


def audit_row(counts: DataFrame) -> DataFrame:
    """The audit from its counts: ``REASON_COUNTS`` and ``output_rows``, the distinct accepted keys."""
    return counts.select(
        "input_rows",
        "output_rows",
        (F.col("accepted_rows") - F.col("output_rows")).alias("duplicate_rows"),
        "malformed_rows",
        "missing_key_rows",
        (F.col("input_rows") != F.col("output_rows")).alias("rows_differ"),
    )


def ingest_audit(lines: DataFrame) -> DataFrame:
    """One row accounting for every data line: kept, duplicate and rejected by reason.

    ``output_rows`` is the number of distinct keys among accepted lines, counted
    in the same aggregate as the reasons (a distinct count over the accepted
    lines' keys), so the audit is a single scan with no join.
    """
    accepted_key = F.when(F.col("reason").isNull(), F.struct(*[F.col(k) for k in KEY]))
    return audit_row(parse_lines(lines).agg(*reason_counts(), F.count_distinct(accepted_key).alias("output_rows")))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: data lines, accepted lines and rejects by reason.

    Every file with a line (its header at least) gets a row, also when it holds
    no data line.  One scan counts both.
    """
    every = parse_lines(lines, only_data=False)
    data, reason = F.col("is_data"), F.col("reason")
    return every.groupBy("file_path").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & reason.isNull()).alias("accepted_lines"),
        F.count_if(data & (reason == MALFORMED)).alias("malformed_lines"),
        F.count_if(data & (reason == MISSING_KEY)).alias("missing_key_lines"),
    )


def feed_reconciliation(manifest: DataFrame, records: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: the rows its sender announced next to the rows that landed in either feed.

    ``landed_rows`` counts stored records and data lines, repeated ones included.
    ``status`` is ``unannounced`` for a file that is not in the manifest, ``missing``
    for one that never landed, else ``short``, ``surplus`` or ``complete``.  Rows
    collapse to one per file and task before the shuffle.
    """

    def landed(files: DataFrame, path: str, rows: Column) -> DataFrame:
        return files.select(
            F.col(path).alias("file_path"),
            F.lit(None).cast("string").alias("feed_id"),
            F.lit(None).cast("bigint").alias("announced_rows"),
            rows.cast("bigint").alias("rows"),
        )

    announced = manifest.select(
        "file_path", "feed_id", "announced_rows", F.lit(None).cast("bigint").alias("rows")
    )
    every = announced.union(landed(records, "source_file", F.lit(1))).union(
        landed(lines, "file_path", is_data_line())
    )
    difference = F.col("landed_rows") - F.col("announced_rows")
    return (
        every.groupBy("file_path")
        .agg(
            F.max("feed_id").alias("feed_id"),
            F.max("announced_rows").alias("announced_rows"),
            F.sum("rows").alias("found"),
        )
        .withColumn("landed_rows", F.coalesce("found", F.lit(0)))
        .select(
            "file_path",
            "feed_id",
            "announced_rows",
            "landed_rows",
            F.when(F.col("announced_rows").isNull(), "unannounced")
            .when(F.col("found").isNull(), "missing")
            .when(difference < 0, "short")
            .when(difference > 0, "surplus")
            .otherwise("complete")
            .alias("status"),
        )
    )


@dataclass
class IngestReport:
    """Counts of one cleaning run; ``input = output + duplicates + rejects``."""

    input_rows: int
    output_rows: int
    malformed_rows: int
    missing_key_rows: int
    clean_path: str
    rejects_path: str
    preview: list = field(default_factory=list)

    @property
    def duplicate_rows(self) -> int:
        return self.input_rows - self.output_rows - self.malformed_rows - self.missing_key_rows

    @property
    def rows_differ(self) -> bool:
        return self.input_rows != self.output_rows


def clean_records(
    spark: SparkSession,
    lines: DataFrame,
    output_root: str,
    salt: str,
    header: bool = True,
    on_invalid: str = "set_aside",
) -> IngestReport:
    """The pre-processing job: parse, reject, mask, fill, deduplicate, store and count.

    Writes ``<output_root>/rejects`` (file, line number, reason; never the raw text,
    which holds unmasked ids) and ``<output_root>/clean`` (masked clean records),
    failing before writing anything if ``output_root`` exists.  Counts come from
    observations on the writes of this run, not from extra scans.

    ``on_invalid="fail"`` raises (after storing the rejects, before the clean
    table) when any line is rejected, for feeds that must be complete.
    """
    if not salt:
        raise ValueError("salt is required")
    if on_invalid not in ("set_aside", "fail"):
        raise ValueError("on_invalid must be 'set_aside' or 'fail'")
    if path_exists(spark, output_root):
        raise FileExistsError(f"output folder already exists: {output_root}")
    root = output_root.rstrip("/")
    clean_path, rejects_path = f"{root}/clean", f"{root}/rejects"

    # Each line is read and parsed once.  Ids are masked before anything is stored, and
    # accepted and rejected lines lie in folders of their own.
    parsed_path = scratch_folder(spark, "parsed-lines")
    seen = Observation("ingest_lines")
    parsed = mask_cell_ids(parse_lines(lines, header), salt).observe(seen, *reason_counts())
    parsed.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(parsed_path)
    parsed = spark.read.schema(parsed.schema.add("accepted", "boolean")).parquet(parsed_path)
    rejects = parsed.where(~F.col("accepted")).select("file_path", "line_no", "reason")
    rejects.write.mode("errorifexists").parquet(rejects_path)
    rejected = seen.get["malformed_rows"] + seen.get["missing_key_rows"]
    if on_invalid == "fail" and rejected:
        raise ValueError(f"{rejected} invalid lines; see {rejects_path}")
    stored = Observation("ingest_clean")
    clean = clean_rows(parsed.where("accepted").select(*RECORD_COLUMNS))
    clean.observe(stored, F.count(F.lit(1)).alias("output_rows")).write.mode("errorifexists").parquet(clean_path)

    lines_seen, kept = seen.get, stored.get
    preview = preview_records(spark.read.parquet(clean_path)).collect()
    report = IngestReport(
        input_rows=int(lines_seen["input_rows"]),
        output_rows=int(kept["output_rows"]),
        malformed_rows=int(lines_seen["malformed_rows"]),
        missing_key_rows=int(lines_seen["missing_key_rows"]),
        clean_path=clean_path,
        rejects_path=rejects_path,
        preview=[r.asDict() for r in preview],
    )
    log.info(
        "ingest: input=%d output=%d duplicates=%d malformed=%d missing_key=%d",
        report.input_rows,
        report.output_rows,
        report.duplicate_rows,
        report.malformed_rows,
        report.missing_key_rows,
    )
    for row in report.preview:
        log.info("preview: %s", row)
    return report
