"""Raw tab-separated activity files: the line table, parsing and reject reasons.

Files are listed by the file system itself, so every name counts, and large ones are
cut into splits that different tasks read.  A line belongs to the split in which it
starts.  Its number follows from the lines that start in the splits before, which are
counted first for files of more than one split.  Every line keeps its exact text
(carriage returns, byte-order marks and tabs included).

Parsing rules:

* line 1 of every file is a header and is skipped, whatever it holds;
* one trailing carriage return is dropped and empty lines are ignored;
* the other lines are data lines, split on tabs, fields taken verbatim, an
  empty field being null;
* ``malformed``: not exactly eight fields, or a non-empty field that does not
  parse (slot as a 64-bit integer, country as a 32-bit integer, measures as
  decimal, exponent or ``NaN`` doubles);
* otherwise ``missing_key`` when the cell, slot or country is null;
* otherwise the line is accepted.

All of it is built-in column expressions: no Python runs per line.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cellpulse.schema import KEY, RECORD_COLUMNS, RECORD_TYPES
from cellpulse.sources.files import CHUNK_BYTES, filesystem, list_files

FIELD_COUNT = len(RECORD_COLUMNS)
MALFORMED = "malformed"
MISSING_KEY = "missing_key"

# Accepted spellings of numbers in the feed: integers for slot and country;
# decimals, exponent form or NaN for measures.
INTEGER_PATTERN = r"[+-]?[0-9]+"
DOUBLE_PATTERN = r"NaN|[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# A well-formed data line: eight tab-separated fields, each empty or well spelled.
# \A and \z anchor at the very ends (``$`` would also match before a final CR).
LINE_PATTERN = (
    r"\A[^\t]*"
    + "".join(rf"\t(?:{INTEGER_PATTERN})?" for _ in range(2))
    + "".join(rf"\t(?:{DOUBLE_PATTERN})?" for _ in range(5))
    + r"\z"
)


SPLIT_BYTES = 128_000_000  # of a file read by one task


def relative_path(uri: Column, root: str) -> Column:
    """Path of a file below ``root``, with a leading slash, from the reader's file URI."""
    root_path = root.rstrip("/")
    if "://" in root_path:
        root_path = root_path.split("://", 1)[1]
        root_path = root_path[root_path.index("/"):] if "/" in root_path else ""
    elif root_path.startswith("file:"):
        root_path = root_path[len("file:"):]
    # In a URI, unlike in a form, a plus sign stands for itself.
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    start = F.locate(root_path + "/", decoded) + len(root_path)
    return F.substring(decoded, start, F.length(decoded))


def read_line_files(spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Every file found at any depth under ``root`` as ``(file_path, line_no, line, landed_at)``.

    ``file_path`` is the file's path relative to ``root`` (with a leading slash)
    and ``landed_at`` the file's modification time, the moment it landed.
    Header and empty lines are included; nothing is trimmed or parsed.  A file's
    final newline ends its last line and does not start a new one.
    """
    return read_lines(list_files(spark, root), root, split_bytes)


def read_lines(files: DataFrame, root: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The lines of listed files (``file_path, size, landed_at``) under ``root``."""
    every = files.where("size > 0").select(
        "*", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias("start")
    )
    splits = every.withColumn("stop", F.least("size", F.col("start") + split_bytes))
    several = F.col("size") > split_bytes
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    counted = _spread(splits.where(several)).mapInArrow(_line_counter(root), _SPLIT + ", lines bigint")
    first = F.lit(1) + F.coalesce(F.sum("lines").over(before), F.lit(0))
    columns = ["file_path", "landed_at", "start", "stop"]
    numbered = splits.where(~several).select(*columns, F.lit(1).cast("bigint").alias("first")).union(
        counted.select(*columns, first.alias("first"))
    )
    return _spread(numbered).mapInArrow(
        _line_reader(root), "file_path string, line_no bigint, line string, landed_at timestamp"
    )


_SPLIT = "file_path string, landed_at timestamp, start bigint, stop bigint"


def _spread(splits: DataFrame) -> DataFrame:
    """Deal splits over the session's shuffle partitions: they hold names, not data."""
    return splits.repartition(int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path", "start")


def _line_counter(root: str):
    """Counts the lines that start in each split."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(root)
        for batch in batches:
            counts = []
            for path, start, stop in zip(*(batch[c].to_pylist() for c in ("file_path", "start", "stop"))):
                with files.open_input_file(base + path) as file:
                    # A line starts after each newline, and at the start of the file.
                    file.seek(max(start - 1, 0))
                    left, lines = stop - 1 - max(start - 1, 0), int(start == 0)
                    while left > 0 and (chunk := file.read(min(left, CHUNK_BYTES))):
                        lines += chunk.count(b"\n")
                        left -= len(chunk)
                counts.append(lines)
            columns = [batch[c] for c in ("file_path", "landed_at", "start", "stop")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(counts, pa.int64())], names=["file_path", "landed_at", "start", "stop", "lines"]
            )

    return run


def _lines_of(file, start: int, stop: int) -> Iterator[list[bytes]]:
    """The lines that start in a split, some megabytes at a time."""
    at = max(start - 1, 0)
    file.seek(at)
    rest = [b""]  # of the line that the chunk before left open
    skip = start > 0  # up to the first line that starts here
    while chunk := file.read(CHUNK_BYTES):
        if skip:
            cut = chunk.find(b"\n") + 1
            if not cut:
                at += len(chunk)
                continue
            at, chunk, skip = at + cut, chunk[cut:], False
            if at >= stop:
                return
        *lines, last = chunk.split(b"\n")
        if lines:
            lines[0] = b"".join([*rest, lines[0]])
            begin = at - sum(map(len, rest))
            if begin + sum(map(len, lines)) + len(lines) >= stop:  # some lines start after the split
                kept = 0
                while kept < len(lines) and begin < stop:
                    begin += len(lines[kept]) + 1
                    kept += 1
                yield lines[:kept]
                if begin >= stop:
                    return
            else:
                yield lines
            rest = []
        rest.append(last)
        at += len(chunk)
    if not skip and any(rest):
        yield [b"".join(rest)]


def _line_reader(root: str):
    """Reads the numbered lines of each split."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = filesystem(root)
        for batch in batches:
            for k in range(batch.num_rows):
                path, start, stop, number = (batch[c][k].as_py() for c in ("file_path", "start", "stop", "first"))
                with files.open_input_file(base + path) as file:
                    for lines in _lines_of(file, start, stop):
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([path]).take(pa.array([0] * len(lines))),
                                pa.array(range(number, number + len(lines)), pa.int64()),
                                pa.array(lines, pa.binary()).view(pa.string()),  # the bytes as they are
                                batch["landed_at"].take(pa.array([k] * len(lines))),
                            ],
                            names=["file_path", "line_no", "line", "landed_at"],
                        )
                        number += len(lines)

    return run


def is_data_line() -> Column:
    """Whether a row of a line table is a data line: not line 1, and not empty."""
    return (F.col("line_no") != 1) & ~F.col("line").isin("", "\r")


def bind_renamed_records(feed: DataFrame, names: dict[str, str]) -> DataFrame:
    """Bind a feed with its own column names to the eight-column record schema.

    ``names`` maps the feed's column names to the record columns.  Every row stays:
    a text value that is not spelled as its type, or does not fit it, becomes null.
    Column order does not matter and unmapped columns are dropped.  A mapped column
    that the feed lacks, or a record column without a source, is an error.
    """
    missing = [c for c in names if c not in feed.columns]
    unbound = sorted(set(RECORD_COLUMNS) - set(names.values()))
    if missing or unbound:
        raise ValueError(f"columns missing from the feed: {missing}; record columns without a source: {unbound}")
    sources = {record: source for source, record in names.items()}
    bound = []
    for name in RECORD_COLUMNS:
        source = sources[name]
        value = F.col("`" + source.replace("`", "``") + "`")
        if name != "cell_id" and feed.schema[source].dataType == StringType():
            pattern = INTEGER_PATTERN if name in KEY else DOUBLE_PATTERN
            value = F.when(value.rlike(rf"\A(?:{pattern})\z"), value)
        bound.append(value.try_cast(RECORD_TYPES[name]).alias(name))
    return feed.select(*bound)


def parse_lines(lines: DataFrame, header: bool = True, only_data: bool = True) -> DataFrame:
    """Classify and type the data lines of a line table.

    Input: ``file_path``, ``line_no``, ``line`` (other columns pass through).
    Output: one row per data line (headers and empty lines removed) with the
    eight typed record columns and ``reason``: null for accepted lines,
    ``malformed`` or ``missing_key`` otherwise.  Typed values of a malformed line
    are not meaningful; every consumer drops them (scans and cleaning keep only
    the other lines, rejects keep only the reason).

    One anchored regular expression checks the field count and the spelling of
    every field; ``try_cast`` then types the fields, and an integer that does not
    fit its type (a country code beyond 32 bits) also makes the line malformed.
    With ``header=False`` line 1 is data too (for feeds written without headers).
    With ``only_data=False`` all lines stay, and ``is_data`` tells them apart.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    data = lines.select(*[c for c in lines.columns if c != "line"], text.alias("_text"))
    is_data = (F.col("_text") != "") & ((F.col("line_no") != 1) if header else F.lit(True))
    data = data.where(is_data) if only_data else data.withColumn("is_data", is_data)
    keep = [c for c in data.columns if c != "_text"]
    parts = F.split(F.col("_text"), r"\t", -1)
    fields = data.select(
        *keep,
        F.col("_text").rlike(LINE_PATTERN).alias("_well_formed"),
        *[
            F.nullif(F.get(parts, i), F.lit("")).alias(f"_raw_{name}")
            for i, name in enumerate(RECORD_COLUMNS)
        ],
    )
    typed = [F.col("_raw_cell_id").alias("cell_id")]
    for name in RECORD_COLUMNS[1:]:
        typed.append(F.col(f"_raw_{name}").try_cast(RECORD_TYPES[name]).alias(name))
    converted = fields.select(
        *keep, "_well_formed", "_raw_slot_ms", "_raw_country_code", *typed
    )
    overflow = (F.col("_raw_slot_ms").isNotNull() & F.col("slot_ms").isNull()) | (
        F.col("_raw_country_code").isNotNull() & F.col("country_code").isNull()
    )
    malformed = ~F.col("_well_formed") | overflow
    missing = F.lit(False)
    for k in KEY:
        missing = missing | F.col(k).isNull()
    reason = F.when(malformed, F.lit(MALFORMED)).when(missing, F.lit(MISSING_KEY))
    return converted.select(*keep, *RECORD_COLUMNS, reason.alias("reason"))


def scan_tsv(lines: DataFrame, header: bool = True) -> DataFrame:
    """Typed records of every data line that is not malformed, null keys included.

    Nothing is filled, masked or deduplicated; repeated lines give repeated rows.
    """
    parsed = parse_lines(lines, header)
    return parsed.where(F.col("reason").isNull() | (F.col("reason") == MISSING_KEY)).select(
        *RECORD_COLUMNS
    )


def ingest_rejects(lines: DataFrame) -> DataFrame:
    """Rejected data lines with file, line number and reason, never their text."""
    return (
        parse_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("file_path", "line_no", "reason")
    )


def accepted_records(lines: DataFrame) -> DataFrame:
    """Typed records of the accepted data lines."""
    return parse_lines(lines).where(F.col("reason").isNull()).select(*RECORD_COLUMNS)
