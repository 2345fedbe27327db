"""Tables of daily data that grow by appending batches, with a log of what counts.

A table folder holds ``data/batch=<id>/day=<number>``, never changed once written,
and ``log/<version>.json``.  A version lists the batches and which of their days
count.  New data is first written beside the old and counts only from the moment its
version appears, so a stop at any step leaves the table as it was, and readers never
see half a batch.  A batch has a name: appending the same name again changes nothing.

A batch may replace days of earlier ones.  That updates derived tables day by day,
and ``compact`` uses it to join the pieces of a day.  Days are numbered from
1970-01-01, so that odd times need no calendar.  One writer at a time may append.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

DAY = "day"
BATCH = "batch"


@dataclass(frozen=True)
class Batch:
    """A batch and the days of it that count; ``facts`` are numbers its writer keeps with it."""

    name: str
    folder: str
    days: list[int]
    facts: dict = field(default_factory=dict)


def _files(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _names(spark: SparkSession, folder: str) -> list[str]:
    files, make = _files(spark, folder)
    return [s.getPath().getName() for s in files.listStatus(make(folder))] if files.exists(make(folder)) else []


def _latest(spark: SparkSession, table: str) -> tuple[int, list[Batch]]:
    versions = [int(n.removesuffix(".json")) for n in _names(spark, f"{table}/log") if n.endswith(".json")]
    if not versions:
        return 0, []
    files, make = _files(spark, table)
    stream = files.open(make(f"{table}/log/{max(versions):010d}.json"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return max(versions), [Batch(**b) for b in json.loads(text)]


def batches(spark: SparkSession, table: str) -> list[Batch]:
    """The batches of a table, oldest first; none if it doesn't exist."""
    return _latest(spark, table.rstrip("/"))[1]


def append(
    rows: DataFrame,
    table: str,
    name: str,
    replaces: Iterable[int] = (),
    facts: Callable[[DataFrame], dict] | None = None,
) -> Batch:
    """Add rows with a ``day`` column as the batch ``name``, unless the table has it already.

    The days in ``replaces`` no longer count in earlier batches.  ``facts`` derives
    numbers to keep with the batch from its written rows.
    """
    spark, table = rows.sparkSession, table.rstrip("/")
    version, held = _latest(spark, table)
    for batch in held:
        if batch.name == name:
            return batch
    folder = f"b{uuid.uuid4().hex}"
    path = f"{table}/data/{BATCH}={folder}"
    # Adaptive execution joins small days and splits large ones; rows lie in order.
    order = [c for c in ("cell_id", "slot_ms") if c in rows.columns]
    rows.hint("rebalance", DAY).sortWithinPartitions(DAY, *order).write.partitionBy(DAY).parquet(path)
    days = sorted(int(n.split("=")[1]) for n in _names(spark, path) if n.startswith(f"{DAY}="))
    batch = Batch(name, folder, days, facts(spark.read.schema(rows.schema).parquet(path)) if facts else {})
    gone = set(replaces)
    kept = [Batch(b.name, b.folder, [d for d in b.days if d not in gone], b.facts) for b in held]

    files, make = _files(spark, table)
    part = make(f"{table}/log/{uuid.uuid4().hex}.part")
    out = files.create(part)
    try:
        out.write(json.dumps([asdict(b) for b in [*kept, batch]]).encode())
    finally:
        out.close()
    target = make(f"{table}/log/{version + 1:010d}.json")
    if files.exists(target) or not files.rename(part, target):
        raise RuntimeError(f"another writer has changed {table}")
    return batch


def read(spark: SparkSession, table: str, schema: StructType, days: Iterable[int] | None = None) -> DataFrame:
    """The rows that count, with ``day``, ``batch`` and the columns of ``schema``.

    Only the folders of the chosen ``days`` are listed and read.
    """
    wanted = None if days is None else set(days)
    table = table.rstrip("/")
    paths = [
        f"{table}/data/{BATCH}={b.folder}/{DAY}={d}"
        for b in batches(spark, table)
        for d in b.days
        if wanted is None or d in wanted
    ]
    full = StructType([f for f in schema if f.name not in (DAY, BATCH)]).add(BATCH, StringType()).add(DAY, LongType())
    if not paths:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in full])
    return spark.read.schema(full).option("basePath", f"{table}/data").parquet(*paths)


def read_merged(
    spark: SparkSession,
    table: str,
    schema: StructType,
    merge: Callable[[DataFrame], DataFrame],
    days: Iterable[int] | None = None,
) -> DataFrame:
    """The columns of ``schema``, with ``merge`` applied to the days that several batches hold."""
    names = [f.name for f in schema]
    rows = read(spark, table, schema, days)
    held = Counter(d for b in batches(spark, table) for d in b.days)
    several = [d for d, n in held.items() if n > 1]
    if not several:
        return rows.select(*names)
    shared = F.col(DAY).isin(several)
    return rows.where(~shared).select(*names).unionByName(merge(rows.where(shared).select(*names)))


def compact(
    spark: SparkSession, table: str, schema: StructType, merge: Callable[[DataFrame], DataFrame], day: Callable
) -> Batch | None:
    """Rewrite the days that several batches hold as one batch, merged; None if there are none.

    ``day`` gives the day's number as a column.  Old folders stay for readers that
    still use them.
    """
    held = Counter(d for b in batches(spark, table) for d in b.days)
    several = [d for d, n in held.items() if n > 1]
    if not several:
        return None
    rows = read_merged(spark, table, schema, merge, several).withColumn(DAY, day())
    return append(rows, table, f"compact-{uuid.uuid4().hex}", replaces=several)
