"""Running Python over text columns in Arrow batches, and joining text rows by id."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellpulse.session import scratch_folder

# Rows of an id table that may be broadcast: at 16 bytes a row about 32 MB.
BROADCAST_ROWS = 2_000_000
# Texts handed to Python at a time, in bytes; a longer text comes alone.
SLICE_BYTES = 2_000_000
# Rows that Spark sends to Python at a time.  Its own limit of 10,000 is meant for narrow rows:
# with texts, both sides would hold tens of megabytes per task outside Spark's memory limits.
BATCH_ROWS = 1_000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold about ``SLICE_BYTES``."""
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def add_from_text(
    rows: DataFrame,
    text: str,
    added: str,
    start: Callable[[], Callable[[list[bytes | None]], list]],
    explode: bool = False,
    keep_text: bool = False,
) -> DataFrame:
    """Replace the column ``text`` by the columns ``added`` that Python derives from it.

    With ``keep_text`` the text stays too, after the other columns.

    ``start`` runs once per task and returns the function from a list of UTF-8
    texts (null: None) to one list or Arrow array per added column.  The other
    columns pass through untouched.  With ``explode``, a text may give any number
    of rows: the function returns the texts' positions first, one per row.

    The session's Arrow batches are limited to ``BATCH_ROWS`` rows from then on, if
    they aren't smaller already.
    """
    session = rows.sparkSession.conf
    if not 0 < int(session.get(BATCH_SETTING)) <= BATCH_ROWS:
        session.set(BATCH_SETTING, BATCH_ROWS)
    kept = [c for c in rows.columns if c != text]
    new = StructType.fromDDL(added)
    passed = kept + [text] * keep_text
    schema = StructType([rows.schema[c] for c in passed] + list(new))
    ordered = rows.select(*kept, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        derive = start()
        types = [to_arrow_type(f.dataType) for f in new]
        for batch in batches:
            for part in text_slices(batch, len(kept)):
                found = derive(part.column(len(kept)).cast(pa.binary()).to_pylist())
                if explode:
                    ids = part.select(list(range(len(passed))))
                    part, found = ids.take(pa.array(found[0], pa.int64())), found[1:]
                arrays = [
                    v if isinstance(v, pa.Array) else pa.array(v, type=t)
                    for v, t in zip(found, types)
                ]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(passed))] + arrays,
                    names=schema.names,
                )

    return ordered.mapInArrow(run, schema)


def only_ids(rows: DataFrame, ids: DataFrame, id_column: str, how: str = "left_semi") -> DataFrame:
    """The rows whose id is in ``ids`` (``left_semi``) or isn't (``left_anti``).

    ``ids`` should be materialised.  Up to ``BROADCAST_ROWS`` of them travel to
    the rows; beyond that both sides are shuffled by id.
    """
    if ids.count() <= BROADCAST_ROWS:
        ids = F.broadcast(ids)
    return rows.join(ids, id_column, how)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared scratch folder and read them back."""
    folder = scratch_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
