"""Landing raw files in cluster storage: a distributed, byte-for-byte copy.

The source tree is listed once, and its files are spread over tasks; each task
copies its files in chunks through Arrow's filesystem layer, which speaks to local
disks, HDFS and object stores alike.  Each file is
written under a temporary name and renamed into place, and a retried task
rewrites the same bytes, so a lost executor does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.sources.files import CHUNK_BYTES, filesystem, list_files, path_exists
from cellpulse.sources.lines import read_line_files

COPY_RESULT_SCHEMA = "file_path string, bytes long"
FILE_TASKS = 1000  # most tasks a copy is spread over


def _copier(source_root: str, target_root: str):
    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import uuid

        source, source_base = filesystem(source_root)
        target, target_base = filesystem(target_root)
        for pdf in batches:
            sizes = []
            for rel in pdf["file_path"]:
                dest = target_base + rel
                target.create_dir(dest.rsplit("/", 1)[0], recursive=True)
                # Write under a name of this attempt, then rename: a retried or
                # speculative task never leaves a partly written file in place.
                partial = f"{dest}.inprogress-{uuid.uuid4().hex}"
                size = 0
                with source.open_input_stream(source_base + rel, compression=None) as read:
                    with target.open_output_stream(partial, compression=None) as out:
                        while chunk := read.read(CHUNK_BYTES):
                            out.write(chunk)
                            size += len(chunk)
                try:
                    target.move(partial, dest)
                except OSError:
                    if target.get_file_info(dest).size != size:
                        raise
                    target.delete_file(partial)
                sizes.append(size)
            yield pd.DataFrame({"file_path": pdf["file_path"], "bytes": sizes})

    return copy


def land_directory(spark: SparkSession, source_root: str, target_root: str) -> dict:
    """Copy every file under ``source_root`` to ``target_root``, keeping relative paths.

    Fails, writing nothing, if ``target_root`` exists.  Returns the number of
    files and bytes copied.
    """
    if path_exists(spark, target_root):
        raise FileExistsError(f"landing target already exists: {target_root}")
    listed = list_files(spark, source_root).select("file_path")
    files = listed.repartition(max(1, min(listed.count(), FILE_TASKS)))
    copied = files.mapInPandas(_copier(source_root, target_root), COPY_RESULT_SCHEMA)
    row = copied.agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")
    ).collect()[0]
    return {"files": int(row["files"]), "bytes": int(row["bytes"])}


def ingest_directory(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Land a directory tree and expose the landed copy as a line table."""
    land_directory(spark, source_root, target_root)
    return read_line_files(spark, target_root).select("file_path", "line_no", "line")
