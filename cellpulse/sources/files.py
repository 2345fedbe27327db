"""Files below a folder, on local disks, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000  # read at a time


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through the cluster's Hadoop filesystem."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """``file_path``, ``size`` and ``landed_at`` of all files at any depth below ``root``.

    Paths start with a slash.  Asked from the filesystem itself: Spark's readers leave
    out empty files and names that start with ``_`` or ``.``.  Folder by folder, as a
    local ``listFiles`` starts a process for each file to learn its permissions.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = len(fs.makeQualified(top).toUri().getPath().rstrip("/"))
    folders, rows = [top], []
    while folders:
        for file in fs.listStatus(folders.pop()):
            if file.isDirectory():
                folders.append(file.getPath())
            else:
                rows.append((file.getPath().toUri().getPath()[prefix:], file.getLen(), file.getModificationTime()))
    listed = spark.createDataFrame(rows, "file_path string, size bigint, ms bigint")
    return listed.select("file_path", "size", F.timestamp_millis("ms").alias("landed_at"))


def filesystem(root: str):
    """Arrow's filesystem for ``root``, to be used in tasks, and the path of ``root`` in it."""
    from pyarrow import fs

    if root.startswith("file:") and "://" not in root:
        root = root[len("file:") :]
    if "://" not in root:
        return fs.LocalFileSystem(), root.rstrip("/")
    files, base = fs.FileSystem.from_uri(root)
    return files, base.rstrip("/")
