"""Session settings the jobs rely on, read from the caller's SparkSession."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, making sure the SparkContext uses it."""
    folder = checkpoint_dir(spark)
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a local folder
        # is shared by all of its executor threads.
        folder = tempfile.mkdtemp(prefix="cellpulse-checkpoints-")
    if not folder:
        raise RuntimeError(
            "these jobs cut lineage with checkpoint(); set spark.checkpoint.dir "
            "to a folder shared by all executors"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint folder for a job's outputs."""
    root = require_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"
