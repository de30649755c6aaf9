"""Where jobs write when the caller names no lake folder.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is the only
place every executor can reach, so jobs default to fresh sub-folders there.
A folder is never reused or cleared: each run takes a new one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a new folder of its own;
    a cluster session without one is an error, since a machine-local folder
    would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the shared checkpoint folder (survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh, not yet existing folder path for one run of job ``name``."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/meterlake/{name}-{uuid.uuid4().hex[:12]}"
