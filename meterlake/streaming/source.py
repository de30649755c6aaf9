"""Reading the trip table as a stream of arriving files."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from meterlake import schema
from meterlake.sources.lake import filesystem


# Files one micro-batch reads at most. A backlog is drained in several
# committed batches, so a failure redoes at most one batch of files.
FILES_PER_BATCH = 1000


def trip_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip rows from the Parquet files at ``path`` as they arrive.

    ``path`` is a folder that receives trip files, or one Parquet file (then
    its folder is watched for that file name only). The schema is declared,
    never inferred, so a new file cannot change it. ``files_per_batch``
    bounds how much one micro-batch reads.
    """
    reader = spark.readStream.schema(schema.BRONZE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    fs, hpath, _ = filesystem(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
