"""Landing trip files into bronze as a stream, exactly once across restarts.

The Parquet file sink records every committed batch in its metadata log and
the query records its progress in a checkpoint folder. After a stop, a
restart with the same checkpoint resumes from the last committed batch: no
file is read twice and readers of the sink only see committed files. Rows
are landed unchanged except NaN becoming NULL; late, far-off and dirty rows
are all kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterlake import schema
from meterlake.functions.columns import nan_as_null_trip_columns
from meterlake.sources.lake import Lake
from meterlake.streaming.source import FILES_PER_BATCH, trip_stream


def bronze_stream(trips: DataFrame) -> DataFrame:
    """The streamed rows as bronze rows: all 21 columns, NaN as NULL."""
    return trips.select(nan_as_null_trip_columns(schema.BRONZE_NAMES))


def start_land_bronze(
    spark: SparkSession,
    source: str,
    bronze: str,
    checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the landing query; with ``available_now`` it stops once current files are landed."""
    rows = bronze_stream(trip_stream(spark, source, files_per_batch))
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("source_month")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze)


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """Committed bronze rows (the sink's log hides files of unfinished batches)."""
    return spark.read.schema(schema.BRONZE_SCHEMA).parquet(bronze).select(*schema.BRONZE_NAMES)


def run_stream_land_bronze(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stream the trip table into a fresh bronze table and return what landed."""
    lake = Lake.open(spark, "stream", lake_root)
    query = start_land_bronze(
        spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet", lake.path("stream", "bronze"), lake.path("_checkpoints", "bronze")
    )
    query.awaitTermination()
    return read_bronze(spark, lake.path("stream", "bronze"))
