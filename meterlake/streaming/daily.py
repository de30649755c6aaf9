"""Daily trip metrics maintained from the trip stream.

A stateful streaming aggregation keeps, per pickup date, the running counts
and sums from which the daily measures follow. There is no watermark: a late
row of any age still updates its day, which is affordable because the state
holds one small row per calendar day, not per trip. After each micro-batch
the whole result (one row per day) is written as a new version of the result
table through ``foreachBatch``; a replayed batch writes an identical version,
so a restart from the checkpoint never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meterlake import schema
from meterlake.functions.columns import PICKUP, nan_to_null, pickup_date
from meterlake.sources.lake import Lake, read_current, write_version
from meterlake.streaming.source import FILES_PER_BATCH, trip_stream


def daily_state(trips: DataFrame) -> DataFrame:
    """Per pickup date: counts and sums that the daily measures are derived from."""
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .withColumn("pickup_date", pickup_date())
        .groupBy("pickup_date")
        .agg(
            F.count("VendorID").alias("total_trips"),
            F.sum("passenger_count").alias("_passengers"),
            F.sum(nan_to_null("trip_distance")).alias("_distance_sum"),
            F.count(nan_to_null("trip_distance")).alias("_distance_n"),
            F.sum(nan_to_null("fare_amount")).alias("_fare_sum"),
            F.count(nan_to_null("fare_amount")).alias("_fare_n"),
            F.sum(nan_to_null("total_amount")).alias("_revenue"),
        )
    )


def daily_from_state(state: DataFrame) -> DataFrame:
    """The six daily columns from the running counts and sums."""
    return state.select(
        "pickup_date",
        F.col("total_trips").cast(T.LongType()).alias("total_trips"),
        F.coalesce(F.col("_passengers"), F.lit(0)).cast(T.LongType()).alias("total_passengers"),
        F.try_divide(F.col("_distance_sum"), F.col("_distance_n").cast("double")).alias("avg_trip_distance"),
        F.try_divide(F.col("_fare_sum"), F.col("_fare_n").cast("double")).alias("avg_fare_amount"),
        F.coalesce(F.col("_revenue"), F.lit(0.0)).alias("total_revenue"),
    )


def start_daily_metrics(
    spark: SparkSession,
    source: str,
    result_table: str,
    checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query; each batch publishes the full daily table as the next version.

    A batch that runs again after a failure publishes the same rows once more,
    and a stream with a new checkpoint goes on from the versions there are.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_version(daily_from_state(batch), result_table)

    state = daily_state(trip_stream(spark, source, files_per_batch))
    writer = (
        state.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_daily(spark: SparkSession, result_table: str) -> DataFrame:
    return read_current(spark, result_table, schema.DAILY_SCHEMA).select(*schema.DAILY_NAMES)


def run_stream_daily_metrics(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Stream the trip table through the daily aggregation and return the latest result."""
    lake = Lake.open(spark, "stream", lake_root)
    table = lake.path("stream", "daily_trip_metrics")
    query = start_daily_metrics(
        spark, f"{data_dir.rstrip('/')}/taxi_trips.parquet", table, lake.path("_checkpoints", "daily")
    )
    query.awaitTermination()
    return read_daily(spark, table)
