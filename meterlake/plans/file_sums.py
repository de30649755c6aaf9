"""Daily tables kept up to date from small sums per delivered file, without reading old trips again.

Every delivery adds one batch to a table of sums by file and pickup date. The
newest batch of a file counts, so sending a file again replaces what it gave
before. The table grows with files and days, not with trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.functions.columns import nan_to_null, pickup_date
from meterlake.operators import series
from meterlake.operators.layout import sized_broadcast
from meterlake.sources.lake import Lake, read_table_or_empty, write_parquet, write_partitioned

KEY = "pickup_date"
SUMS_SCHEMA = (
    "source_file string, pickup_date date, trips long, passengers long, distance double, distances long, "
    "fare double, fares long, revenue double, batch string"
)
#: A row that only says that its file has no dated trips.
NO_TRIPS = "trips IS NULL"


def record_batch(trips: DataFrame, files: DataFrame, table: str, batch: str) -> None:
    """Store the sums of ``files`` (``source_file``) as ``batch``; a batch written again is replaced.

    Batches count in the order of their names. A file without trips is stored
    as well, since it replaces the trips that it held before.
    """
    files = sized_broadcast(files.select("source_file").distinct())
    dated = trips.join(files, "source_file", "left_semi").where("tpep_pickup_datetime IS NOT NULL")
    distance, fare = nan_to_null("trip_distance"), nan_to_null("fare_amount")
    sums = dated.groupBy("source_file", pickup_date().alias(KEY)).agg(
        F.count("VendorID").alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("long").alias("passengers"),
        F.sum(distance).alias("distance"),
        F.count(distance).alias("distances"),
        F.sum(fare).alias("fare"),
        F.count(fare).alias("fares"),
        F.coalesce(F.sum(nan_to_null("total_amount")), F.lit(0.0)).alias("revenue"),
    )
    write_partitioned(files.join(sums, "source_file", "left").withColumn("batch", F.lit(batch)), table, "batch")


def sums_as_of(spark: SparkSession, table: str, batch: str) -> DataFrame:
    """The sums that count once ``batch`` is in: those of each file's newest batch up to it."""
    known = read_table_or_empty(spark, table, SUMS_SCHEMA).where(F.col("batch") <= batch)
    newest = F.max("batch").over(Window.partitionBy("source_file"))
    return known.withColumn("newest", newest).where(f"batch = newest AND NOT ({NO_TRIPS})").drop("newest")


def daily_from_sums(sums: DataFrame) -> DataFrame:
    """One row per pickup date with the measures of the daily rollup of all trips behind ``sums``."""

    def mean(total: str, count: str) -> Column:
        return F.try_divide(F.sum(total), F.sum(count))

    return sums.groupBy(KEY).agg(
        F.sum("trips").alias("total_trips"),
        F.sum("passengers").alias("total_passengers"),
        mean("distance", "distances").alias("avg_trip_distance"),
        mean("fare", "fares").alias("avg_fare_amount"),
        F.sum("revenue").alias("total_revenue"),
    )


def deliver_to_mart(trips: DataFrame, files: DataFrame, run: int, lake: Lake) -> DataFrame:
    """The metrics mart after delivery ``run`` of ``files``, whose rows ``trips`` holds.

    Only the delivered files are read; all other days come from stored sums.
    The mart of every run is kept and :func:`mart_history` reads them all. A
    run that is repeated gives the same mart again.
    """
    spark, sums, batch = trips.sparkSession, lake.path("deliveries", "file_sums"), f"{run:09d}"
    record_batch(trips, files, sums, batch)
    daily = daily_from_sums(sums_as_of(spark, sums, batch)).select(*schema.DAILY_NAMES)
    mart = series.metrics_mart_columns(daily)
    write_parquet(mart, lake.path("deliveries", "metrics_mart", f"run={run}"))
    return mart_history(lake).where(F.col("run") == run)


def mart_history(lake: Lake) -> DataFrame:
    """The mart as it stood after every run, told apart by ``run``."""
    stored = lake.spark.read.parquet(lake.path("deliveries", "metrics_mart"))
    return stored.select(F.col("run").cast("long").alias("run"), *(c for c in stored.columns if c != "run"))
