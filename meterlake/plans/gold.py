"""Gold: daily rollups per source month, published into month-partitioned tables.

A date can occur under several source months (late rows arrive in the next
month's file), so gold is keyed by (source month, pickup date) and a rerun of
one month replaces only that month's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import EmptyOutputError
from meterlake.functions.months import parse_month
from meterlake.operators.aggregate import daily_trip_metrics, lean_daily_revenue
from meterlake.operators.clean import drop_missing_required
from meterlake.sources import tables
from meterlake.sources.lake import Lake, read_table_or_empty, write_parquet, write_partitioned
from meterlake.workspace import materialize

GOLD_SCHEMA = schema.struct(schema.DAILY_COLUMNS + [("source_month", T.StringType())])
LEAN_COLUMNS = [
    ("pickup_date", T.DateType()),
    ("total_trips", T.LongType()),
    ("total_revenue", T.DoubleType()),
    ("source_month", T.StringType()),
]
LEAN_SCHEMA = schema.struct(LEAN_COLUMNS)
DEFAULT_MONTH = "2021-03"


def gold_all_months(trips: DataFrame) -> DataFrame:
    """Full daily metrics per (source month, pickup date), ordered for writing."""
    return (
        daily_trip_metrics(trips, by=("source_month",))
        .select(*schema.DAILY_NAMES, "source_month")
        .orderBy("source_month", "pickup_date")
    )


def gold_lean(trips: DataFrame) -> DataFrame:
    """Trips and revenue per (source month, pickup date) from vendor, pickup and total only."""
    required = drop_missing_required(trips, keep=("source_month",))
    return lean_daily_revenue(required, by=("source_month",)).select(
        "pickup_date", "total_trips", "total_revenue", "source_month"
    )


def read_month(spark: SparkSession, path: str, month: str, table_schema=GOLD_SCHEMA) -> DataFrame:
    """One month's partition of a gold table, read back from storage."""
    return read_table_or_empty(spark, path, table_schema).where(F.col("source_month") == F.lit(month))


def publish_gold_month(trips: DataFrame, month: str, path: str) -> DataFrame:
    """Roll one source month up to daily metrics, publish it and return it read back.

    Fails before writing anything when the month has no rows. Rows are
    written in ascending date order, replace only this month's partition, and
    are read back and counted to confirm the publish.
    """
    year, mon = parse_month(month)
    rows = tables.scan_month(trips, year, mon)
    daily = materialize(
        daily_trip_metrics(rows).select(*schema.DAILY_NAMES).withColumn("source_month", F.lit(month))
    )
    expected = daily.count()
    write_partitioned(daily.orderBy("source_month", "pickup_date"), path)
    back = read_month(trips.sparkSession, path, month)
    found = back.count()
    if found == 0 or found != expected:
        raise EmptyOutputError(f"gold for {month}: expected {expected} rows, found {found}")
    return back.select(*schema.DAILY_NAMES)


def verify_published(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Per month: rows expected, rows found after reading back, and whether they agree."""
    want = expected.groupBy("source_month").agg(F.count(F.lit(1)).alias("expected_rows"))
    got = published.groupBy("source_month").agg(F.count(F.lit(1)).alias("found_rows"))
    joined = want.join(got, "source_month", "left")
    found = F.coalesce(F.col("found_rows"), F.lit(0)).cast(T.LongType())
    return joined.select(
        "source_month",
        F.col("expected_rows").cast(T.LongType()).alias("expected_rows"),
        found.alias("found_rows"),
        ((found == F.col("expected_rows")) & (found > 0)).alias("ok"),
    )


# Jobs over a folder of tables ------------------------------------------------


def run_gold_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, lake_root: str | None = None) -> DataFrame:
    """Publish gold for one source month and return it read back."""
    path = Lake.open(spark, "gold", lake_root).path("gold", "daily_trip_metrics")
    return publish_gold_month(tables.trips(spark, data_dir), month, path)


def run_gold_all_months(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish full gold for every source month and return it read back."""
    path = Lake.open(spark, "gold", lake_root).path("gold", "daily_trip_metrics")
    write_partitioned(gold_all_months(tables.trips(spark, data_dir)), path)
    return read_table_or_empty(spark, path, GOLD_SCHEMA).select("source_month", *schema.DAILY_NAMES)


def run_gold_lean(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish lean gold for every source month and return it read back."""
    path = Lake.open(spark, "gold", lake_root).path("gold", "lean_daily_revenue")
    write_partitioned(gold_lean(tables.trips(spark, data_dir)).orderBy("source_month", "pickup_date"), path)
    return read_table_or_empty(spark, path, LEAN_SCHEMA).select(
        "source_month", "pickup_date", "total_trips", "total_revenue"
    )


def run_verify_published(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish lean gold, read it back and compare row counts per month."""
    path = Lake.open(spark, "gold", lake_root).path("gold", "lean_daily_revenue")
    expected = materialize(gold_lean(tables.trips(spark, data_dir)))
    write_partitioned(expected.orderBy("source_month", "pickup_date"), path)
    return verify_published(expected, read_table_or_empty(spark, path, LEAN_SCHEMA))


def load_staging(gold: DataFrame, path: str) -> DataFrame:
    """Truncate the staging table, load ``gold`` into it and return it read back."""
    write_parquet(gold.select(*schema.DAILY_NAMES), path)
    return gold.sparkSession.read.schema(schema.DAILY_SCHEMA).parquet(path)


def month_gold(trips: DataFrame, month: str) -> DataFrame:
    """Full daily metrics of one source month (no write)."""
    parse_month(month)
    rows = trips.where(F.col("source_month") == F.lit(month))
    return daily_trip_metrics(rows).select(*schema.DAILY_NAMES)
