"""Daily rollups straight from raw trips, and the marts built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.functions.columns import month_label
from meterlake.operators import series as S
from meterlake.operators.aggregate import (
    borough_daily_metrics,
    daily_revenue,
    daily_trip_metrics,
    row_count,
    zone_daily_metrics,
    zone_hourly_balance,
)
from meterlake.operators.changes import detect_month_drift, explain_revenue_changes
from meterlake.operators.clean import dedup_rows, filter_valid_trips
from meterlake.operators.fares import expected_fares
from meterlake.sources import csv_lines
from meterlake.sources.lake import Lake, read_current, write_parquet, write_partitioned, write_version
from meterlake.sources.tables import read_table, scan_parquet, trips
from meterlake.workspace import new_dir


def daily_rolling_revenue(raw_trips: DataFrame) -> DataFrame:
    """Daily revenue of cleaned trips with its seven-row moving average.

    Cleaning keeps one row per distinct trip and only positive distance and
    fare. The filter is applied before the de-duplication: it depends on the
    row's own values only, so the result is the same, and the shuffle that
    de-duplicates carries fewer rows.
    """
    cleaned = dedup_rows(filter_valid_trips(raw_trips.select(*schema.TRIP_NAMES)))
    daily = daily_revenue(cleaned)
    return daily.select(
        "pickup_date", "total_trips", "total_revenue", S.rolling_avg().alias("rolling_avg_7d_revenue")
    )


def run_daily_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: cleaned daily revenue with its seven-row moving average."""
    return daily_rolling_revenue(trips(spark, data_dir))


def run_daily_trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full daily rollup of every raw trip."""
    return daily_trip_metrics(trips(spark, data_dir)).select(*schema.DAILY_NAMES)


def run_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip count and revenue of every raw trip."""
    return daily_revenue(trips(spark, data_dir))


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows of the raw trip table."""
    return row_count(trips(spark, data_dir))


def run_zone_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily measures per pickup zone with the zone's borough and name."""
    return zone_daily_metrics(trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def zone_metrics_mart(raw_trips: DataFrame) -> DataFrame:
    """Day change, moving average and z-score of daily revenue for every pickup zone at once.

    Trips are first rolled up to (zone, date); the windows are then
    partitioned by zone, so each zone's series is one window partition of at
    most one row per day, however many trips the zone has.
    """
    by = ("PULocationID",)
    daily = daily_revenue(raw_trips, by=by)
    return daily.select(
        "PULocationID",
        "pickup_date",
        "total_trips",
        "total_revenue",
        S.revenue_diff_day(by).alias("revenue_diff_day"),
        S.rolling_avg(by).alias("rolling_avg_7d_revenue"),
        S.revenue_z_score(by).alias("revenue_z_score"),
    )


def run_zone_metrics_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zone daily revenue windows."""
    return zone_metrics_mart(trips(spark, data_dir))


def trips_to_metrics_mart(raw_trips: DataFrame) -> DataFrame:
    """The daily metrics mart computed from a daily rollup of every trip."""
    return S.metrics_mart_columns(daily_trip_metrics(raw_trips).select(*schema.DAILY_NAMES))


def run_trips_to_metrics_mart(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Roll up raw trips, build the mart, write it as a table and read it back."""
    lake = Lake.open(spark, "marts", lake_root)
    table = lake.path("marts", "trip_metrics")
    write_version(trips_to_metrics_mart(trips(spark, data_dir)), table)
    return read_current(spark, table)


def stray_pickup_dates(raw_trips: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month of the file that delivered them."""
    pickup = F.col("tpep_pickup_datetime")
    return (
        raw_trips.where(pickup.isNotNull())
        .withColumn("pickup_month", month_label(pickup))
        .where(F.col("pickup_month") != F.col("source_month"))
        .groupBy("source_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(pickup).alias("first_pickup"),
            F.max(pickup).alias("last_pickup"),
        )
    )


def run_stray_pickup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of rows delivered under a month other than their pickup's."""
    return stray_pickup_dates(trips(spark, data_dir))


def run_borough_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue per pickup borough."""
    return borough_daily_metrics(trips(spark, data_dir), read_table(spark, data_dir, "taxi_zones"))


def run_zone_hourly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis that leave and reach each zone in every hour."""
    return zone_hourly_balance(trips(spark, data_dir))


def run_expected_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares of the newest month beside what earlier trips like them cost."""
    return expected_fares(trips(spark, data_dir))


def run_explain_revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone, hour, payment type, rate and vendor that moved each day's revenue most within a week."""
    return explain_revenue_changes(trips(spark, data_dir))


def run_detect_month_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every trip column's values from month to month."""
    return detect_month_drift(trips(spark, data_dir))


KEY_METRICS = [
    "pickup_date",
    "total_revenue",
    "total_trips",
    "total_passengers",
    "revenue_per_trip",
    "revenue_per_passenger",
    "revenue_diff_day",
    "rolling_avg_7d_revenue",
    "week_over_week_growth",
]


def deliveries_to_key_metrics(raw_trips: DataFrame, lines: DataFrame, lake: Lake) -> DataFrame:
    """The dashboard's key metrics from both delivery formats, each layer stored on the way.

    Bronze holds all raw trips, silver each distinct trip once if it has a
    pickup and a positive distance and fare, gold the daily metrics. CSV lines
    that fail typing are quarantined with their reason. Distinct trips are
    found across files, so a trip delivered twice counts once.
    """
    spark = raw_trips.sparkSession
    bronze, silver, gold = (lake.path("key_metrics", layer) for layer in ("bronze", "silver", "gold"))
    typed = csv_lines.store_typed(lines, new_dir(spark, "typed-lines"))
    csv = csv_lines.accepted(typed).select(
        *schema.TRIP_NAMES,
        F.regexp_extract("file_name", r"\d{4}-\d{2}", 0).alias("source_month"),
        F.col("file_name").alias("source_file"),
        (F.col("line_number") - 2).alias("file_row"),
    )
    write_partitioned(scan_parquet(raw_trips).unionByName(csv), bronze)
    write_parquet(csv_lines.quarantine(typed), lake.path("key_metrics", "rejected_csv_lines"))
    landed = spark.read.schema(schema.BRONZE_SCHEMA).parquet(bronze)
    write_parquet(dedup_rows(filter_valid_trips(landed.where("tpep_pickup_datetime IS NOT NULL"))), silver)
    daily = S.with_week_over_week_growth(S.with_unit_ratios(daily_trip_metrics(spark.read.parquet(silver))))
    windows = {"revenue_diff_day": S.revenue_diff_day(), "rolling_avg_7d_revenue": S.rolling_avg()}
    write_version(daily.withColumns(windows).select(*KEY_METRICS), gold)
    return read_current(spark, gold)


def run_deliveries_to_key_metrics(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land both formats, clean, roll up and derive the key metrics in one run."""
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return deliveries_to_key_metrics(trips(spark, data_dir), lines, Lake.open(spark, "lake", lake_root))
