"""Jobs over the raw trip table: scans, cleaning steps, previews and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.columns import pickup_date, trip_duration_min
from meterlake.functions.months import month_spine, parse_month
from meterlake.operators import clean, quality
from meterlake.plans.warehouse import daily_series, kpi_mart, metrics_mart, warehouse_daily
from meterlake.sources import tables
from meterlake.sources.lake import Lake, read_parquet, write_parquet

DEFAULT_MONTH = (2021, 3)
MONTH_CAP = 500_000
DEFAULT_AS_OF = dt.datetime(2026, 1, 1)


def run_scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with the canonical schema; NaN read as NULL."""
    return tables.scan_parquet(tables.trips(spark, data_dir))


def run_scan_parquet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, pickup time and total amount of every trip."""
    return tables.scan_parquet_columns(tables.trips(spark, data_dir))


def run_scan_month(spark: SparkSession, data_dir: str, year: int = DEFAULT_MONTH[0], month: int = DEFAULT_MONTH[1]) -> DataFrame:
    """All rows of one source month; fails when the month has none."""
    return tables.scan_month(tables.trips(spark, data_dir), year, month)


def run_filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with positive distance and fare."""
    return clean.filter_valid_trips(tables.trips(spark, data_dir))


def run_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with no missing value in any trip column."""
    return clean.drop_incomplete_rows(tables.trips(spark, data_dir))


def run_drop_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vendor, pickup and total of trips that have all three."""
    return clean.drop_missing_required(tables.trips(spark, data_dir))


def run_dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trips over the 18 trip columns."""
    return clean.dedup_rows(tables.trips(spark, data_dir))


def run_trip_duration_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in fractional minutes of every trip, keyed by file and row."""
    return tables.trips(spark, data_dir).select(
        "source_file", "file_row", trip_duration_min().alias("trip_duration_min")
    )


def run_cap_rows_per_month(spark: SparkSession, data_dir: str, n: int = MONTH_CAP) -> DataFrame:
    """The first ``n`` rows of each source month in file order."""
    return clean.cap_rows_per_month(tables.trips(spark, data_dir), n)


def run_head_rows(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Preview of the first ``n`` trips by pickup time."""
    return clean.head_rows(tables.trips(spark, data_dir), n)


def run_retype_column(
    spark: SparkSession, data_dir: str, column: str = "store_and_fwd_flag", lake_root: str | None = None
) -> DataFrame:
    """Rewrite the trip table with one column stored as text, and read it back."""
    retyped = clean.retype_column(tables.trips(spark, data_dir), column)
    target = Lake.open(spark, "retyped", lake_root).path("taxi_trips")
    write_parquet(retyped, target)
    return read_parquet(spark, target)


def run_check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every trip column."""
    return quality.check_not_null(tables.trips(spark, data_dir))


def run_check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse dates that occur more than once."""
    return quality.check_unique(warehouse_daily(spark, data_dir))


def run_check_freshness(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest warehouse date against ``as_of``."""
    return quality.check_freshness(warehouse_daily(spark, data_dir), as_of)


def run_check_non_empty(spark: SparkSession, data_dir: str, start: str = "2020-10", count: int = 12) -> DataFrame:
    """Input status of ``count`` consecutive months from ``start``."""
    report = quality.check_non_empty(
        spark,
        tables.trips(spark, data_dir),
        tables.read_table(spark, data_dir, "file_deliveries"),
        start,
        count,
    )
    return report.select("source_month", "row_count", "status")


def run_month_health_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of every expected Parquet month, for backfill decisions."""
    return quality.month_health_profile(
        spark, tables.trips(spark, data_dir), tables.read_table(spark, data_dir, "file_deliveries")
    )


def run_approx_distinct_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trips per source month."""
    return quality.approx_distinct_trips_by_month(tables.trips(spark, data_dir))


def run_approx_fare_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare median and 95th percentile per source month."""
    return quality.approx_fare_quantiles_by_month(tables.trips(spark, data_dir))


def run_model_tests(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Declared tests of the warehouse source, staging view and both marts."""
    source = warehouse_daily(spark, data_dir)
    staging = daily_series(source)
    models = {
        "source": source,
        "staging": staging,
        "metrics_mart": metrics_mart(staging),
        "kpi_mart": kpi_mart(staging),
    }
    return quality.model_tests(models, as_of)




def run_trip_quality_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the raw trips, per source month."""
    return quality.trip_quality_by_month(tables.trips(spark, data_dir))


def run_pickup_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar date of every trip's pickup, keyed by file and row (NULL without a pickup)."""
    return tables.trips(spark, data_dir).select("source_file", "file_row", pickup_date().alias("pickup_date"))


def run_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month from the first to the last Parquet delivery, numbered from 1, gaps included."""
    delivered = quality.parquet_months(tables.read_table(spark, data_dir, "file_deliveries"))
    first = delivered.agg(F.min("source_month")).first()[0]
    last = delivered.agg(F.max("source_month")).first()[0]
    if first is None:
        return month_spine(spark, "2000-01", 0)
    fy, fm = parse_month(first)
    ly, lm = parse_month(last)
    return month_spine(spark, first, (ly - fy) * 12 + (lm - fm) + 1)
