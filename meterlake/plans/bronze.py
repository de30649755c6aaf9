"""Bronze: every delivered trip row, uncleaned, in one month-partitioned table.

Parquet deliveries land as they are (NaN read as NULL); CSV deliveries are
typed by header name first, and lines that do not fit are quarantined with
their file, line number and reason instead of being landed. The zone lookup
lands unpartitioned. Landing a month again replaces that month only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.functions.months import parse_month
from meterlake.operators.clean import dedup_keep_first
from meterlake.sources import csv_lines, tables
from meterlake.sources.lake import (
    Lake,
    current_version,
    read_current,
    read_table_or_empty,
    write_parquet,
    write_partitioned,
    write_version,
)
from meterlake.workspace import new_dir

REJECTED_SCHEMA = schema.struct(
    [
        ("file_name", T.StringType()),
        ("line_number", T.LongType()),
        ("reason", T.StringType()),
        ("line", T.StringType()),
        ("source_month", T.StringType()),
    ]
)


def csv_bronze_rows(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Typed CSV lines as bronze rows: month from the delivery log, row = line number - 2."""
    return csv_bronze_rows_from(csv_lines.with_month(csv_lines.scan_csv_typed(lines), deliveries))


def csv_bronze_rows_from(typed: DataFrame) -> DataFrame:
    """Bronze rows from accepted typed lines that carry their ``source_month``."""
    return typed.select(
        *schema.TRIP_NAMES,
        "source_month",
        F.col("file_name").alias("source_file"),
        (F.col("line_number") - 2).cast(T.LongType()).alias("file_row"),
    )


def land_bronze(
    trips: DataFrame, lines: DataFrame, deliveries: DataFrame, zones: DataFrame, lake: Lake
) -> dict[str, str]:
    """Write bronze trips, quarantined CSV lines and the zone lookup; return their paths.

    The quarantine is a versioned table. Landing a month again replaces its
    quarantined lines too, even if none is left.
    """
    paths = {
        "trips": lake.path("bronze", "taxi_trips"),
        "rejected": lake.path("bronze", "rejected_csv_lines"),
        "zones": lake.path("bronze", "taxi_zones"),
    }
    typed = csv_lines.store_typed(lines, new_dir(lake.spark, "typed-lines"))
    accepted = csv_lines.with_month(csv_lines.accepted(typed), deliveries)
    write_partitioned(tables.scan_parquet(trips).unionByName(csv_bronze_rows_from(accepted)), paths["trips"])
    rejected = csv_lines.with_month(csv_lines.quarantine(typed), deliveries).select(*REJECTED_SCHEMA.fieldNames())
    if current_version(lake.spark, paths["rejected"]) is not None:
        landed = csv_lines.with_month(lines.select("file_name").distinct(), deliveries).select("source_month").distinct()
        earlier = read_current(lake.spark, paths["rejected"], REJECTED_SCHEMA)
        rejected = rejected.unionByName(earlier.join(F.broadcast(landed), "source_month", "left_anti"))
    write_version(rejected, paths["rejected"])
    write_parquet(tables.conform(zones, schema.ZONE_COLUMNS), paths["zones"])
    return paths


def publish_month(table: str, trips: DataFrame, month: str) -> DataFrame:
    """Replace one month of a month-partitioned trip table with its de-duplicated rows.

    Of each group of rows equal in the 18 trip columns the row with the
    smallest (file, row) is kept. Only partition ``month`` is rewritten; an
    empty month writes nothing and leaves the old partition in place.
    Returns the whole table read back.
    """
    parse_month(month)
    rows = trips.where(F.col("source_month") == F.lit(month)).select(*schema.BRONZE_NAMES)
    write_partitioned(dedup_keep_first(rows), table)
    return read_table_or_empty(trips.sparkSession, table, schema.BRONZE_SCHEMA).select(*schema.BRONZE_NAMES)


# Jobs over a folder of tables ------------------------------------------------


def run_land_bronze(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land all deliveries into bronze and return the bronze trip table read back."""
    lake = Lake.open(spark, "lake", lake_root)
    paths = land_bronze(
        tables.trips(spark, data_dir),
        tables.read_table(spark, data_dir, "trip_csv_lines"),
        tables.read_table(spark, data_dir, "file_deliveries"),
        tables.read_table(spark, data_dir, "taxi_zones"),
        lake,
    )
    return read_table_or_empty(spark, paths["trips"], schema.BRONZE_SCHEMA).select(*schema.BRONZE_NAMES)


def run_publish_month(spark: SparkSession, data_dir: str, month: str = "2021-03", lake_root: str | None = None) -> DataFrame:
    """Land the trips by month, republish one month de-duplicated, return the table."""
    trips = tables.trips(spark, data_dir)
    table = Lake.open(spark, "lake", lake_root).path("bronze", "taxi_trips")
    write_partitioned(trips.select(*schema.BRONZE_NAMES), table)
    # The new content is computed from the delivered trips, never from the
    # table being replaced: overwriting a partition that the same job reads
    # would destroy its own input.
    return publish_month(table, trips, month)
