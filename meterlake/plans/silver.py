"""Silver: cleaned trips per source month, from CSV and from Parquet deliveries.

Two cleaning recipes exist and give different results, so they write to
separate tables:

* rule-cleaned silver (CSV months): strict typing, one row per distinct
  trip, positive distance and fare, plus the trip duration;
* capped silver (Parquet months): the first ``n`` rows of the month in file
  order, then only rows without any missing value.

A month that fails is reported and not written; months are published with
dynamic partition overwrite, so writing one month never touches another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.functions.columns import trip_duration_min
from meterlake.functions.months import month_range
from meterlake.operators.clean import cap_rows_per_month, drop_incomplete_rows, filter_valid_trips
from meterlake.operators.layout import sized_broadcast
from meterlake.operators.quality import parquet_months
from meterlake.sources import csv_lines, tables
from meterlake.sources.lake import Lake, gathered_by_month, read_table_or_empty, write_parquet, write_partitioned
from meterlake.workspace import materialize, new_dir

SILVER_CLEAN_COLUMNS = schema.TRIP_NAMES + ["trip_duration_min", "source_month"]
SILVER_CLEAN_SCHEMA = schema.struct(
    schema.TRIP_COLUMNS + [("trip_duration_min", T.DoubleType()), ("source_month", T.StringType())]
)
CAPPED_SCHEMA = schema.BRONZE_SCHEMA


def csv_month_status(typed: DataFrame) -> DataFrame:
    """Per CSV source month: data lines, rejected lines and whether the month fails."""
    return typed.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if("_rejected").alias("rejected_lines"),
        F.min(F.when(F.col("_rejected"), F.struct("file_name", "line_number", "_reason"))).alias("first_rejected"),
    ).withColumn("failed", F.col("rejected_lines") > 0)


def clean_rows(typed_good: DataFrame) -> DataFrame:
    """One row per distinct trip of a month, positive distance and fare, plus duration.

    The positivity filter depends only on a row's own values, so applying it
    before the de-duplication gives the same rows with a smaller shuffle.
    """
    valid = filter_valid_trips(typed_good.select(*schema.TRIP_NAMES, "source_month"))
    distinct = valid.dropDuplicates(schema.TRIP_NAMES + ["source_month"])
    return distinct.withColumn("trip_duration_min", trip_duration_min()).select(*SILVER_CLEAN_COLUMNS)


def silver_clean(lines: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rule-cleaned silver of CSV months and the per-month status report.

    A month with any line of the wrong field count or a field that does not
    fit its type fails as a whole and yields no rows.
    """
    typed = csv_lines.store_typed(lines, new_dir(lines.sparkSession, "typed-lines"))
    return silver_clean_typed(csv_lines.with_month(typed, deliveries))


def silver_clean_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`silver_clean` from typed lines that already carry their ``source_month``."""
    status = materialize(csv_month_status(typed))
    good = status.where(~F.col("failed")).select("source_month")
    rows = clean_rows(typed.join(sized_broadcast(good), "source_month", "left_semi"))
    return rows, status


def cleaning_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows and columns before and after cleaning for each CSV month."""
    rows, status = silver_clean(lines, deliveries)
    # A month whose files hold nothing but headers has no typed line.
    months = csv_lines.with_month(lines.select("file_name").distinct(), deliveries).select("source_month").distinct()
    known = status.withColumnRenamed("source_month", "_month")
    status = months.join(known, F.col("source_month").eqNullSafe(F.col("_month")), "left").drop("_month")
    status = status.fillna(0, ["rows_before", "rejected_lines"]).fillna(False, ["failed"])
    return audit_from_status(status, rows).drop("first_rejected")


def publish_silver_clean(spark: SparkSession, lines: DataFrame, deliveries: DataFrame, path: str) -> DataFrame:
    """Write rule-cleaned silver per month (good months only) and return the status report.

    Every line is typed once, for the month status and the cleaned rows together.
    """
    rows, status = silver_clean(lines, deliveries)
    write_partitioned(gathered_by_month(rows), path)
    return status


def capped_month_status(trips: DataFrame, capped_complete: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Per month of the trips or of ``expected``: input rows, rows left after cap and drop, and a failure reason."""
    inputs = trips.groupBy("source_month").agg(F.count(F.lit(1)).alias("input_rows"))
    kept = capped_complete.groupBy("source_month").agg(F.count(F.lit(1)).alias("silver_rows"))
    status = inputs.join(kept, "source_month", "full_outer")
    if expected is not None:
        status = expected.select("source_month").join(status, "source_month", "full_outer")
    input_rows = F.coalesce(F.col("input_rows"), F.lit(0)).cast(T.LongType())
    silver_rows = F.coalesce(F.col("silver_rows"), F.lit(0)).cast(T.LongType())
    reason = F.when(input_rows == 0, "empty input").when(silver_rows == 0, "empty silver")
    return status.select("source_month", input_rows.alias("input_rows"), silver_rows.alias("silver_rows"), reason.alias("reason"))


def silver_capped(trips: DataFrame, n: int | None = 500_000) -> DataFrame:
    """Capped silver rows of every month: first ``n`` rows in file order, then complete rows only.

    The cap comes before the drop, as the cap exists to bound the work per
    month. No de-duplication and no positivity filter are applied.
    """
    return drop_incomplete_rows(cap_rows_per_month(trips.select(*schema.BRONZE_NAMES), n))


def publish_silver_capped(
    trips: DataFrame, path: str, n: int | None = 500_000, expected: DataFrame | None = None
) -> DataFrame:
    """Write capped silver for the months that keep rows; return the per-month status.

    The status counts the rows of this run, not what earlier runs left in the table.
    """
    capped = silver_capped(trips, n)
    write_partitioned(capped, path)
    return materialize(capped_month_status(trips, capped, expected))


# Jobs over a folder of tables ------------------------------------------------


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "trip_csv_lines")


def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, "file_deliveries")


def run_scan_csv_typed(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """CSV trip lines typed by header name.

    Lines that do not fit are written to ``rejected_csv_lines`` with their file,
    line number and reason.
    """
    typed = csv_lines.store_typed(_lines(spark, data_dir), new_dir(spark, "typed-lines"))
    write_parquet(csv_lines.quarantine(typed), Lake.open(spark, "csv", lake_root).path("csv", "rejected_csv_lines"))
    return csv_lines.accepted(typed)


def run_parse_timestamp_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off times of CSV lines; unparseable text becomes NULL."""
    return csv_lines.parse_timestamps_lenient(_lines(spark, data_dir))


def run_parse_timestamp_strict(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Pickup and drop-off times of CSV lines of months whose times all parse.

    The failing months are written to ``failing_months`` with their first offending text.
    """
    typed = csv_lines.store_typed(_lines(spark, data_dir), new_dir(spark, "typed-lines"))
    parsed, report = csv_lines.parse_timestamps_strict(typed, _deliveries(spark, data_dir))
    write_parquet(report, Lake.open(spark, "csv", lake_root).path("csv", "failing_months"))
    return parsed


def audit_from_status(status: DataFrame, silver: DataFrame) -> DataFrame:
    """Cleaning audit from a month status report and the published silver rows."""
    after = silver.groupBy("source_month").agg(F.count(F.lit(1)).alias("rows_after"))
    joined = status.join(after, "source_month", "left")
    return joined.select(
        "source_month",
        F.col("rows_before").cast(T.LongType()).alias("rows_before"),
        F.lit(len(schema.TRIP_NAMES)).cast(T.IntegerType()).alias("cols_before"),
        F.when(~F.col("failed"), F.coalesce(F.col("rows_after"), F.lit(0))).cast(T.LongType()).alias("rows_after"),
        F.when(~F.col("failed"), F.lit(len(schema.TRIP_NAMES) + 1)).cast(T.IntegerType()).alias("cols_after"),
        F.col("failed"),
        F.col("first_rejected"),
    )


def run_silver_clean(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish rule-cleaned silver of the CSV months and return it read back.

    The cleaning report (rows and columns before and after, failed months and
    their first offending line) is written beside the silver table.
    """
    lake = Lake.open(spark, "silver", lake_root)
    path = lake.path("silver", "clean")
    status = publish_silver_clean(spark, _lines(spark, data_dir), _deliveries(spark, data_dir), path)
    silver = read_table_or_empty(spark, path, SILVER_CLEAN_SCHEMA)
    write_parquet(audit_from_status(status, silver), lake.path("silver", "clean_report"))
    return silver.select(*SILVER_CLEAN_COLUMNS)


def run_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns before and after cleaning for each CSV month."""
    return cleaning_audit(_lines(spark, data_dir), _deliveries(spark, data_dir))


def run_silver_capped(spark: SparkSession, data_dir: str, n: int = 500_000, lake_root: str | None = None) -> DataFrame:
    """Publish capped silver of the Parquet months and return the good months read back.

    The report names every month from the first to the last delivery, with a
    reason where it has no row or keeps none.
    """
    lake = Lake.open(spark, "silver", lake_root)
    path = lake.path("silver", "capped")
    expected = month_range(spark, parquet_months(_deliveries(spark, data_dir)))
    status = publish_silver_capped(tables.trips(spark, data_dir), path, n, expected)
    write_parquet(status, lake.path("silver", "capped_report"))
    good = status.where("reason IS NULL").select("source_month")
    silver = read_table_or_empty(spark, path, CAPPED_SCHEMA).join(F.broadcast(good), "source_month", "left_semi")
    return silver.select(*schema.BRONZE_NAMES)
