"""Keeping the warehouse daily table in step with gold.

The warehouse table is small (one row per day) but is read by reporting, so
every change is computed as a complete new table and published as a new
version in one step: readers see the old table or the new one, never a
half-applied merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import MissingInputError
from meterlake.functions.columns import month_label, wall_clock
from meterlake.operators.aggregate import daily_trip_metrics
from meterlake.operators.layout import sized_broadcast
from meterlake.operators.merge import checked_merge_upsert, delete_not_in_source, merge_upsert
from meterlake.plans.file_sums import daily_from_sums, record_batch, sums_as_of
from meterlake.plans.gold import load_staging, month_gold
from meterlake.plans.warehouse import warehouse_daily
from meterlake.sources import tables
from meterlake.sources.lake import (
    Lake,
    current_version,
    read_current,
    write_partitioned,
    write_version,
)
from meterlake.workspace import materialize

KEY = "pickup_date"
DEFAULT_MONTH = "2021-03"
DEFAULT_SINCE = dt.datetime(2021, 6, 1)
STATE_SCHEMA = schema.struct(
    [
        ("since", T.TimestampNTZType()),
        ("next_since", T.TimestampNTZType()),
        ("months", T.ArrayType(T.StringType())),
    ]
)


def final_table(lake: Lake, initial: DataFrame) -> DataFrame:
    """The lake's current warehouse table, or ``initial`` before the first publish."""
    table = lake.path("warehouse", "daily_metrics_final")
    if current_version(lake.spark, table) is None:
        return initial.select(*schema.DAILY_NAMES)
    return read_current(lake.spark, table, schema.DAILY_SCHEMA)


def sync_month(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge staging into the target by date, then delete target dates absent from staging.

    Both steps are one plan, so only the final table is ever written.
    """
    if staged.isEmpty():
        raise MissingInputError("staging is empty; the warehouse table is left unchanged")
    merged = checked_merge_upsert(target, staged, KEY, schema.DAILY_MEASURES)
    return delete_not_in_source(merged, staged.select(KEY), KEY).select(*schema.DAILY_NAMES)


def warehouse_sync(trips: DataFrame, target: DataFrame, month: str, lake: Lake) -> DataFrame:
    """Load one month's gold into staging, sync the final table, publish and read it back."""
    staged = load_staging(month_gold(trips, month), lake.path("warehouse", "staging_daily_trip_metrics"))
    final = sync_month(target, staged)
    table = lake.path("warehouse", "daily_metrics_final")
    write_version(final, table)
    return read_current(trips.sparkSession, table, schema.DAILY_SCHEMA)


def changed_months(deliveries: DataFrame, since) -> tuple[list[str], dt.datetime | None]:
    """Source months with a Parquet delivery after ``since``, and the latest such delivery."""
    rows = (
        deliveries.where((F.col("file_format") == "parquet") & (F.col("delivered_at") > wall_clock(since)))
        .groupBy("source_month")
        .agg(F.max("delivered_at").alias("latest"))
        .collect()
    )
    months = sorted(r.source_month for r in rows)
    latest = max((r.latest for r in rows), default=None)
    return months, latest


def incremental_daily_refresh(
    trips: DataFrame, deliveries: DataFrame, target: DataFrame, since, lake: Lake
) -> DataFrame:
    """Upsert the days of every month delivered after ``since``; nothing is deleted.

    The new table is published as a version in one step, and the latest
    delivery time processed is recorded as the next ``since``. Running again
    with the same ``since`` gives the same table, because an upsert of the
    same rows is idempotent.
    """
    spark = trips.sparkSession
    months, latest = changed_months(deliveries, since)
    table = lake.path("warehouse", "daily_metrics_final")
    if months:
        changed = daily_trip_metrics(trips.where(F.col("source_month").isin(months)))
        staged = materialize(changed.select(*schema.DAILY_NAMES))  # both the check and the merge read it
        result = checked_merge_upsert(target, staged, KEY, schema.DAILY_MEASURES)
    else:
        result = target.select(*schema.DAILY_NAMES)
    write_version(result, table)
    state = spark.createDataFrame([(since, latest or since, months)], STATE_SCHEMA)
    write_version(state, lake.path("warehouse", "refresh_state"))
    return read_current(spark, table, schema.DAILY_SCHEMA)


def next_since(spark: SparkSession, lake: Lake):
    """The ``since`` to use for the next refresh, from the latest recorded state; None before the first."""
    state = lake.path("warehouse", "refresh_state")
    if current_version(spark, state) is None:
        return None
    return read_current(spark, state, STATE_SCHEMA).first()["next_since"]


def refresh_by_deliveries(trips: DataFrame, deliveries: DataFrame, initial: DataFrame, lake: Lake) -> DataFrame:
    """Process all new Parquet deliveries, one run per calendar month of arrival, and return the warehouse table.

    A run lands its files and stores their sums per pickup date, in place of
    those of the same files sent before. Every date that the files hold, or
    held before, is then recomputed from the sums of all files, so late trips
    correct earlier days while only the run's own files are read. A date that
    has lost its last trip is taken out. Each run starts from the table and the
    progress that the last one stored; without new deliveries nothing changes.
    ``last_run`` is the month of the last run that touched the row's date.
    """
    spark = trips.sparkSession
    landed, sums, table, progress = (
        lake.path("refresh", name) for name in ("taxi_trips", "file_sums", "daily_metrics_final", "progress")
    )
    if current_version(spark, table) is None:
        write_version(initial.select(*schema.DAILY_NAMES, F.lit(None).cast("string").alias("last_run")), table)
    arrived, last_batch = deliveries.where("file_format = 'parquet'").withColumn("run", month_label("delivered_at")), ""
    if current_version(spark, progress) is not None:
        done = read_current(spark, progress).first()["done_until"]
        arrived, last_batch = arrived.where(F.col("delivered_at") > wall_clock(done)), _batch(done)
    arrived = materialize(arrived.select(F.col("file_name").alias("source_file"), "run", "delivered_at"))
    scanned = tables.scan_parquet(trips)
    for run in arrived.groupBy("run").agg(F.max("delivered_at").alias("done_until")).orderBy("run").collect():
        files, batch = sized_broadcast(arrived.where(F.col("run") == run.run).select("source_file")), _batch(run.done_until)
        write_partitioned(scanned.join(files, "source_file", "left_semi"), landed, "source_month", "source_file")
        record_batch(scanned, files, sums, batch)
        before, now = sums_as_of(spark, sums, last_batch), sums_as_of(spark, sums, batch)
        days = materialize(before.unionByName(now).join(files, "source_file", "left_semi").select(KEY).distinct())
        fresh = daily_from_sums(now.join(sized_broadcast(days), KEY, "left_semi")).withColumn("last_run", F.lit(run.run))
        merged = merge_upsert(read_current(spark, table), fresh, KEY, [*schema.DAILY_MEASURES, "last_run"])
        emptied = days.join(now, KEY, "left_anti")
        write_version(merged.join(emptied, KEY, "left_anti"), table)
        write_version(spark.createDataFrame([(run.done_until,)], "done_until timestamp_ntz"), progress)
        last_batch = batch
    return read_current(spark, table).select(*schema.DAILY_NAMES, "last_run")


def _batch(done_until: dt.datetime) -> str:
    """Name of the batch that ends with this delivery; names sort by time."""
    return done_until.strftime("%Y%m%dT%H%M%S.%f")


# Jobs over a folder of tables ------------------------------------------------


def run_merge_upsert(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The warehouse table after upserting one month's gold by date."""
    staged = materialize(month_gold(tables.trips(spark, data_dir), month))
    return checked_merge_upsert(warehouse_daily(spark, data_dir), staged, KEY, schema.DAILY_MEASURES).select(
        *schema.DAILY_NAMES
    )


def run_delete_not_in_source(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The warehouse rows that survive deleting dates absent from one month's staging dates."""
    trips = tables.trips(spark, data_dir)
    keys = (
        trips.where((F.col("source_month") == F.lit(month)) & F.col("tpep_pickup_datetime").isNotNull())
        .select(F.col("tpep_pickup_datetime").cast(T.DateType()).alias(KEY))
        .distinct()
    )
    return delete_not_in_source(warehouse_daily(spark, data_dir), materialize(keys), KEY).select(*schema.DAILY_NAMES)


def run_warehouse_sync(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, lake_root: str | None = None
) -> DataFrame:
    """Stage one month's gold, merge and delete into the warehouse table, publish it."""
    lake = Lake.open(spark, "lake", lake_root)
    return warehouse_sync(tables.trips(spark, data_dir), final_table(lake, warehouse_daily(spark, data_dir)), month, lake)


def run_incremental_daily_refresh(
    spark: SparkSession, data_dir: str, since=None, lake_root: str | None = None
) -> DataFrame:
    """Upsert the days of months delivered after ``since`` into the warehouse table.

    Unless given, ``since`` is where the lake's last refresh ended.
    """
    lake = Lake.open(spark, "lake", lake_root)
    since = since or next_since(spark, lake) or DEFAULT_SINCE
    return incremental_daily_refresh(
        tables.trips(spark, data_dir),
        tables.read_table(spark, data_dir, "file_deliveries"),
        final_table(lake, warehouse_daily(spark, data_dir)),
        since,
        lake,
    )


def run_recurring_warehouse_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bring the lake's warehouse table up to date with all deliveries, run by run."""
    return refresh_by_deliveries(
        tables.trips(spark, data_dir),
        tables.read_table(spark, data_dir, "file_deliveries"),
        warehouse_daily(spark, data_dir),
        Lake.open(spark, "lake", lake_root),
    )
