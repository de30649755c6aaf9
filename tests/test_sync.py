"""Warehouse sync and incremental refresh: failure without change, reruns, recorded state."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake.errors import MissingInputError
from meterlake.plans import sync
from meterlake.plans.warehouse import warehouse_daily
from meterlake.sources import tables
from meterlake.sources.lake import Lake, current_version


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_empty_staging_fails_without_writing(spark, sf0001):
    lake = Lake.fresh(spark, "test-sync")
    trips = tables.trips(spark, sf0001)
    with pytest.raises(MissingInputError):
        sync.warehouse_sync(trips, warehouse_daily(spark, sf0001), "2021-01", lake)
    assert current_version(spark, lake.path("warehouse", "daily_metrics_final")) is None


def test_sync_publishes_one_version_per_run(spark, sf0001):
    lake = Lake.fresh(spark, "test-sync")
    trips, target = tables.trips(spark, sf0001), warehouse_daily(spark, sf0001)
    first = _rows(sync.warehouse_sync(trips, target, "2021-03", lake))
    again = _rows(sync.warehouse_sync(trips, target, "2021-03", lake))
    assert first == again
    assert current_version(spark, lake.path("warehouse", "daily_metrics_final")) == 1


def test_refresh_is_repeatable_and_records_next_since(spark, sf0001):
    lake = Lake.fresh(spark, "test-refresh")
    trips = tables.trips(spark, sf0001)
    log = tables.read_table(spark, sf0001, "file_deliveries")
    target = warehouse_daily(spark, sf0001)
    since = dt.datetime(2021, 6, 1)
    first = _rows(sync.incremental_daily_refresh(trips, log, target, since, lake))
    second = _rows(sync.incremental_daily_refresh(trips, log, target, since, lake))
    assert first == second
    latest = log.where((F.col("file_format") == "parquet") & (F.col("delivered_at") > F.lit(since))).agg(F.max("delivered_at")).first()[0]
    assert sync.next_since(spark, lake) == latest
    # Refreshing the refreshed table again with the same rows changes nothing.
    refreshed = sync.incremental_daily_refresh(trips, log, lake.spark.createDataFrame(first, target.schema), since, lake)
    assert _rows(refreshed) == first


def test_nothing_changed_returns_the_table(spark, sf0001):
    lake = Lake.fresh(spark, "test-refresh")
    log = tables.read_table(spark, sf0001, "file_deliveries")
    target = warehouse_daily(spark, sf0001)
    out = sync.incremental_daily_refresh(tables.trips(spark, sf0001), log, target, dt.datetime(2030, 1, 1), lake)
    assert _rows(out) == _rows(target)


def test_refresh_from_its_own_output_changes_nothing(spark, sf0001):
    lake = Lake.fresh(spark, "test-refresh")
    trips = tables.trips(spark, sf0001)
    log = tables.read_table(spark, sf0001, "file_deliveries")
    given = warehouse_daily(spark, sf0001)
    since = dt.datetime(2021, 6, 1)
    first = _rows(sync.incremental_daily_refresh(trips, log, sync.final_table(lake, given), since, lake))
    second = _rows(sync.incremental_daily_refresh(trips, log, sync.final_table(lake, given), since, lake))
    assert first == second
    assert current_version(spark, lake.path("warehouse", "daily_metrics_final")) == 1
