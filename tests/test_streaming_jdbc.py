"""Streams resumed across restarts, and relational round trips over JDBC."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meterlake import schema
from meterlake.operators.aggregate import daily_trip_metrics
from meterlake.sources import tables
from meterlake.streaming import bronze as stream_bronze
from meterlake.streaming import daily as stream_daily


def _keyed(df):
    return sorted((r.source_file, r.file_row) for r in df.select("source_file", "file_row").collect())


def _split_deliveries(spark, folder, scratch):
    """The trip table cut into two deliveries of two files each, in two folders."""
    trips = tables.trips(spark, folder).withColumn("_part", F.abs(F.hash("source_file", "file_row")) % 4)
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    trips.where(F.col("_part") < 2).drop("_part").repartition(2).write.parquet(first)
    trips.where(F.col("_part") >= 2).drop("_part").repartition(2).write.parquet(second)
    return trips.drop("_part"), first, second


def _arrive(spark, src, delivery):
    """Files of a delivery appear in the watched folder."""
    files = [f for f in os.listdir(delivery) if f.endswith(".parquet")]
    for name in files:
        os.link(os.path.join(delivery, name), os.path.join(src, f"{os.path.basename(delivery)}-{name}"))


def test_bronze_stream_resumes_without_loss_or_repeats(spark, sf0001, scratch):
    trips, first, second = _split_deliveries(spark, sf0001, scratch)
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "bronze", "ckpt"))
    os.makedirs(src)
    _arrive(spark, src, first)
    stream_bronze.start_land_bronze(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    assert len(_keyed(stream_bronze.read_bronze(spark, out))) < trips.count()
    _arrive(spark, src, second)
    stream_bronze.start_land_bronze(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    stream_bronze.start_land_bronze(spark, src, out, ckpt, files_per_batch=1).awaitTermination()
    landed = stream_bronze.read_bronze(spark, out)
    assert _keyed(landed) == _keyed(trips)
    assert landed.where(F.isnan("trip_distance")).count() == 0
    assert any(d.startswith("source_month=") for d in os.listdir(out))


def test_daily_stream_ends_equal_to_batch_rollup(spark, sf0001, scratch):
    trips, first, second = _split_deliveries(spark, sf0001, scratch)
    src, table, ckpt = (os.path.join(scratch, d) for d in ("src", "daily", "ckpt"))
    os.makedirs(src)
    _arrive(spark, src, first)
    stream_daily.start_daily_metrics(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    _arrive(spark, src, second)
    stream_daily.start_daily_metrics(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    got = {r.pickup_date: r for r in stream_daily.read_daily(spark, table).collect()}
    want = {r.pickup_date: r for r in daily_trip_metrics(trips).collect()}
    assert set(got) == set(want)
    for day, w in want.items():
        g = got[day]
        assert (g.total_trips, g.total_passengers) == (w.total_trips, w.total_passengers)
        for c in ("avg_trip_distance", "avg_fare_amount", "total_revenue"):
            if w[c] is None:
                assert g[c] is None
            else:
                assert abs(g[c] - w[c]) <= 1e-9 * max(1.0, abs(w[c])), (day, c)
