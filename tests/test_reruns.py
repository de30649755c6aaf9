"""Jobs that run again on one lake, delivery folders, named marts and expected fares, on small made-up input."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from meterlake import schema
from meterlake.operators.aggregate import borough_daily_metrics, zone_hourly_balance
from meterlake.operators.fares import expected_fares
from meterlake.plans import bronze, daily, file_sums, folder, sync, warehouse
from meterlake.sources.lake import Lake, read_current
from meterlake.sources.tables import scan_table

import fixtures as fx


def _trips(spark, *rows):
    return spark.createDataFrame(list(rows), schema.BRONZE_SCHEMA)


def _trip(day, total, month, row=0, distance=1.0, fare=5.0, **over):
    name = f"trips_{month}.parquet"
    return fx.trip(1, f"{day} 08:00:00", f"{day} 08:10:00", 1, distance, fare, total, month, name, row, **over)


def _deliver(rows, root, name):
    """Write ``rows`` as one Parquet file called ``name``."""
    part = os.path.join(root, "parts", name)
    rows.coalesce(1).write.parquet(part)
    os.makedirs(os.path.join(root, "in"), exist_ok=True)
    os.link(glob.glob(f"{part}/part-*.parquet")[0], os.path.join(root, "in", name))


def test_folder_with_drifting_and_damaged_files(spark, scratch):
    trips = _trips(spark, _trip("2021-03-01", 7.0, "2021-03"), _trip("2021-03-02", 8.0, "2021-03", 1)).coalesce(1)
    _deliver(trips.select(*schema.TRIP_NAMES), scratch, "a_2021-03.parquet")
    drifted = trips.select("VendorID", F.lit(float("nan")).alias("passenger_count"), "total_amount")
    _deliver(drifted, scratch, "a_2021-04.parquet")
    _deliver(trips.select(*schema.TRIP_NAMES).where("false"), scratch, "a_2021-06.parquet")
    with open(os.path.join(scratch, "in", "a_2021-05.parquet"), "w") as file:
        file.write("not Parquet")  # deliberately damaged
    lake = Lake.fresh(spark, "test-folder")
    for _ in range(2):
        landed = folder.land_folder(spark, f"{scratch}/in", lake)
        got = sorted((r.source_file, r.file_row, r.total_amount, r.passenger_count) for r in landed.collect())
        assert got == [
            ("a_2021-03.parquet", 0, 7.0, 1), ("a_2021-03.parquet", 1, 8.0, 1),
            ("a_2021-04.parquet", 0, 7.0, None), ("a_2021-04.parquet", 1, 8.0, None),
        ]
    (bad,) = spark.read.parquet(lake.path("bronze", "unreadable_files")).collect()
    assert bad.source_file == "a_2021-05.parquet" and bad.reason

    months = spark.createDataFrame([(f"2021-0{m}",) for m in range(2, 7)], "source_month string")
    for _ in range(2):
        status = folder.backfill_folder(spark, f"{scratch}/in", months, lake)
        assert sorted((r.source_month, r.reason, r.days, r.total_revenue) for r in status.collect()) == [
            ("2021-02", "missing input", None, None),
            ("2021-03", None, 2, 15.0),
            ("2021-04", "empty silver", None, None),
            ("2021-05", "unreadable input", None, None),
            ("2021-06", "empty input", None, None),
        ]


def test_late_trips_correct_earlier_days(spark):
    lake = Lake.fresh(spark, "test-refresh")
    log = "file_name string, source_month string, file_format string, delivered_at timestamp_ntz"
    march = ("trips_2021-03.parquet", "2021-03", "parquet", dt.datetime(2021, 4, 2))
    april = ("trips_2021-04.parquet", "2021-04", "parquet", dt.datetime(2021, 5, 2))
    old = [(dt.date(2021, 3, 1), 9, 9, 9.0, 9.0, 9.0), (dt.date(2020, 1, 1), 1, 1, 1.0, 1.0, 1.0), (None, 1, 1, 1.0, 1.0, 1.0)]
    initial = spark.createDataFrame(old, schema.DAILY_SCHEMA)
    first = _trips(spark, _trip("2021-03-01", 7.0, "2021-03"), _trip("2021-03-02", 1.0, "2021-03", 1))
    both = first.unionByName(_trips(spark, _trip("2021-03-01", 5.0, "2021-04")))

    def refresh(trips, *deliveries):
        rows = sync.refresh_by_deliveries(trips, spark.createDataFrame(list(deliveries), log), initial, lake).collect()
        return {str(r.pickup_date): (r.total_trips, r.total_revenue, r.last_run) for r in rows}

    kept = {"2020-01-01": (1, 1.0, None), "None": (1, 1.0, None), "2021-03-02": (1, 1.0, "2021-04")}
    assert refresh(first, march) == kept | {"2021-03-01": (1, 7.0, "2021-04")}
    after = kept | {"2021-03-01": (2, 12.0, "2021-05")}
    assert refresh(both, march, april) == after
    assert refresh(both, march, april) == after
    again = (*march[:3], dt.datetime(2021, 6, 2))
    assert refresh(both, march, april, again)["2021-03-01"] == (2, 12.0, "2021-06")


def test_corrected_csv_month_leaves_no_old_quarantine(spark):
    lake, none = Lake.fresh(spark, "test-bronze"), _trips(spark)
    log = fx.deliveries(spark, [("a", "2020-07", "csv.gz"), ("b", "2020-08", "csv.gz")])
    zones = spark.createDataFrame([], schema.ZONE_SCHEMA)

    def land(*lines):
        table = spark.createDataFrame([(f, i, text) for f, *texts in lines for i, text in enumerate(texts, 1)], "file_name string, line_number long, line string")
        paths = bronze.land_bronze(none, table, log, zones, lake)
        return sorted(r.source_month for r in read_current(spark, paths["rejected"]).collect())

    assert land(("a", "VendorID", "x"), ("b", "VendorID", "y")) == ["2020-07", "2020-08"]
    assert land(("a", "VendorID", "1")) == ["2020-08"]


def test_named_marts_report_failed_tests(spark):
    lake = Lake.fresh(spark, "test-marts")
    good = spark.createDataFrame([(dt.date(2021, 3, 1), 1, 1, 1.0, 1.0, 1.0)], schema.DAILY_SCHEMA)
    assert all(r.failed_tests == [] for r in warehouse.build_marts(good, lake).collect())
    bad = good.unionByName(spark.createDataFrame([(None, None, 1, 1.0, 1.0, 1.0)], schema.DAILY_SCHEMA))
    failed = {r.model: r.failed_tests for r in warehouse.build_marts(bad, lake).collect()}
    assert failed[warehouse.METRICS_MART] == ["pickup_date not_null", "total_trips not_null"]
    assert failed[warehouse.KPI_MART] == ["pickup_date not_null"]
    assert scan_table(spark, warehouse.KPI_MART).count() == 2


def test_reconcile_tells_missing_from_wrong_days(spark):
    daily = [(dt.date(2021, 3, d), 1, 1, 1.0, 1.0, 7.0) for d in (1, 2, 4)] + [(None, 1, 1, 1.0, 1.0, 1.0)]
    trips = _trips(spark, *(_trip(f"2021-03-0{d}", total, "2021-03", d) for d, total in ((1, 7.001), (2, 8.0), (3, 7.0))))
    got = warehouse.reconcile(spark.createDataFrame(daily, schema.DAILY_SCHEMA), trips).collect()
    assert {r.pickup_date and r.pickup_date.day: r.status for r in got} == {
        1: "equal", 2: "different", 3: "not in warehouse", 4: "not in lake", None: "not in lake",
    }


def test_fares_follow_similar_trips_and_are_never_missing(spark):
    past = [_trip("2021-03-01", 1.0, "2021-03", i, distance=d, fare=10 * d) for i, d in enumerate([1.0, 4.0] * 6)]
    new = [_trip("2021-04-01", 1.0, "2021-04", 0, 4.0, 90.0), _trip("2021-04-01", 1.0, "2021-04", 1, 500.0, 9.0, RatecodeID=None)]
    got = {r.file_row: (r.expected_fare, r.fare_gap) for r in expected_fares(_trips(spark, *past, *new)).collect()}
    assert got == {0: (40.0, 50.0), 1: (25.0, -16.0)}


def test_boroughs_and_zone_balance(spark):
    zones = spark.createDataFrame([(10, "Queens", "a", ""), (10, "Queens", "a", ""), (20, None, None, "")], schema.ZONE_SCHEMA)
    rows = [_trip("2021-03-01", 2.0, "2021-03", i, PULocationID=z) for i, z in enumerate([10, 10, 20, None, 99])]
    got = borough_daily_metrics(_trips(spark, *rows), zones).collect()
    assert {r.Borough: (r.total_trips, r.total_revenue) for r in got} == {"Queens": (2, 4.0), None: (3, 6.0)}
    balance = {r.LocationID: (r.hour, r.departures, r.arrivals, r.net_arrivals) for r in zone_hourly_balance(_trips(spark, *rows)).collect()}
    hour = dt.datetime(2021, 3, 1, 8)
    assert balance == {10: (hour, 1, 0, -1), 20: (hour, 1, 4, 3), 99: (hour, 1, 0, -1)}


def test_file_sent_again_corrects_the_dates_that_it_lost(spark):
    lake = Lake.fresh(spark, "test-refresh")
    log = "file_name string, source_month string, file_format string, delivered_at timestamp_ntz"
    sent = [("trips_2021-03.parquet", "2021-03", "parquet", dt.datetime(2021, 4, day)) for day in (2, 3, 4)]
    other = ("trips_2021-04.parquet", "2021-04", "parquet", dt.datetime(2021, 4, 2))
    initial = spark.createDataFrame([], schema.DAILY_SCHEMA)
    late = _trip("2021-03-01", 5.0, "2021-04")

    def refresh(trips, *deliveries):
        rows = sync.refresh_by_deliveries(trips, spark.createDataFrame(list(deliveries), log), initial, lake).collect()
        return {str(r.pickup_date): (r.total_trips, r.total_revenue) for r in rows}

    full = _trips(spark, _trip("2021-03-01", 7.0, "2021-03"), _trip("2021-03-02", 1.0, "2021-03", 1), late)
    assert refresh(full, sent[0], other) == {"2021-03-01": (2, 12.0), "2021-03-02": (1, 1.0)}
    shorter = _trips(spark, _trip("2021-03-03", 2.0, "2021-03"), late)
    assert refresh(shorter, *sent[:2], other) == {"2021-03-01": (1, 5.0), "2021-03-03": (1, 2.0)}
    assert refresh(_trips(spark, late), *sent, other) == {"2021-03-01": (1, 5.0)}


def test_mart_after_each_delivery_equals_one_built_anew(spark):
    lake = Lake.fresh(spark, "test-mart")
    draft = _trips(spark, _trip("2021-03-01", 7.0, "2021-03"), _trip("2021-03-02", 1.0, "2021-03", 1))
    true = _trips(spark, _trip("2021-03-04", 3.0, "2021-03"))
    april = _trips(spark, _trip("2021-03-04", 4.0, "2021-04"), _trip("2021-04-01", 9.0, "2021-04", 1))
    runs = [(draft, draft), (true.unionByName(april), true.unionByName(april))]
    for _ in range(2):  # repeating both runs changes nothing
        for run, (delivered, held) in enumerate(runs, 1):
            got = file_sums.deliver_to_mart(delivered, delivered.select("source_file"), run, lake).drop("run")
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, daily.trips_to_metrics_mart(held).collect()))
    assert {r.run for r in file_sums.mart_history(lake).select("run").collect()} == {1, 2}
