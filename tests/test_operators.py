"""Operators checked against brute-force versions, exact values and plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.operators import clean, quality
from meterlake.operators.aggregate import daily_trip_metrics
from meterlake.plans import bronze, daily
from meterlake.sources import tables
from meterlake.sources.lake import Lake, write_partitioned

import fixtures as fx


def _first_n_brute_force(df, n):
    order = Window.partitionBy("source_month").orderBy("source_file", "file_row")
    return df.withColumn("_pos", F.row_number().over(order)).where(F.col("_pos") <= n).drop("_pos")


def _keys(df):
    return sorted((r.source_month, r.source_file, r.file_row) for r in df.select("source_month", "source_file", "file_row").collect())


@pytest.mark.parametrize("n", [0, 1, 100, 2500, 500_000])
def test_cap_matches_brute_force_on_tables(spark, sf001, n):
    trips = tables.trips(spark, sf001)
    assert _keys(clean.cap_rows_per_month(trips, n)) == _keys(_first_n_brute_force(trips, n))


def test_cap_across_files_with_gaps(spark):
    rows = []
    # Month 2021-01 arrives as three files; the middle one has gaps in its row positions.
    for file, positions in [("a.parquet", range(5)), ("b.parquet", [0, 2, 4, 9, 11]), ("c.parquet", range(4))]:
        for p in positions:
            rows.append(fx.trip(1, "2021-01-03 10:00:00", "2021-01-03 10:10:00", 1, 1.0, 5.0, 6.0, file=file, row=p))
    rows += [fx.trip(2, "2021-02-03 10:00:00", "2021-02-03 10:10:00", 1, 1.0, 5.0, 6.0, month="2021-02", file="d.parquet", row=p) for p in range(3)]
    df = spark.createDataFrame(rows, schema.BRONZE_SCHEMA)
    for n in range(0, 16):
        assert _keys(clean.cap_rows_per_month(df, n)) == _keys(_first_n_brute_force(df, n)), n


def test_cap_skips_files_behind_the_last_one_needed(spark, sf001):
    capped = clean.cap_rows_per_month(tables.trips(spark, sf001), 10)
    assert "LessThanOrEqual(source_file," in capped._jdf.queryExecution().executedPlan().toString()


def test_cap_with_repeated_positions(spark):
    # Copies: two identical rows share one position in the file.
    rows = [fx.trip(1, "2021-01-03 10:00:00", None, 1, 1.0, 5.0, 6.0, row=p) for p in (0, 0, 2)]
    df = spark.createDataFrame(rows, schema.BRONZE_SCHEMA)
    for n in range(4):
        assert clean.cap_rows_per_month(df, n).count() == min(n, 3)


def test_dedup_keep_first_keeps_smallest_position(spark):
    rows = [
        fx.trip(1, "2021-01-03 10:00:00", None, 1, fx.NAN, 5.0, 6.0, file="b.parquet", row=1),
        fx.trip(1, "2021-01-03 10:00:00", None, 1, fx.NAN, 5.0, 6.0, file="a.parquet", row=7),
        fx.trip(1, "2021-01-03 10:00:00", None, 1, fx.NAN, 5.0, 6.0, file="a.parquet", row=3),
        fx.trip(None, None, None, None, None, None, None, file="c.parquet", row=0),
        fx.trip(None, None, None, None, None, None, None, file="c.parquet", row=1),
    ]
    out = clean.dedup_keep_first(spark.createDataFrame(rows, schema.BRONZE_SCHEMA))
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.source_file, r.file_row) for r in out.collect()) == [("a.parquet", 3), ("c.parquet", 0)]


def test_head_rows_order_and_nulls_last(spark, sf001):
    trips = tables.trips(spark, sf001)
    got = [(r.tpep_pickup_datetime, r.source_file, r.file_row) for r in clean.head_rows(trips, 1000).collect()]
    brute = trips.orderBy(F.asc_nulls_last("tpep_pickup_datetime"), "source_file", "file_row").limit(1000)
    assert got == [(r.tpep_pickup_datetime, r.source_file, r.file_row) for r in brute.collect()]
    tiny = spark.createDataFrame([fx.trip(1, None, None, 1, 1.0, 1.0, 1.0, row=0), fx.trip(1, "2021-01-01 00:00:00", None, 1, 1.0, 1.0, 1.0, row=1)], schema.BRONZE_SCHEMA)
    assert [r.file_row for r in clean.head_rows(tiny, 5).collect()] == [1, 0]


def test_approx_distinct_within_five_percent(spark, sf001):
    trips = tables.trips(spark, sf001)
    est = {r.source_month: (r.row_count, r.distinct_trips_estimate) for r in quality.approx_distinct_trips_by_month(trips).collect()}
    exact = {r.source_month: r.n for r in trips.select("source_month", *schema.TRIP_NAMES).distinct().groupBy("source_month").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = {r.source_month: r["count"] for r in trips.groupBy("source_month").count().collect()}
    assert set(est) == set(exact)
    for month, (n, guess) in est.items():
        assert n == rows[month]
        assert abs(guess - exact[month]) <= 0.05 * exact[month], month


def test_approx_distinct_keeps_null_positions_apart(spark):
    # Two rows that differ only in which column is NULL are two trips.
    rows = [
        fx.trip(None, "2021-01-03 10:00:00", None, 1, 1.0, 5.0, 6.0),
        fx.trip(1, "2021-01-03 10:00:00", None, None, 1.0, 5.0, 6.0),
    ]
    est = quality.approx_distinct_trips_by_month(spark.createDataFrame(rows, schema.BRONZE_SCHEMA)).first()
    assert est.distinct_trips_estimate == 2.0


def test_fare_quantiles_rank_within_one_percent(spark, sf001):
    trips = tables.trips(spark, sf001)
    q = quality.approx_fare_quantiles_by_month(trips).collect()
    for r in q:
        fares = sorted(
            x.fare_amount
            for x in trips.where((F.col("source_month") == r.source_month) & ~F.isnan("fare_amount") & F.col("fare_amount").isNotNull()).select("fare_amount").collect()
        )
        n = len(fares)
        assert r.fares == n
        for value, p in ((r.fare_p50, 0.5), (r.fare_p95, 0.95)):
            lo = sum(1 for f in fares if f < value)
            hi = sum(1 for f in fares if f <= value)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (r.source_month, p)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    trips = tables.trips(spark, sf001)
    a = daily.daily_rolling_revenue(trips).orderBy("pickup_date").collect()
    b = daily.daily_rolling_revenue(trips.repartition(13, "PULocationID")).orderBy("pickup_date").collect()
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.pickup_date == y.pickup_date and x.total_trips == y.total_trips
        assert x.total_revenue == pytest.approx(y.total_revenue, rel=1e-12)
        assert x.rolling_avg_7d_revenue == pytest.approx(y.rolling_avg_7d_revenue, rel=1e-12)


def test_gold_revenue_adds_up_to_dated_input(spark, sf001):
    trips = tables.trips(spark, sf001)
    gold_total = daily_trip_metrics(trips).agg(F.sum("total_revenue")).first()[0]
    input_total = trips.where(F.col("tpep_pickup_datetime").isNotNull() & ~F.isnan("total_amount")).agg(F.sum("total_amount")).first()[0]
    assert gold_total == pytest.approx(input_total, rel=1e-9)


def test_publishing_twice_changes_nothing_and_keeps_other_months(spark, sf0001):
    trips = tables.trips(spark, sf0001)
    table = Lake.fresh(spark, "test-publish").path("trips")
    write_partitioned(trips.select(*schema.BRONZE_NAMES), table)
    once = _keys(bronze.publish_month(table, trips, "2021-03"))
    twice = _keys(bronze.publish_month(table, trips, "2021-03"))
    assert once == twice
    others = _keys(trips.where(F.col("source_month") != "2021-03"))
    assert [k for k in once if k[0] != "2021-03"] == others
    # An empty month writes nothing and leaves the old partition in place.
    empty = trips.where(F.lit(False))
    assert _keys(bronze.publish_month(table, empty, "2021-03")) == once


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scanned_columns(df) -> list[list[str]]:
    """Columns each file scan of the physical plan reads."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            found.append(sorted(leaf.requiredSchema().fieldNames()))
    return found


def test_trip_duration_is_fractional_and_signed(spark):
    from meterlake.functions.columns import trip_duration_min

    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 8, 0, 0), dt.datetime(2021, 1, 1, 8, 10, 30, 500_000)), (dt.datetime(2021, 1, 1, 8, 0), dt.datetime(2021, 1, 1, 7, 58)), (None, dt.datetime(2021, 1, 1))],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )
    assert [r.d for r in df.select(trip_duration_min().alias("d")).collect()] == [10.508333333333333, -2.0, None]


def test_no_data_folder_is_named_in_the_library():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "meterlake")
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith((".py", ".sql")):
                assert "testdata" not in open(os.path.join(folder, name)).read(), name


def test_wrappers_fail_the_run(spark, sf001):
    from meterlake.errors import DataTestError, MissingInputError
    from meterlake.plans import trips as trip_jobs

    report = quality.check_non_empty(
        spark, tables.trips(spark, sf001), tables.read_table(spark, sf001, "file_deliveries"), "2020-10", 12
    )
    quality.assert_non_empty(report, ["2020-10", "2021-03"])
    with pytest.raises(MissingInputError):
        quality.assert_non_empty(report, ["2020-12"])
    results = trip_jobs.run_model_tests(spark, sf001)
    # The warehouse table has dates without a value, so the not-null tests fail the run.
    with pytest.raises(DataTestError):
        quality.assert_model_tests(results)
    assert results.count() == 12


def test_time_parsers(spark):
    from meterlake.functions.columns import parse_timestamp_lenient, parse_timestamp_strict

    df = spark.createDataFrame([("2021-01-02 03:04:05",), ("2021-02-30 00:00:00",), ("junk",), (None,)], "t string")
    got = [r.v for r in df.select(parse_timestamp_lenient("t").alias("v")).collect()]
    assert got == [dt.datetime(2021, 1, 2, 3, 4, 5), None, None, None]
    ok = df.where(F.col("t").isNull() | F.col("t").startswith("2021-01"))
    assert [r.v for r in ok.select(parse_timestamp_strict("t").alias("v")).collect()] == [dt.datetime(2021, 1, 2, 3, 4, 5), None]
    with pytest.raises(Exception):
        df.select(parse_timestamp_strict("t")).collect()


def test_cap_ranks_irregular_files_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(clean, "RANK_BLOCK", 3)
    rows = []
    # One file with gaps and repeated positions spread over several blocks of three positions.
    for p in [0, 1, 1, 4, 5, 5, 5, 9, 10, 14, 14, 20]:
        rows.append(fx.trip(1, "2021-01-03 10:00:00", None, 1, 1.0, 5.0, 6.0, file="a.parquet", row=p))
    rows += [fx.trip(1, "2021-01-04 10:00:00", None, 1, 1.0, 5.0, 6.0, file="b.parquet", row=p) for p in (0, 2, 3)]
    df = spark.createDataFrame(rows, schema.BRONZE_SCHEMA)
    for n in range(0, 17):
        assert _keys(clean.cap_rows_per_month(df, n)) == _keys(_first_n_brute_force(df, n)), n


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from meterlake.plans import silver, trips as trip_jobs, warehouse

    jobs = [
        warehouse.run_weekly_kpis,
        warehouse.run_iso_year_week,
        warehouse.run_day_of_week,
        trip_jobs.run_trip_duration_min,
        trip_jobs.run_month_spine,
        trip_jobs.run_check_freshness,
        daily.run_stray_pickup_dates,
        silver.run_parse_timestamp_lenient,
        warehouse.run_kpi_scorecard,
        warehouse.run_revenue_trend,
    ]
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    for tz in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            results[tz] = [sorted(map(tuple, job(spark, sf0001).collect()), key=repr) for job in jobs]
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
    assert results["UTC"] == results["America/New_York"]


def test_single_partition_exchanges_only_move_aggregated_rows(spark, sf001):
    from meterlake.operators.quality import check_not_null, month_health_profile

    trips = tables.trips(spark, sf001)
    deliveries = tables.read_table(spark, sf001, "file_deliveries")
    plans = [
        daily.daily_rolling_revenue(trips),
        daily.trips_to_metrics_mart(trips),
        daily.zone_metrics_mart(trips),
        check_not_null(trips),
        month_health_profile(spark, trips, deliveries),
    ]
    seen = 0
    for df in plans:
        for node in _plan_nodes(df._jdf.queryExecution().executedPlan()):
            if node.getClass().getSimpleName() == "ShuffleExchangeExec":
                if node.outputPartitioning().getClass().getSimpleName().startswith("SinglePartition"):
                    seen += 1
                    child = node.child()
                    while child.getClass().getSimpleName() in ("ProjectExec", "FilterExec", "SortExec", "WindowExec"):
                        child = child.child()
                    assert "Aggregate" in child.getClass().getSimpleName(), child.getClass().getSimpleName()
    assert seen >= 4


def _plan_nodes(node):
    """Every node of a physical plan, looking through adaptive wrappers."""
    if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        node = node.initialPlan()
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _plan_nodes(children.apply(i))


def test_broadcast_only_below_the_bound(spark):
    from meterlake.operators.layout import sized_broadcast

    small, big = spark.range(5), spark.range(6)
    assert sized_broadcast(small, max_bytes=40) is not small
    assert sized_broadcast(big, max_bytes=40) is big


def test_anomaly_baseline_is_days_not_rows(spark):
    import datetime as dt

    from meterlake.operators.series import trailing_revenue_scores

    days = [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 29), dt.date(2021, 1, 30)]
    table = spark.createDataFrame([(d, 1.0) for d in days], "pickup_date date, total_revenue double")
    got = {r.pickup_date.day: r.baseline_days for r in trailing_revenue_scores(table).collect()}
    assert got == {1: 0, 2: 1, 29: 2, 30: 2}



def test_trip_files_with_drifting_types_read_as_one_table(spark, scratch):
    from pyspark.sql import types as T

    first = os.path.join(scratch, "m1.parquet")
    second = os.path.join(scratch, "m2.parquet")
    spark.createDataFrame([(1, 2, 1.5)], "VendorID long, passenger_count long, trip_distance double").write.parquet(first)
    # The next month's file stores passenger_count as a double and has no trip_distance.
    spark.createDataFrame([(2, 3.0)], "VendorID long, passenger_count double").write.parquet(second)
    merged = tables.read_trip_files(spark, [first, second])
    assert dict(merged.dtypes)["passenger_count"] == "bigint"
    assert merged.schema == schema.BRONZE_SCHEMA
    got = sorted((r.VendorID, r.passenger_count, r.trip_distance) for r in merged.collect())
    assert got == [(1, 2, 1.5), (2, 3, None)]
    assert isinstance(merged.schema["tpep_pickup_datetime"].dataType, T.TimestampNTZType)
