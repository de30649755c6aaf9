"""Worked examples: dirty trips, daily series, merges, backfill and freshness."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.errors import BackfillShortfallError, MergeConflictError
from meterlake.operators import merge, quality
from meterlake.operators.aggregate import daily_revenue, daily_trip_metrics
from meterlake.operators.series import with_week_over_week_growth
from meterlake.plans import backfill, gold, silver, warehouse
from meterlake.sources.lake import Lake

import fixtures as fx

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Dirty trips ------------------------------------------------------------------


def test_rule_cleaned_silver_keeps_expected_rows(spark):
    trips = fx.dirty_trips(spark)
    order = list(reversed(schema.TRIP_NAMES))
    lines = fx.csv_lines(spark, [tuple(r) for r in trips.collect()], "trips_2021-01.csv.gz", order)
    log = fx.deliveries(spark, [("trips_2021-01.csv.gz", "2021-01", "csv.gz")])
    cleaned, status = silver.silver_clean(lines, log)
    got = sorted(
        ((r.tpep_pickup_datetime or dt.datetime.min), r.trip_duration_min) for r in cleaned.collect()
    )
    durations = [d for _, d in got]
    assert len(got) == 5
    assert sorted(d for d in durations if d is not None) == [-2.0, 10.5, 20.0, 20.0]
    assert None in durations
    assert status.first()["failed"] is False

    daily = daily_trip_metrics(cleaned).select(*schema.DAILY_NAMES)
    assert rows(daily, *schema.DAILY_NAMES) == [
        (D(2020, 12, 31), 1, 3, 1.5, 8.0, 9.0),
        (D(2021, 1, 1), 1, 1, 3.0, 15.0, 36.0),
        (D(2021, 1, 2), 1, 0, 3.0, 15.0, 18.0),
    ]


def test_junk_pickup_fails_the_csv_month(spark):
    trips = [tuple(r) for r in fx.dirty_trips(spark).collect()]
    lines = fx.csv_lines(spark, trips, "trips_2021-01.csv.gz", schema.TRIP_NAMES)
    # Made up for the test: row 8's pickup text replaced by junk.
    lines = lines.withColumn(
        "line", F.when(F.col("line_number") == 9, F.concat(F.lit("1.0,junk"), F.substring("line", 6, 10_000))).otherwise(F.col("line"))
    )
    log = fx.deliveries(spark, [("trips_2021-01.csv.gz", "2021-01", "csv.gz")])
    cleaned, status = silver.silver_clean(lines, log)
    assert cleaned.count() == 0
    assert status.first()["failed"] is True


def test_capped_silver_and_daily_revenue(spark):
    capped = silver.silver_capped(fx.dirty_trips(spark), n=5)
    assert sorted(r.file_row for r in capped.collect()) == [0, 1, 3, 4]
    assert rows(daily_revenue(capped), "pickup_date", "total_trips", "total_revenue") == [
        (D(2021, 1, 1), 3, 28.0),
        (D(2021, 1, 2), 1, -6.0),
    ]


def test_lean_gold(spark):
    lean = gold.gold_lean(fx.dirty_trips(spark))
    assert rows(lean, "pickup_date", "total_trips", "total_revenue") == [
        (D(2020, 12, 31), 1, 9.0),
        (D(2021, 1, 1), 3, 28.0),
        (D(2021, 1, 2), 2, 12.0),
        (D(2021, 1, 5), 1, 8.0),
    ]


# Daily series -----------------------------------------------------------------

SERIES = [
    (D(2020, 12, 31), 10, 20, 100.0),
    (D(2021, 1, 2), 20, 25, 200.0),
    (D(2021, 1, 3), 0, 5, 100.0),
    (D(2021, 1, 4), 30, 0, 300.0),
    (D(2021, 1, 5), 5, 5, 0.0),
    (D(2021, 1, 6), 15, 30, 150.0),
    (D(2021, 1, 10), 10, 10, 150.0),
    (D(2021, 1, 18), 25, 50, 250.0),
    (D(2021, 1, 19), 50, 100, 550.0),
]

# Expected: per trip, per passenger, diff, pct, rolling, weekday, z, week, row-wise growth, week-over-week.
EXPECTED = [
    (10, 5, None, None, 100, 5, -0.6325, 400, None, None),
    (10, 8, 100, 1, 150, 7, 0, 400, 0, None),
    (None, 20, -100, -0.5, 133.3333, 1, -0.6325, 400, 0, None),
    (10, None, 200, 2, 175, 2, 0.6325, 600, 0.5, 0.5),
    (0, 0, -300, -1, 140, 3, -1.2649, 600, 0, 0.5),
    (10, 5, 150, None, 141.6667, 4, -0.3162, 600, 0, 0.5),
    (15, 15, 0, 0, 142.8571, 1, -0.3162, 600, 0, 0.5),
    (10, 5, 100, 0.6667, 164.2857, 2, 0.3162, 800, 0.3333, 0.3333),
    (11, 5.5, 300, 1.2, 214.2857, 3, 2.2136, 800, 0, 0.3333),
]


def _series(spark):
    data = [(d, t, p, None, None, r) for d, t, p, r in SERIES]
    return spark.createDataFrame(data, schema.DAILY_SCHEMA)


def test_metrics_mart_worked_series(spark):
    mart = warehouse.metrics_mart(_series(spark))
    wow = with_week_over_week_growth(_series(spark)).select("pickup_date", "week_over_week_growth")
    joined = mart.join(wow, "pickup_date").orderBy("pickup_date").collect()
    cols = [
        "revenue_per_trip",
        "revenue_per_passenger",
        "revenue_diff_day",
        "revenue_pct_change",
        "rolling_avg_7d_revenue",
        "day_of_week",
        "revenue_z_score",
        "weekly_revenue",
        "weekly_revenue_growth",
        "week_over_week_growth",
    ]
    for row, want in zip(joined, EXPECTED):
        got = [None if row[c] is None else round(float(row[c]), 4) for c in cols]
        assert got == [None if w is None else round(float(w), 4) for w in want], row["pickup_date"]


def test_anomalies_and_constant_series(spark):
    flagged = warehouse.revenue_anomalies(_series(spark), 2.0)
    assert [r.pickup_date for r in flagged.collect()] == [D(2021, 1, 19)]
    one = spark.createDataFrame([(D(2021, 1, 1), 1, 1, None, None, 5.0)], schema.DAILY_SCHEMA)
    flat = spark.createDataFrame(
        [(D(2021, 1, d), 1, 1, None, None, 5.0) for d in (1, 2, 3)], schema.DAILY_SCHEMA
    )
    for df in (one, flat):
        assert all(r.revenue_z_score is None for r in warehouse.metrics_mart(df).collect())


# Merge and delete ---------------------------------------------------------------

A, B, C = D(2021, 1, 1), D(2021, 1, 2), D(2021, 1, 3)


def _daily(spark, pairs):
    return spark.createDataFrame([(k, v, None, None, None, None) for k, v in pairs], schema.DAILY_SCHEMA)


MERGE_CASES = [
    ("ordinary", [(A, 1), (B, 2)], [(B, None), (C, 30)], [(A, 1), (B, None), (C, 30)], [(B, None), (C, 30)]),
    ("empty staging", [(A, 1), (None, 9)], [], [(A, 1), (None, 9)], []),
    ("null key in staging", [(A, 1)], [(B, 20), (None, 9)], [(A, 1), (B, 20), (None, 9)], [(A, 1), (B, 20), (None, 9)]),
    ("null key in target", [(A, 1), (None, 9)], [(B, 20)], [(A, 1), (None, 9), (B, 20)], [(None, 9), (B, 20)]),
    ("duplicate in target", [(A, 1), (A, 2)], [(A, 10)], [(A, 10), (A, 10)], [(A, 10), (A, 10)]),
    ("unmatched duplicates in staging", [], [(A, 10), (A, 11)], [(A, 10), (A, 11)], [(A, 10), (A, 11)]),
]


def _pair_order(p):
    return (p[0] is None, p[0] or A, p[1] is None, p[1] or 0)


def _pairs(df):
    return sorted(((r.pickup_date, r.total_trips) for r in df.collect()), key=_pair_order)


@pytest.mark.parametrize("case", MERGE_CASES, ids=[c[0] for c in MERGE_CASES])
def test_merge_then_delete(spark, case):
    _, target, staging, after_merge, after_delete = case
    t, s = _daily(spark, target), _daily(spark, staging)
    merged = merge.checked_merge_upsert(t, s, "pickup_date", schema.DAILY_MEASURES)
    assert _pairs(merged) == sorted(after_merge, key=_pair_order)
    deleted = merge.delete_not_in_source(merged, s.select("pickup_date"), "pickup_date")
    assert _pairs(deleted) == sorted(after_delete, key=_pair_order)


def test_matched_duplicates_in_staging_fail(spark):
    with pytest.raises(MergeConflictError):
        merge.checked_merge_upsert(
            _daily(spark, [(A, 1)]), _daily(spark, [(A, 10), (A, 11)]), "pickup_date", schema.DAILY_MEASURES
        )


def test_staging_view_picks_per_measure(spark):
    staged = warehouse.daily_series(_daily(spark, [(A, 10), (A, 11)]))
    assert _pairs(staged) == [(A, 11)]


# Backfill ---------------------------------------------------------------------


def _good_trip(month, i):
    return fx.trip(
        1, f"{month}-05 10:00:00", f"{month}-05 10:20:00", 1, 2.0, 10.0, 12.0,
        month=month, file=f"trips_{month}.parquet", row=i,
    )


def _backfill_inputs(spark):
    good = _good_trip
    data = []
    for month in ("2020-11", "2021-03", "2021-04", "2021-05"):
        data += [good(month, i) for i in range(3)]
    data += [
        fx.trip(1, "2021-02-05 10:00:00", "2021-02-05 10:20:00", 1, 2.0, 10.0, 12.0, month="2021-02", file="trips_2021-02.parquet", row=i, congestion_surcharge=None)
        for i in range(3)
    ]
    trips = spark.createDataFrame(data, schema.BRONZE_SCHEMA)
    log = fx.deliveries(
        spark,
        [(f"trips_{m}.parquet", m, "parquet") for m in ("2020-11", "2021-01", "2021-02", "2021-03", "2021-04", "2021-05")],
    )
    return trips, log


def test_backfill_skips_and_publishes(spark):
    trips, log = _backfill_inputs(spark)
    lake = Lake.fresh(spark, "test-backfill")
    status = backfill.backfill_months(spark, trips, log, lake, start="2020-11", months_wanted=3, max_attempts=12)
    got = sorted((r.source_month, r.attempt, r.published, r.reason) for r in status.collect())
    assert got == [
        ("2020-11", 1, True, None),
        ("2020-12", 2, False, "missing input"),
        ("2021-01", 3, False, "empty input"),
        ("2021-02", 4, False, "empty silver"),
        ("2021-03", 5, True, None),
        ("2021-04", 6, True, None),
    ]
    gold_months = {r.source_month for r in spark.read.parquet(lake.path("gold", "daily_revenue")).collect()}
    bronze_months = {r.source_month for r in spark.read.parquet(lake.path("bronze", "taxi_trips")).collect()}
    assert gold_months == {"2020-11", "2021-03", "2021-04"}
    assert bronze_months == {"2020-11", "2021-02", "2021-03", "2021-04"}


def test_backfill_shortfall_raises_after_publishing(spark):
    trips, log = _backfill_inputs(spark)
    lake = Lake.fresh(spark, "test-backfill")
    with pytest.raises(BackfillShortfallError):
        backfill.backfill_months(spark, trips, log, lake, start="2020-11", months_wanted=3, max_attempts=5)
    gold_months = {r.source_month for r in spark.read.parquet(lake.path("gold", "daily_revenue")).collect()}
    assert gold_months == {"2020-11", "2021-03"}


def test_backfill_rejects_bad_start(spark):
    trips, log = _backfill_inputs(spark)
    with pytest.raises(ValueError):
        backfill.backfill_months(spark, trips, log, Lake.fresh(spark, "test-backfill"), start="2020-13")


# Freshness --------------------------------------------------------------------


@pytest.mark.parametrize(
    "as_of, status",
    [
        (dt.datetime(2031, 1, 29), "pass"),
        (dt.datetime(2031, 1, 30), "warn"),
        (dt.datetime(2034, 10, 10), "warn"),
        (dt.datetime(2034, 10, 11), "error"),
    ],
)
def test_freshness_thresholds(spark, as_of, status):
    daily = _daily(spark, [(D(2021, 1, 31), 1), (D(2021, 1, 2), 1), (None, 1)])
    assert quality.check_freshness(daily, as_of).first()["status"] == status


def test_freshness_without_dates_is_an_error(spark):
    assert quality.check_freshness(_daily(spark, [(None, 1)]), dt.datetime(2022, 1, 1)).first()["status"] == "error"
