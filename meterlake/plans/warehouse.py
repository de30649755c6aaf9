"""Models and reports over the warehouse table of daily trip metrics.

The warehouse table may repeat a date or lack one. The staging model reduces
it to one row per date (all NULL dates form one row), taking the largest
non-NULL value of each measure; every mart and report below reads that
series. The series has one row per calendar day, so its windows run in a
single partition without growing with the trip volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.functions.columns import day_of_week, iso_week, iso_year
from meterlake.operators import series as S
from meterlake.operators.aggregate import daily_revenue, dedup_by_key
from meterlake.sources.lake import Lake, store_named, write_parquet
from meterlake.sources.tables import conform, read_table, scan_table

DATE = "pickup_date"
STAGING_VIEW = "stg_daily_trip_metrics"
METRICS_MART = "fct_daily_trip_metrics"
KPI_MART = "fct_daily_trip_kpis"


def warehouse_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse daily table, cast to its canonical schema."""
    return conform(read_table(spark, data_dir, "daily_metrics_final"), schema.DAILY_COLUMNS)


def daily_series(daily: DataFrame) -> DataFrame:
    """Staging model: one row per date, each measure the largest non-NULL value of the date."""
    return dedup_by_key(daily).select(*schema.DAILY_NAMES)


def staging_view(daily: DataFrame, name: str = STAGING_VIEW) -> DataFrame:
    """Register the staging model as a temporary view (kept as a view, never stored)."""
    staged = daily_series(daily)
    staged.createOrReplaceTempView(name)
    return staged


def metrics_mart(series: DataFrame) -> DataFrame:
    """The daily metrics mart: ratios, day change, moving average, weekday, z-score, weeks."""
    return S.metrics_mart_columns(series)


def kpi_mart(series: DataFrame) -> DataFrame:
    """The daily KPI table: base measures and the three unit ratios."""
    return S.kpi_columns(series)


#: Declared tests of each model: column and test.
DECLARED_TESTS = {
    STAGING_VIEW: [(DATE, "not_null"), (DATE, "unique"), ("total_trips", "not_null"), ("total_passengers", "not_null")],
    METRICS_MART: [(DATE, "not_null"), (DATE, "unique"), ("total_trips", "not_null"), ("total_passengers", "not_null")],
    KPI_MART: [(DATE, "not_null"), (DATE, "unique")],
}


def build_report(spark: SparkSession, name: str) -> DataFrame:
    """One row on a stored model: its rows and which of its declared tests fail.

    The model is read by its name. ``not_null`` fails on any NULL, ``unique`` if
    a value other than NULL occurs more than once.
    """
    fails = {
        "not_null": lambda c: F.count_if(F.col(c).isNull()) > 0,
        "unique": lambda c: F.count(c) > F.count_distinct(c),
    }
    tests = DECLARED_TESTS[name]
    failed = F.array_compact(F.array(*(F.when(fails[test](c), f"{c} {test}") for c, test in tests)))
    return scan_table(spark, name).agg(
        F.lit(name).alias("model"),
        F.lit("view" if name == STAGING_VIEW else "table").alias("stored_as"),
        F.count("*").alias("row_count"),
        F.lit(len(tests)).cast("long").alias("tests"),
        F.array_sort(failed).alias("failed_tests"),
    )


def build_mart(daily: DataFrame, name: str, lake: Lake) -> DataFrame:
    """Rebuild a mart in full under its name, test what was stored and return it read back.

    The result of the tests is written to ``marts/reports``; a failed test stops nothing.
    """
    build = {METRICS_MART: metrics_mart, KPI_MART: kpi_mart}[name]
    mart = store_named(build(staging_view(daily)), lake.path("marts", name), name)
    write_parquet(build_report(daily.sparkSession, name), lake.path("marts", "reports", name))
    return mart


def build_marts(daily: DataFrame, lake: Lake) -> DataFrame:
    """Build the staging view and both marts; one report row per model."""
    spark = daily.sparkSession
    staging_view(daily)
    write_parquet(build_report(spark, STAGING_VIEW), lake.path("marts", "reports", STAGING_VIEW))
    for name in (METRICS_MART, KPI_MART):
        build_mart(daily, name, lake)
    return spark.read.parquet(*(lake.path("marts", "reports", name) for name in DECLARED_TESTS))


def reconcile(daily: DataFrame, trips: DataFrame) -> DataFrame:
    """The warehouse's trips and revenue beside those of the raw trips, for every date of either.

    ``status`` says which side lacks the date, or whether the figures are equal
    (revenues within half a cent) or different.
    """
    warehouse = daily.groupBy(DATE).agg(
        F.count("*").alias("warehouse_rows"),
        F.max("total_trips").alias("warehouse_trips"),
        F.max("total_revenue").alias("warehouse_revenue"),
    )
    lake = daily_revenue(trips).select(
        DATE, F.col("total_trips").alias("lake_trips"), F.col("total_revenue").alias("lake_revenue")
    )
    same = (F.col("warehouse_trips") == F.col("lake_trips")) & (F.abs(F.col("warehouse_revenue") - F.col("lake_revenue")) < 0.005)
    status = (
        F.when(F.col("lake_trips").isNull(), "not in lake")
        .when(F.col("warehouse_rows").isNull(), "not in warehouse")
        .when(same, "equal")
        .otherwise("different")
    )
    return warehouse.join(lake, DATE, "full_outer").select(
        DATE,
        F.coalesce("warehouse_rows", F.lit(0)).alias("warehouse_rows"),
        "warehouse_trips",
        "lake_trips",
        "warehouse_revenue",
        "lake_revenue",
        status.alias("status"),
    )


# Jobs over a folder of tables ------------------------------------------------


def run_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view of the warehouse table: one row per date."""
    return staging_view(warehouse_daily(spark, data_dir))


def run_daily_unit_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per trip, passengers per trip and revenue per passenger per day."""
    return S.with_unit_ratios(daily_series(warehouse_daily(spark, data_dir))).select(
        "pickup_date", "revenue_per_trip", "passengers_per_trip", "revenue_per_passenger"
    )


def run_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number (Sunday 1 to Saturday 7) of each distinct warehouse date."""
    dates = warehouse_daily(spark, data_dir).select("pickup_date").distinct()
    return dates.select("pickup_date", day_of_week("pickup_date").alias("day_of_week"))


def run_iso_year_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week-numbering year and week of each distinct warehouse date."""
    dates = warehouse_daily(spark, data_dir).select("pickup_date").distinct()
    return dates.select(
        "pickup_date",
        iso_year("pickup_date").alias("iso_year"),
        iso_week("pickup_date").alias("iso_week"),
    )


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_series(warehouse_daily(spark, data_dir))


def run_revenue_diff_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue minus the previous row's."""
    return _series(spark, data_dir).select(
        "pickup_date", "total_revenue", S.revenue_diff_day().alias("revenue_diff_day")
    )


def run_revenue_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue change as a fraction of the previous row's revenue."""
    return _series(spark, data_dir).select(
        "pickup_date", "total_revenue", S.revenue_pct_change().alias("revenue_pct_change")
    )


def run_rolling_avg_7d_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue of each row and up to six rows before it."""
    return _series(spark, data_dir).select(
        "pickup_date", "total_revenue", S.rolling_avg().alias("rolling_avg_7d_revenue")
    )


def run_revenue_z_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's revenue in sample standard deviations from the series mean."""
    return _series(spark, data_dir).select(
        "pickup_date", "total_revenue", S.revenue_z_score().alias("revenue_z_score")
    )


def run_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO week's total revenue on each day of the week."""
    df = S.with_iso_week(_series(spark, data_dir))
    return df.select("pickup_date", "total_revenue", S.weekly_revenue().alias("weekly_revenue"))


def run_weekly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue growth against the previous row's weekly total, as the mart has it."""
    df = S.with_iso_week(_series(spark, data_dir)).withColumn("weekly_revenue", S.weekly_revenue())
    return df.select(
        "pickup_date", "weekly_revenue", S.weekly_revenue_growth().alias("weekly_revenue_growth")
    )


def run_week_over_week_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ISO week's total against the previous week present, on every day of the week."""
    df = S.with_week_over_week_growth(_series(spark, data_dir))
    dated = F.col("pickup_date").isNotNull()
    return df.select(
        "pickup_date",
        F.when(dated, S.weekly_revenue()).alias("weekly_revenue"),
        F.when(dated, F.col("week_over_week_growth")).alias("week_over_week_growth"),
    )


def run_metrics_mart(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Staging kept as a view, the metrics mart rebuilt in full as a named table, tested and read back."""
    return build_mart(warehouse_daily(spark, data_dir), METRICS_MART, Lake.open(spark, "marts", lake_root))


def run_kpi_mart(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The KPI mart rebuilt in full as a named table, tested and read back."""
    return build_mart(warehouse_daily(spark, data_dir), KPI_MART, Lake.open(spark, "marts", lake_root))


def run_build_tested_marts(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build staging view and marts, test each and report the build."""
    return build_marts(warehouse_daily(spark, data_dir), Lake.open(spark, "marts", lake_root))


def run_reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and wrong days of the warehouse table, judged by the raw trips."""
    return reconcile(warehouse_daily(spark, data_dir), read_table(spark, data_dir, "taxi_trips"))


# Dashboard tables ------------------------------------------------------------

DEFAULT_START = dt.date(2021, 1, 1)
DEFAULT_END = dt.date(2021, 6, 30)


def kpi_scorecard(series: DataFrame, start, end) -> DataFrame:
    """Totals over ``start``..``end`` (inclusive) and ratios of those totals; exactly one row."""
    rows = series.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))
    totals = rows.agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("total_trips"), F.lit(0)).cast(T.LongType()).alias("total_trips"),
        F.coalesce(F.sum("total_passengers"), F.lit(0)).cast(T.LongType()).alias("total_passengers"),
    )
    return totals.withColumns(
        {
            "revenue_per_trip": F.try_divide(F.col("total_revenue"), F.col("total_trips").cast("double")),
            "revenue_per_passenger": F.try_divide(
                F.col("total_revenue"), F.col("total_passengers").cast("double")
            ),
        }
    )


def revenue_trend(series: DataFrame, start, end) -> DataFrame:
    """Day change and moving average over the whole series, then only the dates in range."""
    trend = series.select(
        "pickup_date",
        "total_revenue",
        S.revenue_diff_day().alias("revenue_diff_day"),
        S.rolling_avg().alias("rolling_avg_7d_revenue"),
    )
    return trend.where(F.col("pickup_date").between(F.lit(start), F.lit(end)))


def weekday_seasonality(series: DataFrame) -> DataFrame:
    """Mean revenue and trips per weekday over dated rows, with the number of days."""
    return (
        series.where(F.col("pickup_date").isNotNull())
        .groupBy(day_of_week("pickup_date").alias("day_of_week"))
        .agg(
            F.avg("total_revenue").alias("avg_revenue"),
            F.avg("total_trips").alias("avg_trips"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def revenue_anomalies(series: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Days whose revenue z-score exceeds ``threshold`` in absolute value."""
    scored = series.select("pickup_date", "total_revenue", S.revenue_z_score().alias("revenue_z_score"))
    return scored.where(F.abs("revenue_z_score") > F.lit(float(threshold)))


def run_kpi_scorecard(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Scorecard totals and ratios over a date range of the warehouse series."""
    return kpi_scorecard(_series(spark, data_dir), start, end)


def run_revenue_trend(spark: SparkSession, data_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily revenue trend for a date range, windows computed on the whole series."""
    return revenue_trend(_series(spark, data_dir), start, end)


def run_weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily revenue and trips for each weekday."""
    return weekday_seasonality(_series(spark, data_dir))


def run_revenue_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    """Days more than ``threshold`` sample standard deviations from mean revenue."""
    return revenue_anomalies(_series(spark, data_dir), threshold)


def rolling_revenue_anomalies(
    series: DataFrame, threshold: float = 3.0, days: int = 28, min_days: int = 7
) -> DataFrame:
    """Days whose revenue is more than ``threshold`` trailing deviations from the trailing mean.

    Only days with at least ``min_days`` earlier revenues in their window are
    judged, so the start of the series is not flagged for lack of history.
    """
    scored = S.trailing_revenue_scores(series, days)
    return scored.where(
        (F.col("baseline_days") >= min_days) & (F.abs("rolling_z_score") > F.lit(float(threshold)))
    ).select("pickup_date", "total_revenue", "trailing_mean", "trailing_sd", "rolling_z_score")


def run_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue, trips, passengers, revenue per trip and week-over-week growth."""
    return S.weekly_kpis(_series(spark, data_dir))


def run_rolling_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days far from their trailing four-week revenue baseline."""
    return rolling_revenue_anomalies(_series(spark, data_dir))


def monthly_kpis(series: DataFrame) -> DataFrame:
    """The scorecard per calendar month of the dated series: sums and ratios of sums.

    Sums of trips, passengers and revenue are 0 for a month whose values are
    all NULL; the ratios divide the month's sums and are NULL on a zero
    divisor, never averages of daily ratios.
    """
    months = (
        series.where(F.col("pickup_date").isNotNull())
        .groupBy(F.date_format("pickup_date", "yyyy-MM").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("total_revenue"), F.lit(0.0)).alias("total_revenue"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).cast(T.LongType()).alias("total_trips"),
            F.coalesce(F.sum("total_passengers"), F.lit(0)).cast(T.LongType()).alias("total_passengers"),
        )
    )
    return months.withColumns(
        {
            "revenue_per_trip": F.try_divide(F.col("total_revenue"), F.col("total_trips").cast("double")),
            "revenue_per_passenger": F.try_divide(F.col("total_revenue"), F.col("total_passengers").cast("double")),
        }
    )


def run_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, trips, passengers and unit ratios per calendar month of the warehouse series."""
    return monthly_kpis(_series(spark, data_dir))
