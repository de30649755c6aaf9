"""Trend measures over a daily series: day change, moving average, z-score, weeks.

A series is a table with one row per date. "Previous" always means the
previous row in date order (NULL date first), so gaps in the calendar are
not filled. Every function takes optional ``by`` columns: with them, each
group (for example each pickup zone) is its own series and the windows are
partitioned by it, so many series run in parallel. Without them the window
covers the whole series in one partition, which is right for a table of
days: its size grows with the calendar, not with the number of trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake.functions.columns import day_of_week, iso_week, iso_year, safe_ratio

DATE = "pickup_date"
REVENUE = "total_revenue"


def _ordered(by: tuple[str, ...], date: str = DATE):
    return Window.partitionBy(*by).orderBy(F.asc_nulls_first(date))


def _whole(by: tuple[str, ...]):
    return Window.partitionBy(*by)


def with_unit_ratios(df: DataFrame) -> DataFrame:
    """Revenue per trip, passengers per trip and revenue per passenger; NULL on a zero divisor."""
    return df.withColumns(
        {
            "revenue_per_trip": safe_ratio("total_revenue", "total_trips"),
            "passengers_per_trip": safe_ratio("total_passengers", "total_trips"),
            "revenue_per_passenger": safe_ratio("total_revenue", "total_passengers"),
        }
    )


def previous_revenue(by: tuple[str, ...] = (), value: str = REVENUE) -> Column:
    return F.lag(value).over(_ordered(by))


def revenue_diff_day(by: tuple[str, ...] = (), value: str = REVENUE) -> Column:
    """Value minus the previous row's value; NULL on the first row."""
    return F.col(value) - previous_revenue(by, value)


def revenue_pct_change(by: tuple[str, ...] = (), value: str = REVENUE) -> Column:
    """Change from the previous row as a fraction; NULL when the previous value is 0 or NULL."""
    prev = previous_revenue(by, value)
    return F.try_divide(F.col(value) - prev, prev)


def rolling_avg(by: tuple[str, ...] = (), value: str = REVENUE, rows: int = 7) -> Column:
    """Mean of this row and up to ``rows - 1`` rows before it; short frames at the start."""
    return F.avg(value).over(_ordered(by).rowsBetween(-(rows - 1), 0))


def revenue_z_score(by: tuple[str, ...] = (), value: str = REVENUE) -> Column:
    """Distance from the series mean in sample standard deviations.

    NULL when the value is NULL, fewer than two values exist or all are equal.
    """
    whole = _whole(by)
    mean = F.avg(value).over(whole)
    sd = F.stddev_samp(value).over(whole)
    return F.try_divide(F.col(value) - mean, sd)


def with_iso_week(df: DataFrame, date: str = DATE) -> DataFrame:
    return df.withColumns({"_iso_year": iso_year(date), "_iso_week": iso_week(date)})


def weekly_revenue(by: tuple[str, ...] = (), value: str = REVENUE) -> Column:
    """Total of the row's ISO week, repeated on each of its days (needs :func:`with_iso_week`)."""
    return F.sum(value).over(Window.partitionBy(*by, "_iso_year", "_iso_week"))


def weekly_revenue_growth(by: tuple[str, ...] = (), weekly: str = "weekly_revenue") -> Column:
    """Weekly total against the previous *row's* weekly total, rows in ISO week then date order.

    Only a week's first row compares with another week; its other rows get 0
    (or NULL when the week's total is 0), which is the established behaviour
    of this mart. :func:`with_week_over_week_growth` is the week-level form.
    """
    order = Window.partitionBy(*by).orderBy(
        F.asc_nulls_first("_iso_year"), F.asc_nulls_first("_iso_week"), F.asc_nulls_first(DATE)
    )
    prev = F.lag(weekly).over(order)
    return F.try_divide(F.col(weekly) - prev, prev)


def with_week_over_week_growth(series: DataFrame, value: str = REVENUE) -> DataFrame:
    """Each ISO week's total against the previous week present, on every day of the week.

    Weeks are rolled up to one row each, compared with a lag over weeks and
    joined back to their days. The NULL-date row gets NULL growth.
    """
    weeks = (
        with_iso_week(series)
        .where(F.col(DATE).isNotNull())
        .groupBy("_iso_year", "_iso_week")
        .agg(F.sum(value).alias("_week_total"))
    )
    order = Window.orderBy("_iso_year", "_iso_week")
    prev = F.lag("_week_total").over(order)
    weeks = weeks.withColumn(
        "week_over_week_growth", F.try_divide(F.col("_week_total") - prev, prev)
    ).select("_iso_year", "_iso_week", "week_over_week_growth")
    days = with_iso_week(series)
    return days.join(weeks, ["_iso_year", "_iso_week"], "left")


def metrics_mart_columns(series: DataFrame) -> DataFrame:
    """The 16-column daily metrics mart from a series of the six daily columns."""
    df = with_unit_ratios(series)
    df = df.withColumns(
        {
            "revenue_diff_day": revenue_diff_day(),
            "revenue_pct_change": revenue_pct_change(),
            "rolling_avg_7d_revenue": rolling_avg(),
            "day_of_week": day_of_week(DATE),
            "revenue_z_score": revenue_z_score(),
        }
    )
    df = with_iso_week(df).withColumn("weekly_revenue", weekly_revenue())
    df = df.withColumn("weekly_revenue_growth", weekly_revenue_growth())
    return df.select(*MART_COLUMNS)


MART_COLUMNS = [
    "pickup_date",
    "total_trips",
    "total_passengers",
    "total_revenue",
    "avg_trip_distance",
    "avg_fare_amount",
    "revenue_per_trip",
    "passengers_per_trip",
    "revenue_per_passenger",
    "revenue_diff_day",
    "revenue_pct_change",
    "rolling_avg_7d_revenue",
    "day_of_week",
    "revenue_z_score",
    "weekly_revenue",
    "weekly_revenue_growth",
]

KPI_COLUMNS = [
    "pickup_date",
    "total_trips",
    "total_passengers",
    "total_revenue",
    "avg_fare_amount",
    "avg_trip_distance",
    "revenue_per_trip",
    "passengers_per_trip",
    "revenue_per_passenger",
]


def kpi_columns(series: DataFrame) -> DataFrame:
    """The 9-column KPI table: base measures and the three unit ratios."""
    return with_unit_ratios(series).select(*KPI_COLUMNS)


def weekly_kpis(series: DataFrame) -> DataFrame:
    """One row per ISO week of the dated series: totals, revenue per trip and growth.

    Growth compares each week's revenue with the previous week present in
    the series; it is NULL for the first week and when that revenue is 0 or
    NULL. The week rows are few (one per calendar week), so the lag runs over
    a single small partition.
    """
    weeks = (
        with_iso_week(series)
        .where(F.col(DATE).isNotNull())
        .groupBy(F.col("_iso_year").alias("iso_year"), F.col("_iso_week").alias("iso_week"))
        .agg(
            F.min(F.date_trunc("week", DATE).cast(T.DateType())).alias("week_start"),
            F.count(F.lit(1)).alias("days"),
            F.sum(REVENUE).alias("total_revenue"),
            F.sum("total_trips").cast(T.LongType()).alias("total_trips"),
            F.sum("total_passengers").cast(T.LongType()).alias("total_passengers"),
        )
    )
    prev = F.lag("total_revenue").over(Window.orderBy("iso_year", "iso_week"))
    return weeks.withColumns(
        {
            "revenue_per_trip": safe_ratio("total_revenue", "total_trips"),
            "revenue_growth": F.try_divide(F.col("total_revenue") - prev, prev),
        }
    )


def trailing_revenue_scores(series: DataFrame, days: int = 28, by: tuple[str, ...] = ()) -> DataFrame:
    """Each dated row's revenue against the mean and sample deviation of the previous ``days`` days.

    Days without a row count as days but add nothing to the baseline.

    The current row is not part of its own baseline, so a spike cannot hide
    itself; the trailing window follows trends that a whole-series z-score
    would flag as anomalies.
    """
    dated = series.where(F.col(DATE).isNotNull())
    trailing = Window.partitionBy(*by).orderBy(F.unix_date(DATE)).rangeBetween(-days, -1)
    scored = dated.select(
        *by,
        DATE,
        REVENUE,
        F.count(REVENUE).over(trailing).alias("baseline_days"),
        F.avg(REVENUE).over(trailing).alias("trailing_mean"),
        F.stddev_samp(REVENUE).over(trailing).alias("trailing_sd"),
    )
    return scored.withColumn(
        "rolling_z_score", F.try_divide(F.col(REVENUE) - F.col("trailing_mean"), F.col("trailing_sd"))
    )
