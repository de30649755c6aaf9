"""Daily rollups of trips and reductions of daily tables.

Every rollup is a ``groupBy`` whose aggregates are algebraic (count, sum,
mean), so Spark combines rows on the map side before the shuffle; a hot key
such as a busy pickup zone or day costs one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.functions.columns import DROPOFF, PICKUP, nan_to_null, pickup_date
from meterlake.operators.clean import dedup_rows
from meterlake.operators.layout import sized_broadcast

def _revenue() -> Column:
    """Sum of ``total_amount`` skipping NULL and NaN; 0 when nothing is left."""
    return F.coalesce(F.sum(nan_to_null("total_amount")), F.lit(0.0)).alias("total_revenue")

def _trips() -> Column:
    """A trip is a row with a vendor; rows without one add revenue but no trip."""
    return F.count("VendorID").alias("total_trips")

def daily_measures() -> list[Column]:
    """The five measures of the full daily rollup, in table order."""
    return [
        _trips(),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast(T.LongType()).alias("total_passengers"),
        F.avg(nan_to_null("trip_distance")).alias("avg_trip_distance"),
        F.avg(nan_to_null("fare_amount")).alias("avg_fare_amount"),
        _revenue(),
    ]

def _dated(trips: DataFrame) -> DataFrame:
    return trips.where(F.col(PICKUP).isNotNull()).withColumn("pickup_date", pickup_date())

def daily_trip_metrics(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per pickup date (per ``by`` group and date) of trips, revenue and means.

    Rows without a pickup are dropped; every other row counts, repeats included.
    """
    return _dated(trips).groupBy(*by, "pickup_date").agg(*daily_measures())

def daily_revenue(trips: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per pickup date with trip count and revenue only."""
    return _dated(trips).groupBy(*by, "pickup_date").agg(_trips(), _revenue())

def lean_daily_revenue(required: DataFrame, by: tuple[str, ...] = ("source_month",)) -> DataFrame:
    """Trips and revenue per date of rows that already have vendor, pickup and total.

    ``required`` is the output of ``drop_missing_required`` (plus any ``by``
    columns); every row is a trip.
    """
    return (
        required.withColumn("pickup_date", pickup_date())
        .groupBy(*by, "pickup_date")
        .agg(F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue"))
    )

def dedup_by_key(daily: DataFrame, key: str = "pickup_date", measures: list[str] | None = None) -> DataFrame:
    """One row per key (all NULL keys form one row), each measure picked separately.

    The pick is the largest non-NULL value, which is repeatable and returns a
    date's only row, or its identical rows, unchanged.
    """
    measures = measures or schema.DAILY_MEASURES
    return daily.groupBy(key).agg(*[F.max(m).alias(m) for m in measures])

def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))

def zone_daily_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily measures per pickup zone, labelled with the zone lookup's names.

    The trips are rolled up first; only the (date, zone) result meets the
    lookup, which is a fixed-size table joined by broadcast.
    """

    rolled = _dated(trips).groupBy("pickup_date", "PULocationID").agg(
        _trips(),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast(T.LongType()).alias("total_passengers"),
        _revenue(),
        F.avg(nan_to_null("fare_amount")).alias("avg_fare_amount"),
    )
    names = zones.select(
        F.col("LocationID").alias("PULocationID"), F.col("Borough"), F.col("Zone")
    )
    joined = rolled.join(sized_broadcast(names), "PULocationID", "left")
    return joined.select(
        "pickup_date",
        "PULocationID",
        "Borough",
        "Zone",
        "total_trips",
        "total_passengers",
        "total_revenue",
        "avg_fare_amount",
    )


def borough_daily_metrics(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup date and borough of the pickup zone.

    Trips whose zone is missing, unknown or without a borough form one group
    per date, with a NULL borough. A zone that the lookup repeats counts once.
    """
    boroughs = zones.groupBy(F.col("LocationID").alias("PULocationID")).agg(F.max("Borough").alias("Borough"))
    by_zone = daily_revenue(trips, by=("PULocationID",))
    return by_zone.join(sized_broadcast(boroughs), "PULocationID", "left").groupBy("pickup_date", "Borough").agg(
        F.sum("total_trips").alias("total_trips"), F.sum("total_revenue").alias("total_revenue")
    )


def zone_hourly_balance(trips: DataFrame) -> DataFrame:
    """Departures from and arrivals at each zone per clock hour, over distinct trips.

    Each end of a trip counts by itself if its zone and time are known.
    """

    def end(zone: str, time: str, leaves: int) -> Column:
        t = F.col(time)
        hour = t.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))
        return F.struct(F.col(zone).alias("LocationID"), hour.alias("hour"), F.lit(leaves).alias("leaves"))

    ends = F.explode(F.array(end("PULocationID", PICKUP, 1), end("DOLocationID", DROPOFF, 0))).alias("end")
    counted = dedup_rows(trips).select(ends).select("end.*").where("LocationID IS NOT NULL AND hour IS NOT NULL")
    return counted.groupBy("LocationID", "hour").agg(
        F.sum("leaves").alias("departures"),
        F.sum(1 - F.col("leaves")).alias("arrivals"),
        F.sum(1 - 2 * F.col("leaves")).alias("net_arrivals"),
    )
