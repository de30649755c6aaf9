"""What a trip should cost, learnt from earlier trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import DROPOFF, PICKUP, trip_duration_min
from meterlake.operators.clean import filter_valid_trips
from meterlake.operators.layout import sized_broadcast
from meterlake.workspace import materialize

#: Classes per doubling of distance (miles) and duration (minutes).
DISTANCE_STEPS, DURATION_STEPS = 8, 4
#: Trips that a class needs before its mean is used.
MIN_TRIPS = 5
#: Keys of the classes, finest first; the last is all trips together.
LEVELS = [["rate", "distance", "duration"], ["rate", "distance"], ["distance"], []]


def _classes(trips: DataFrame) -> DataFrame:
    def grade(value: Column, steps: int) -> Column:
        return F.floor(F.log2(value + 1) * steps)

    return trips.withColumns(
        {
            "rate": F.coalesce("RatecodeID", F.lit(-1)),
            "distance": grade(F.col("trip_distance"), DISTANCE_STEPS),
            "duration": grade(trip_duration_min(), DURATION_STEPS),
        }
    )


def expected_fares(trips: DataFrame) -> DataFrame:
    """Each valid trip of the latest source month with the mean fare of similar earlier trips.

    Valid trips have a positive distance and fare and end after they began.
    Trips are similar if they share the rate code and the class of distance and
    duration. Where fewer than ``MIN_TRIPS`` do, the duration, then the rate
    code, then the distance are left out of account, so only a table without
    any earlier trip gives NULL. Outliers stay in classes of their own.
    """
    latest = trips.agg(F.max("source_month")).first()[0]
    valid = _classes(filter_valid_trips(trips).where(F.col(DROPOFF) > F.col(PICKUP)))
    cells = materialize(
        valid.where(F.col("source_month") < F.lit(latest)).groupBy(*LEVELS[0]).agg(F.sum("fare_amount").alias("fares"), F.count("*").alias("trips"))
    )
    judged, means = valid.where(F.col("source_month") == F.lit(latest)), []
    for i, keys in enumerate(LEVELS):
        mean = (F.sum("fares") / F.sum("trips")).alias(f"mean_{i}")
        level = cells.groupBy(*keys).agg(mean, F.sum("trips").alias("seen"))
        level = level.where(F.col("seen") >= (MIN_TRIPS if keys else 1)).drop("seen")
        judged = judged.join(sized_broadcast(level), keys, "left") if keys else judged.join(F.broadcast(level), F.lit(True), "left")
        means.append(f"mean_{i}")
    expected = F.coalesce(*means)
    return judged.select(
        "source_file", "file_row", "fare_amount", expected.alias("expected_fare"), (F.col("fare_amount") - expected).alias("fare_gap")
    )
