"""Data-quality checks. Each returns a DataFrame of results; ``assert_*`` wrappers raise.

Checks are aggregates, so they run where the data is and return a handful
of rows; only those rows ever reach the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import DataTestError, MissingInputError
from meterlake.functions.columns import month_label, nan_to_null, wall_clock
from meterlake.functions.months import add_months, month_range, month_spine
from meterlake.operators.clean import incomplete

WARN_AFTER_DAYS = 3650
ERROR_AFTER_DAYS = 5000
_DAY_MICROS = 86_400_000_000


def check_not_null(df: DataFrame) -> DataFrame:
    """NULL count of every column (NaN is a value here), one row per column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def check_unique(df: DataFrame, key: str = "pickup_date") -> DataFrame:
    """Non-NULL key values that occur in more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def freshness_columns(newest: Column, as_of) -> list[Column]:
    """``age_days`` (whole days, rounded down) and ``status`` of a newest timestamp."""
    micros = F.timestamp_diff("MICROSECOND", newest, wall_clock(as_of))
    age_days = F.floor(micros / F.lit(_DAY_MICROS)).cast(T.LongType())
    status = (
        F.when(newest.isNull(), "error")
        .when(micros > F.lit(ERROR_AFTER_DAYS * _DAY_MICROS), "error")
        .when(micros > F.lit(WARN_AFTER_DAYS * _DAY_MICROS), "warn")
        .otherwise("pass")
    )
    return [age_days.alias("age_days"), status.alias("status")]


def check_freshness(df: DataFrame, as_of, column: str = "pickup_date") -> DataFrame:
    """Age of the newest date (taken at midnight) against ``as_of``: pass, warn or error."""
    newest = df.agg(F.max(F.col(column)).cast(T.TimestampNTZType()).alias("newest"))
    return newest.select("newest", *freshness_columns(F.col("newest"), as_of))


def parquet_months(deliveries: DataFrame) -> DataFrame:
    """Months with at least one Parquet delivery and the number of distinct files delivered."""
    return (
        deliveries.where(F.col("file_format") == "parquet")
        .groupBy("source_month")
        .agg(F.count_distinct("file_name").alias("files"))
    )


def month_row_counts(trips: DataFrame, months: list[str] | None = None) -> DataFrame:
    rows = trips if months is None else trips.where(F.col("source_month").isin(months))
    return rows.groupBy("source_month").agg(F.count(F.lit(1)).alias("row_count"))


def check_non_empty(
    spark: SparkSession, trips: DataFrame, deliveries: DataFrame, start: str, count: int
) -> DataFrame:
    """For ``count`` months from ``start``: row count and missing / empty / ok status."""
    spine = month_spine(spark, start, count)
    months = [add_months(start, i) for i in range(count)]
    counts = month_row_counts(trips, months)
    delivered = parquet_months(deliveries.where(F.col("source_month").isin(months)))
    joined = spine.join(counts, "source_month", "left").join(delivered, "source_month", "left")
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast(T.LongType())
    status = (
        F.when(F.coalesce(F.col("files"), F.lit(0)) == 0, "missing")
        .when(row_count == 0, "empty")
        .otherwise("ok")
    )
    return joined.select("source_month", row_count.alias("row_count"), status.alias("status"), "attempt")


def assert_non_empty(report: DataFrame, needed: list[str] | None = None) -> None:
    """Raise when a needed month (default: every month of the report) is not ok."""
    rows = report.where(F.col("status") != "ok")
    if needed is not None:
        rows = rows.where(F.col("source_month").isin(needed))
    bad = [(r.source_month, r.status) for r in rows.collect()]
    if bad:
        raise MissingInputError(f"months without trip input: {bad}")


def month_health_profile(spark: SparkSession, trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per expected Parquet month: files, rows, complete rows, all-missing columns and status.

    Expected months run from the earliest to the latest Parquet delivery, gaps
    included. The trip statistics come from one partial aggregate over the
    trips, with the per-column counts of present values carried as a single
    array. The month spine, the delivery counts and the trip statistics are
    then stacked and reduced per month, so the last step is a small aggregate.
    """
    delivered = parquet_months(deliveries)
    spine = month_range(spark, delivered)
    names = sorted(schema.TRIP_NAMES)
    # Present values per column: ``count`` skips NULL, and NaN is turned into
    # NULL first for DOUBLE columns.
    doubles = set(schema.DOUBLE_TRIP_NAMES)
    stats = trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(~incomplete()).alias("complete_rows"),
        F.array(*[F.count(nan_to_null(n) if n in doubles else F.col(n)) for n in names]).alias("_present"),
    )
    no_counts = F.lit(None).cast(T.ArrayType(T.LongType()))
    parts = (
        spine.select(
            "source_month",
            F.lit(True).alias("_expected"),
            F.lit(0).alias("files"),
            F.lit(0).alias("row_count"),
            F.lit(0).alias("complete_rows"),
            no_counts.alias("_present"),
        )
        .unionByName(
            delivered.select(
                "source_month",
                F.lit(False).alias("_expected"),
                "files",
                F.lit(0).alias("row_count"),
                F.lit(0).alias("complete_rows"),
                no_counts.alias("_present"),
            )
        )
        .unionByName(
            stats.select(
                "source_month",
                F.lit(False).alias("_expected"),
                F.lit(0).alias("files"),
                "row_count",
                "complete_rows",
                "_present",
            )
        )
    )
    months = (
        parts.groupBy("source_month")
        .agg(
            F.max("_expected").alias("_expected"),
            F.sum("files").cast(T.LongType()).alias("files"),
            F.sum("row_count").cast(T.LongType()).alias("row_count"),
            F.sum("complete_rows").cast(T.LongType()).alias("complete_rows"),
            F.max("_present").alias("_present"),
        )
        .where(F.col("_expected"))
    )
    null_columns = F.array_compact(
        F.array(*[F.when(F.col("_present")[i] == 0, F.lit(n)) for i, n in enumerate(names)])
    )
    status = (
        F.when(F.col("files") == 0, "missing")
        .when(F.col("row_count") == 0, "empty")
        .when(F.col("complete_rows") == 0, "incomplete")
        .otherwise("ok")
    )
    return months.select(
        "source_month",
        "files",
        "row_count",
        "complete_rows",
        null_columns.alias("null_columns"),
        status.alias("status"),
    )


def trip_fingerprint() -> Column:
    """A 64-bit hash of the 18 trip columns that equal trips share and distinct trips do not.

    ``xxhash64`` skips NULL arguments, so a bit mask of which columns are NULL
    is hashed too; otherwise rows differing only in which column is NULL
    would collide. ``+ 0.0`` makes -0.0 and 0.0 one value and NaN hashes to
    one canonical value, as rows compare when de-duplicated.
    """
    doubles = set(schema.DOUBLE_TRIP_NAMES)
    mask = F.lit(0).cast(T.LongType())
    for i, n in enumerate(schema.TRIP_NAMES):
        mask = mask + F.when(F.col(n).isNull(), F.lit(1 << i)).otherwise(F.lit(0)).cast(T.LongType())
    values = [(F.col(n) + F.lit(0.0)) if n in doubles else F.col(n) for n in schema.TRIP_NAMES]
    return F.xxhash64(mask, *values)


def approx_distinct_trips_by_month(trips: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Per month: exact row count and a HyperLogLog estimate of distinct trips.

    Each row enters a DataSketches HLL sketch as its
    :func:`trip_fingerprint`. With ``lg_config_k=16`` the relative standard
    error is about 0.4% and a sketch holds at most 64 KB, whatever the
    month's size. The sketch is a partial aggregate, so no month is gathered
    in one place, and sketches of different runs can be merged.
    """
    sketch = F.hll_sketch_agg(trip_fingerprint(), lg_config_k)
    return trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.hll_sketch_estimate(sketch).cast(T.DoubleType()).alias("distinct_trips_estimate"),
    )


def approx_fare_quantiles_by_month(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: fare count and approximate median and 95th percentile (rank error 1/accuracy)."""
    fare = nan_to_null("fare_amount")
    q = F.percentile_approx(fare, [0.5, 0.95], accuracy)
    return (
        trips.groupBy("source_month")
        .agg(F.count(fare).alias("fares"), q.alias("_q"))
        .select(
            "source_month",
            "fares",
            F.col("_q")[0].alias("fare_p50"),
            F.col("_q")[1].alias("fare_p95"),
        )
    )


# Declared model tests --------------------------------------------------------


def _not_null(df: DataFrame, model: str, column: str) -> DataFrame:
    return df.agg(F.count_if(F.col(column).isNull()).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("not_null").alias("test"), "failures"
    )


def _unique(df: DataFrame, model: str, column: str) -> DataFrame:
    dupes = check_unique(df, column)
    return dupes.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit("unique").alias("test"), "failures"
    )


def _freshness(df: DataFrame, model: str, column: str, as_of) -> DataFrame:
    checked = check_freshness(df, as_of, column)
    return checked.select(
        F.lit(model).alias("model"),
        F.lit(column).alias("column_name"),
        F.lit("freshness").alias("test"),
        F.col("age_days").alias("failures"),
        F.col("status"),
    )


def model_tests(models: dict[str, DataFrame], as_of) -> DataFrame:
    """Run every declared test of the warehouse models; one result row per test.

    ``models`` maps ``source``, ``staging``, ``metrics_mart`` and ``kpi_mart``
    to their DataFrames. Each test is its own small aggregate, so all of them
    run and report even when others fail.
    """
    parts: list[DataFrame] = []
    source = models["source"]
    parts.append(_not_null(source, "source", "pickup_date"))
    for name in ("staging", "metrics_mart"):
        m = models[name]
        for column in ("pickup_date", "total_trips", "total_passengers"):
            parts.append(_not_null(m, name, column))
        parts.append(_unique(m, name, "pickup_date"))
    kpi = models["kpi_mart"]
    parts.append(_not_null(kpi, "kpi_mart", "pickup_date"))
    parts.append(_unique(kpi, "kpi_mart", "pickup_date"))
    counted = reduce(DataFrame.unionByName, parts).withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )
    fresh = _freshness(source, "source", "pickup_date", as_of)
    return counted.unionByName(fresh).withColumn("failures", F.col("failures").cast(T.LongType()))


def assert_model_tests(results: DataFrame) -> None:
    """Raise when any test failed or freshness is an error (warnings pass)."""
    rows = results.collect()
    bad = [r for r in rows if r.status in ("fail", "error")]
    if bad:
        raise DataTestError(
            "failed data tests: " + ", ".join(f"{r.model}.{r.column_name}:{r.test}={r.status}" for r in bad),
            rows,
        )


# Pickup zones that mean "unknown" in the zone lookup.
UNKNOWN_ZONES = [264, 265]
# The two valid store-and-forward flags.
FLAGS = ["Y", "N"]


def trip_quality_by_month(trips: DataFrame) -> DataFrame:
    """Per source month: rows and counts of each kind of dirt found in raw trips, in one pass."""
    pickup, dropoff = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    both = pickup.isNotNull() & dropoff.isNotNull()
    distance, fare = F.col("trip_distance"), F.col("fare_amount")
    zone, flag = F.col("PULocationID"), F.col("store_and_fwd_flag")
    checks = {
        "missing_pickup": pickup.isNull(),
        "missing_dropoff": dropoff.isNull(),
        "negative_duration": both & (dropoff < pickup),
        "zero_duration": both & (dropoff == pickup),
        "bad_distance": distance.isNull() | F.isnan(distance) | (distance <= 0),
        "bad_fare": fare.isNull() | F.isnan(fare) | (fare <= 0),
        "stray_pickup": pickup.isNotNull() & (month_label(pickup) != F.col("source_month")),
        "unknown_zone": zone.isNull() | zone.isin(UNKNOWN_ZONES),
        "odd_flag": flag.isNotNull() & ~flag.isin(FLAGS),
    }
    return trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(F.when(cond, 1).otherwise(0)).cast(T.LongType()).alias(name) for name, cond in checks.items()],
    )
