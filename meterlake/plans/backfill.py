"""Multi-month backfill: process months in order until enough succeed.

Months are tried consecutively from a start month, across year ends. A month
is skipped with a reason when it was never delivered, was delivered empty, or
has no complete row left in capped silver; otherwise it is published. Trying
stops once ``months_wanted`` months are published or ``max_attempts`` months
were tried.

Instead of looping over months, one aggregate profiles every candidate month
at once, a running count over the (at most ``max_attempts``) candidates picks
the attempted months, and each layer is then written in one partitioned job:
bronze for every attempted month with rows, capped silver and daily trips and
revenue for the published months. Published gold is read back and checked.
Rewrites use dynamic partition overwrite, so rerunning after a stop rewrites
the same months without duplicating rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import BackfillShortfallError, EmptyOutputError
from meterlake.functions.months import add_months, month_spine, parse_month
from meterlake.operators.aggregate import daily_revenue
from meterlake.operators.quality import parquet_months
from meterlake.plans.silver import silver_capped
from meterlake.sources import tables
from meterlake.sources.lake import Lake, read_table_or_empty, write_parquet, write_partitioned
from meterlake.workspace import materialize

STATUS_COLUMNS = ["source_month", "attempt", "published", "reason"]
GOLD_SCHEMA = schema.struct(
    [
        ("pickup_date", T.DateType()),
        ("total_trips", T.LongType()),
        ("total_revenue", T.DoubleType()),
        ("source_month", T.StringType()),
    ]
)


def month_health(
    spark: SparkSession,
    trips: DataFrame,
    deliveries: DataFrame,
    start: str,
    max_attempts: int,
    capped: DataFrame,
) -> DataFrame:
    """One row per candidate month: attempt number, delivery flag, input rows and silver rows.

    ``capped`` is the capped silver of the candidate months.
    """
    spine = month_spine(spark, start, max_attempts)
    months = [add_months(start, i) for i in range(max_attempts)]
    candidates = trips.where(F.col("source_month").isin(months))
    inputs = candidates.groupBy("source_month").agg(F.count(F.lit(1)).alias("input_rows"))
    silver = capped.groupBy("source_month").agg(F.count(F.lit(1)).alias("silver_rows"))
    delivered = parquet_months(deliveries.where(F.col("source_month").isin(months)))
    joined = (
        spine.join(delivered, "source_month", "left")
        .join(inputs, "source_month", "left")
        .join(silver, "source_month", "left")
    )
    return joined.select(
        "source_month",
        "attempt",
        (F.coalesce(F.col("files"), F.lit(0)) > 0).alias("delivered"),
        F.coalesce(F.col("input_rows"), F.lit(0)).cast(T.LongType()).alias("input_rows"),
        F.coalesce(F.col("silver_rows"), F.lit(0)).cast(T.LongType()).alias("silver_rows"),
    )


def attempt_status(health: DataFrame, months_wanted: int) -> DataFrame:
    """Which months are attempted, published or skipped, and why.

    A month is attempted while fewer than ``months_wanted`` earlier months
    were published; the window runs over the candidate months only.
    """
    reason = (
        F.when(~F.col("delivered"), "missing input")
        .when(F.col("input_rows") == 0, "empty input")
        .when(F.col("silver_rows") == 0, "empty silver")
    )
    ok = reason.isNull()
    before = Window.orderBy("attempt").rowsBetween(Window.unboundedPreceding, -1)
    scored = health.withColumn("reason", reason).withColumn("published", ok).withColumn(
        "_published_before", F.coalesce(F.sum(F.col("published").cast("int")).over(before), F.lit(0))
    )
    return scored.where(F.col("_published_before") < months_wanted).select(
        "source_month", F.col("attempt").cast(T.IntegerType()).alias("attempt"), "published", "reason",
        "input_rows",
    )


def backfill_months(
    spark: SparkSession,
    trips: DataFrame,
    deliveries: DataFrame,
    lake: Lake,
    start: str = "2020-10",
    months_wanted: int = 3,
    max_attempts: int = 12,
    cap: int | None = 500_000,
) -> DataFrame:
    """Run the backfill and return one status row per attempted month.

    Raises :class:`BackfillShortfallError` (after publishing the good months)
    when fewer than ``months_wanted`` months were published.
    """
    parse_month(start)
    months = [add_months(start, i) for i in range(max_attempts)]
    # Capped silver of the candidate months feeds both the health check and
    # the publish. The cap bounds it to max_attempts * cap rows, so it is
    # kept rather than computed twice.
    capped = silver_capped(trips.where(F.col("source_month").isin(months)), cap)
    if cap is not None:
        capped = capped.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        health = month_health(spark, trips, deliveries, start, max_attempts, capped)
        status = materialize(attempt_status(health, months_wanted))
        return _publish(spark, trips, capped, status, lake, months_wanted, max_attempts)
    finally:
        capped.unpersist()


def _publish(
    spark: SparkSession,
    trips: DataFrame,
    capped: DataFrame,
    status: DataFrame,
    lake: Lake,
    months_wanted: int,
    max_attempts: int,
) -> DataFrame:
    """Write bronze, silver and gold for the chosen months, verify gold, record the status."""
    rows = status.collect()
    attempted = [r.source_month for r in rows if r.input_rows > 0]
    published = [r.source_month for r in rows if r.published]

    bronze = trips.where(F.col("source_month").isin(attempted)).select(*schema.BRONZE_NAMES)
    write_partitioned(tables.scan_parquet(bronze), lake.path("bronze", "taxi_trips"))

    silver_path = lake.path("silver", "capped")
    write_partitioned(capped.where(F.col("source_month").isin(published)), silver_path)
    silver = read_table_or_empty(spark, silver_path, schema.BRONZE_SCHEMA).where(F.col("source_month").isin(published))
    gold_path = lake.path("gold", "daily_revenue")
    gold = daily_revenue(silver, by=("source_month",)).select("pickup_date", "total_trips", "total_revenue", "source_month")
    write_partitioned(gold.orderBy("source_month", "pickup_date"), gold_path)

    back = read_table_or_empty(spark, gold_path, GOLD_SCHEMA).where(F.col("source_month").isin(published))
    found = {r.source_month for r in back.select("source_month").distinct().collect()}
    missing = sorted(set(published) - found)
    if missing:
        raise EmptyOutputError(f"published gold not found for {missing}")

    result = status.select(*STATUS_COLUMNS)
    write_parquet(result, lake.path("backfill", "status"))
    if len(published) < months_wanted:
        raise BackfillShortfallError(
            f"published {len(published)} of {months_wanted} months within {max_attempts} attempts", result
        )
    return result


def run_backfill_months(
    spark: SparkSession,
    data_dir: str,
    start: str = "2020-10",
    months_wanted: int = 3,
    max_attempts: int = 12,
    lake_root: str | None = None,
) -> DataFrame:
    """Backfill from ``start`` until ``months_wanted`` months publish; return the status read back."""
    lake = Lake.open(spark, "lake", lake_root)
    backfill_months(
        spark,
        tables.trips(spark, data_dir),
        tables.read_table(spark, data_dir, "file_deliveries"),
        lake,
        start,
        months_wanted,
        max_attempts,
    )
    return spark.read.parquet(lake.path("backfill", "status")).select(*STATUS_COLUMNS)
