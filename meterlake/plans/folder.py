"""Landing and backfilling a folder of delivered Parquet trip files.

Files differ in which trip columns they hold and how these are stored. Month,
file name and row position come from the files themselves. A file that cannot
be read is reported and never stops the others.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import EmptyOutputError
from meterlake.functions.columns import nan_to_null
from meterlake.operators.aggregate import daily_revenue
from meterlake.operators.clean import drop_incomplete_rows, incomplete
from meterlake.plans.backfill import GOLD_SCHEMA
from meterlake.sources.lake import Lake, filesystem, read_table_or_empty, write_parquet, write_partitioned
from meterlake.workspace import materialize

#: Footers read at the same time.
FOOTERS_AT_ONCE = 16
MONTH = re.compile(r"\d{4}-(?:0[1-9]|1[0-2])")


class TripFile(NamedTuple):
    """A delivered file: its schema, or the reason why it cannot be read."""

    path: str
    name: str
    month: str | None
    schema: T.StructType | None
    reason: str | None


def trip_files(spark: SparkSession, folder: str) -> list[TripFile]:
    """The Parquet files of ``folder``, each with the ``yyyy-MM`` in its name."""
    fs, path, _ = filesystem(spark, folder)
    found = [(status.getPath().toString(), status.getPath().getName()) for status in fs.listStatus(path)]

    def look(file: tuple[str, str]) -> TripFile:
        month = MONTH.search(file[1])
        if not month:
            return TripFile(*file, None, None, "no month in the file name")
        try:
            return TripFile(*file, month.group(), spark.read.parquet(file[0]).schema, None)
        except (PySparkException, Py4JJavaError) as error:
            return TripFile(*file, month.group(), None, str(error).strip().split("\n")[0])

    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        return list(pool.map(look, sorted(f for f in found if f[1].endswith(".parquet"))))


def _trip_column(name: str, kind: T.DataType, stored: dict[str, T.StructField]):
    """A trip column in its canonical type; NULL where it is NaN or the file lacks it."""
    field = stored.get(name.lower())
    if field is None:
        return F.lit(None).cast(kind).alias(name)
    value = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = nan_to_null(value.cast("double"))
    return value.cast(kind).alias(name)


def file_rows(spark: SparkSession, files: list[TripFile]) -> DataFrame:
    """Bronze rows of the readable ``files``.

    Files with the same schema are one scan, so the plan grows with the number
    of schemas and not of files.
    """
    alike: dict[str, list[TripFile]] = {}
    for file in files:
        if file.schema is not None:
            alike.setdefault(file.schema.json(), []).append(file)
    parts = []
    for group in alike.values():
        stored = {f.name.lower(): f for f in group[0].schema}
        name = F.col("_metadata.file_name")
        parts.append(
            spark.read.schema(group[0].schema).parquet(*(f.path for f in group)).select(
                *(_trip_column(n, t, stored) for n, t in schema.TRIP_COLUMNS),
                F.regexp_extract(name, MONTH.pattern, 0).alias("source_month"),
                name.alias("source_file"),
                F.col("_metadata.row_index").alias("file_row"),
            )
        )
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema.BRONZE_SCHEMA)


def land_folder(spark: SparkSession, folder: str, lake: Lake) -> DataFrame:
    """Land every readable file of ``folder`` in bronze and return the table read back.

    Each month that the folder has rows for is replaced as a whole, so landing
    the folder again leaves the same rows. Unreadable files are written to
    ``bronze/unreadable_files`` with their reason.
    """
    files = trip_files(spark, folder)
    write_partitioned(file_rows(spark, files), lake.path("bronze", "taxi_trips"))
    unreadable = [(f.name, f.reason) for f in files if f.reason]
    write_parquet(spark.createDataFrame(unreadable, "source_file string, reason string"), lake.path("bronze", "unreadable_files"))
    return read_table_or_empty(spark, lake.path("bronze", "taxi_trips"), schema.BRONZE_SCHEMA).select(*schema.BRONZE_NAMES)


def backfill_folder(spark: SparkSession, folder: str, months: DataFrame, lake: Lake) -> DataFrame:
    """Take every month of ``months`` from the folder's files to bronze, silver and gold; one status row each.

    A month is skipped if it has no file, a file that cannot be read, no row or
    no complete row. Silver keeps the complete rows; gold has trips and
    revenue per pickup date. A rerun replaces the months that it publishes.
    """
    files = trip_files(spark, folder)
    unreadable = {f.month for f in files if f.reason}
    seen = spark.createDataFrame(
        [(m, m in unreadable) for m in sorted({f.month for f in files if f.month})], "source_month string, unreadable boolean"
    )
    rows = file_rows(spark, [f for f in files if f.month not in unreadable]).join(months, "source_month", "left_semi")
    rows = rows.select(*schema.BRONZE_NAMES)
    counts = rows.groupBy("source_month").agg(F.count("*").alias("rows"), F.count_if(~incomplete()).alias("complete"))
    reason = (
        F.when(F.col("unreadable").isNull(), "missing input")
        .when(F.col("unreadable"), "unreadable input")
        .when(F.coalesce("rows", F.lit(0)) == 0, "empty input")
        .when(F.col("complete") == 0, "empty silver")
    )
    status = materialize(
        months.join(seen, "source_month", "left").join(counts, "source_month", "left").select("source_month", reason.alias("reason"))
    )
    published = [r.source_month for r in status.where("reason IS NULL").collect()]
    here = F.col("source_month").isin(published)
    bronze, silver, gold = lake.path("bronze", "taxi_trips"), lake.path("silver", "complete"), lake.path("gold", "daily_revenue")
    write_partitioned(rows, bronze)
    write_partitioned(drop_incomplete_rows(read_table_or_empty(spark, bronze, schema.BRONZE_SCHEMA).where(here)), silver)
    clean = read_table_or_empty(spark, silver, schema.BRONZE_SCHEMA).where(here)
    write_partitioned(daily_revenue(clean, by=("source_month",)), gold)
    stored = materialize(
        read_table_or_empty(spark, gold, GOLD_SCHEMA).where(here).groupBy("source_month").agg(
            F.count("*").alias("days"), F.sum("total_trips").alias("total_trips"), F.sum("total_revenue").alias("total_revenue")
        )
    )
    lost = sorted(set(published) - {r.source_month for r in stored.select("source_month").collect()})
    if lost:
        raise EmptyOutputError(f"published gold not found for {lost}")
    result = status.join(stored, "source_month", "left").select(
        "source_month", F.col("reason").isNull().alias("published"), "reason", "days", "total_trips", "total_revenue"
    )
    write_parquet(result, lake.path("backfill", "folder_status"))
    return result
