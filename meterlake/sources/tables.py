"""Reading the lake's Parquet tables.

Tables live as ``<folder>/<name>.parquet`` (a file or a folder of part files).
Column pruning and filters reach the Parquet scan because every reader here
returns a plain, lazily evaluated DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.errors import MissingInputError
from meterlake.functions.columns import nan_as_null_trip_columns, nan_to_null
from meterlake.functions.months import month_of


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A registered table or view by name, such as the staging view or a materialized mart."""
    return spark.table(name)


def conform(df: DataFrame, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Bind columns by name and cast them to the canonical types, in canonical order.

    A column the input lacks comes back as a typed NULL, so frames from files
    with drifting schemas can be unioned by name.
    """
    present = set(df.columns)
    return df.select(
        [
            (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
            for n, t in columns
        ]
    )


def read_trip_files(spark: SparkSession, paths: list[str], columns=None) -> DataFrame:
    """Delivered Parquet trip files whose column types may drift from file to file.

    One scan cannot read files that disagree on a column's type, so each
    file (or folder of files written alike, such as one month) is read with
    its own footer schema, cast to the canonical types by name, and the reads
    are unioned by name. A column a file lacks comes back NULL. Meant for the
    files of a delivery batch, not for thousands of paths at once.
    """
    columns = columns or schema.TRIP_COLUMNS + schema.LINEAGE_COLUMNS
    if not paths:
        return spark.createDataFrame([], schema.struct(columns))
    frames = [conform(spark.read.parquet(p), columns) for p in paths]
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame)
    return merged


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with lineage, exactly as delivered (NaN kept)."""
    return read_table(spark, data_dir, "taxi_trips")


def scan_parquet(df: DataFrame) -> DataFrame:
    """All 21 trip and lineage columns with canonical types; NaN in DOUBLE columns becomes NULL."""
    conformed = conform(df, schema.TRIP_COLUMNS + schema.LINEAGE_COLUMNS)
    return conformed.select(nan_as_null_trip_columns(schema.BRONZE_NAMES))


def scan_parquet_columns(df: DataFrame) -> DataFrame:
    """Only vendor, pickup time and total amount; a NaN total becomes NULL. No row is dropped."""
    return df.select(
        F.col("VendorID").cast(T.LongType()).alias("VendorID"),
        F.col("tpep_pickup_datetime").cast(T.TimestampNTZType()).alias("tpep_pickup_datetime"),
        nan_to_null(F.col("total_amount").cast(T.DoubleType())).alias("total_amount"),
    )


def scan_month(df: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one source month; a month without rows is an error.

    The filter is on the partition column of a month-partitioned table, so
    only that month's files are read. The emptiness check reads one row.
    """
    label = month_of(year, month)
    rows = df.where(F.col("source_month") == F.lit(label))
    if rows.isEmpty():
        raise MissingInputError(f"no trip rows for source month {label}")
    return rows
