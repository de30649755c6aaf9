"""Canonical column lists and types of the trip lake.

Every table in the lake is one flat ``StructType``. Trip tables carry the 18
delivered trip columns, optionally followed by three lineage columns that say
which delivered file (and which row of it) a trip came from.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 trip columns of a delivered trip file, in delivery order.
TRIP_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.LongType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.LongType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.LongType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
]

TRIP_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]
TRIP_TYPES: dict[str, T.DataType] = dict(TRIP_COLUMNS)
DOUBLE_TRIP_NAMES: list[str] = [n for n, t in TRIP_COLUMNS if isinstance(t, T.DoubleType)]
LONG_TRIP_NAMES: list[str] = [n for n, t in TRIP_COLUMNS if isinstance(t, T.LongType)]
TIMESTAMP_TRIP_NAMES: list[str] = [n for n, t in TRIP_COLUMNS if isinstance(t, T.TimestampNTZType)]

# Lineage: the month a file covers, the file's name and the row's 0-based position in it.
LINEAGE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_month", T.StringType()),
    ("source_file", T.StringType()),
    ("file_row", T.LongType()),
]
LINEAGE_NAMES: list[str] = [name for name, _ in LINEAGE_COLUMNS]

BRONZE_NAMES: list[str] = TRIP_NAMES + LINEAGE_NAMES


def struct(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in columns])


TRIP_SCHEMA = struct(TRIP_COLUMNS)
BRONZE_SCHEMA = struct(TRIP_COLUMNS + LINEAGE_COLUMNS)

# One row per pickup date: the full daily rollup ("gold") and warehouse table.
DAILY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("pickup_date", T.DateType()),
    ("total_trips", T.LongType()),
    ("total_passengers", T.LongType()),
    ("avg_trip_distance", T.DoubleType()),
    ("avg_fare_amount", T.DoubleType()),
    ("total_revenue", T.DoubleType()),
]
DAILY_NAMES: list[str] = [name for name, _ in DAILY_COLUMNS]
DAILY_MEASURES: list[str] = DAILY_NAMES[1:]
DAILY_SCHEMA = struct(DAILY_COLUMNS)

# Pickup zone lookup.
ZONE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("LocationID", T.LongType()),
    ("Borough", T.StringType()),
    ("Zone", T.StringType()),
    ("service_zone", T.StringType()),
]
ZONE_SCHEMA = struct(ZONE_COLUMNS)

# Raw text of delivered CSV files, one row per line.
CSV_LINE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("file_name", T.StringType()),
    ("line_number", T.LongType()),
    ("line", T.StringType()),
]

# Log of delivered files.
DELIVERY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("file_name", T.StringType()),
    ("source_month", T.StringType()),
    ("file_format", T.StringType()),
    ("delivered_at", T.TimestampNTZType()),
]
