"""Column expressions used across the lake.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Wall-clock timestamp text accepted in delivered CSV files.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value) -> Column:
    """A zone-less timestamp literal (or column) for comparing with wall-clock columns.

    A Python ``datetime`` given to ``F.lit`` becomes a zoned timestamp and
    shifts with the session time zone; going through its text keeps the wall
    clock exactly.
    """
    if isinstance(value, Column):
        return value.cast(T.TimestampNTZType())
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast(T.TimestampNTZType())


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing in trip data: turn it into NULL so aggregates skip it."""
    return F.nanvl(col(c), F.lit(None).cast(T.DoubleType()))


def is_missing(c: str | Column, dtype: T.DataType) -> Column:
    """True when a value is NULL, or NaN in a floating-point column."""
    c = col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_positive(c: str | Column) -> Column:
    """``c > 0`` where NULL and NaN both fail (Spark ranks NaN above every number)."""
    c = col(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def nan_as_null_trip_columns(names: list[str]) -> list[Column]:
    """Select list that keeps every column but turns NaN into NULL in DOUBLE trip columns."""
    doubles = set(schema.DOUBLE_TRIP_NAMES)
    return [nan_to_null(n).alias(n) if n in doubles else F.col(n) for n in names]


def pickup_date(c: str | Column = PICKUP) -> Column:
    """Calendar date of a zone-less pickup timestamp."""
    return col(c).cast(T.DateType())


def trip_duration_min(pickup: str | Column = PICKUP, dropoff: str | Column = DROPOFF) -> Column:
    """Drop-off minus pickup in fractional minutes; wall clock, zero and negative kept."""
    micros = F.timestamp_diff("MICROSECOND", col(pickup), col(dropoff))
    return micros.cast(T.DoubleType()) / F.lit(60_000_000.0)


def safe_ratio(numerator: str | Column, divisor: str | Column) -> Column:
    """``numerator / divisor`` as a double; NULL on a zero or NULL divisor."""
    return F.try_divide(col(numerator).cast(T.DoubleType()), col(divisor).cast(T.DoubleType()))


def day_of_week(d: str | Column) -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(col(d)).cast(T.LongType())


def iso_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year (2021-01-03 belongs to 2020)."""
    return F.extract(F.lit("YEAROFWEEK"), col(d)).cast(T.LongType())


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number, 1 to 53; weeks start on Monday."""
    return F.weekofyear(col(d)).cast(T.LongType())


def month_label(ts: str | Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(col(ts), "yyyy-MM")


def parse_timestamp_lenient(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-less timestamp; anything else becomes NULL."""
    t = col(text)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast(T.TimestampNTZType()))


def parse_timestamp_strict(text: str | Column) -> Column:
    """Like :func:`parse_timestamp_lenient`, but bad text raises instead of becoming NULL."""
    t = col(text)
    return F.when(t.isNull(), F.lit(None).cast(T.TimestampNTZType())).otherwise(
        F.coalesce(
            parse_timestamp_lenient(t),
            F.raise_error(F.concat(F.lit("not a yyyy-MM-dd HH:mm:ss timestamp: "), t)).cast(
                T.TimestampNTZType()
            ),
        )
    )
