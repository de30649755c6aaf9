"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt
import math

from meterlake import schema

NAN = math.nan

# Values shared by every hand-built trip for the columns a test does not vary.
CONSTANTS = {
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 10,
    "DOLocationID": 20,
    "payment_type": 1,
    "extra": 0.5,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 0.3,
    "congestion_surcharge": 2.5,
}


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def trip(vendor, pickup, dropoff, passengers, distance, fare, total, month="2021-01", file="trips_2021-01.parquet", row=0, **over):
    values = dict(CONSTANTS)
    values.update(
        VendorID=vendor,
        tpep_pickup_datetime=ts(pickup),
        tpep_dropoff_datetime=ts(dropoff),
        passenger_count=passengers,
        trip_distance=distance,
        fare_amount=fare,
        total_amount=total,
    )
    values.update(over)
    values.update(source_month=month, source_file=file, file_row=row)
    return tuple(values[n] for n in schema.BRONZE_NAMES)


# The dirty month of trips, made up for the tests: one source month, in file order.
DIRTY = [
    (1, "2021-01-01 08:00:00", "2021-01-01 08:10:30", 1, 2.0, 10.0, 12.0),  # clean
    (1, "2021-01-01 08:00:00", "2021-01-01 08:10:30", 1, 2.0, 10.0, 12.0),  # duplicate
    (None, "2021-01-01 09:00:00", "2021-01-01 09:20:00", None, 4.0, 20.0, 24.0),  # revenue, no trip
    (2, "2021-01-01 10:00:00", "2021-01-01 10:01:00", 2, 0.0, 3.0, 4.0),  # zero distance
    (2, "2021-01-02 11:00:00", "2021-01-02 11:05:00", 1, 1.0, -5.0, -6.0),  # negative fare
    (1, "2021-01-02 23:50:00", "2021-01-03 00:10:00", None, 3.0, 15.0, 18.0),  # crosses midnight
    (2, "2020-12-31 12:00:00", "2020-12-31 11:58:00", 3, 1.5, 8.0, 9.0),  # stray date, negative duration
    (1, None, "2021-01-04 00:00:00", 1, 1.0, 5.0, 6.0),  # no pickup
    (1, "2021-01-05 07:00:00", "2021-01-05 07:30:00", 1, NAN, 7.0, 8.0),  # NaN distance
]


def dirty_trips(spark):
    rows = [trip(*r, row=i) for i, r in enumerate(DIRTY)]
    return spark.createDataFrame(rows, schema.BRONZE_SCHEMA)


def _csv_text(value, missing: str) -> str:
    if value is None:
        return missing
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, int):
        return f"{value}.0"
    return str(value)


def csv_lines(spark, rows, file_name: str, order: list[str], missing: str = "NA", blank_end: bool = True):
    """The trips as raw CSV lines with the header in ``order``; integers written as 1.0."""
    index = {n: i for i, n in enumerate(schema.BRONZE_NAMES)}
    lines = [",".join(order)]
    for r in rows:
        lines.append(",".join(_csv_text(r[index[n]], missing) for n in order))
    if blank_end:
        lines.append("")
    data = [(file_name, i + 1, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_number bigint, line string")


def deliveries(spark, entries):
    """Delivery log rows from (file_name, source_month, file_format)."""
    at = dt.datetime(2021, 6, 1)
    return spark.createDataFrame(
        [(f, m, fmt, at) for f, m, fmt in entries],
        "file_name string, source_month string, file_format string, delivered_at timestamp_ntz",
    )
