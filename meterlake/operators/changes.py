"""What changed: revenue against a week before, and column values against the month before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake import schema
from meterlake.functions.columns import nan_to_null, pickup_date
from meterlake.workspace import materialize

DIMENSIONS = ["PULocationID", "DOLocationID", "payment_type", "RatecodeID", "VendorID"]
#: Exact sums do not depend on the order of rows.
EXACT = "decimal(28,6)"


def _with_next(row: Column, key: Column, following: Column) -> Column:
    """``row`` twice: as what ``key`` has now, and as what ``following`` had before."""
    return F.inline(F.array(*(F.struct(k.alias("target"), F.lit(now).alias("now"), row.alias("row")) for k, now in ((key, True), (following, False)))))


def explain_revenue_changes(trips: DataFrame) -> DataFrame:
    """For each date and dimension, the value that moved revenue most since the same weekday a week before.

    Dates without trips a week earlier are left out. Trips are first rolled up per
    date and value, so the comparison only sees daily sums.
    """
    amount = nan_to_null(F.col("total_amount")).cast(EXACT)
    values = [(d, F.col(d)) for d in DIMENSIONS] + [("pickup_hour", F.hour("tpep_pickup_datetime").cast("long"))]
    each = F.inline(F.array(*(F.struct(F.lit(n).alias("dimension"), v.alias("value")) for n, v in values)))
    dated = trips.where("tpep_pickup_datetime IS NOT NULL").select(pickup_date().alias("date"), amount.alias("amount"), each)
    daily = dated.groupBy("date", "dimension", "value").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    both = daily.select("dimension", "value", _with_next(F.col("revenue"), F.col("date"), F.date_add("date", 7)))
    side = lambda now: F.sum(F.when(F.col("now") == now, F.col("row")))
    sides = both.groupBy("target", "dimension", "value").agg(side(True).alias("later"), side(False).alias("earlier"))
    cents = lambda c: F.round(F.coalesce(c, F.lit(0)), 2)
    moved = sides.withColumn("change", cents(F.col("later")) - cents(F.col("earlier")))
    first = lambda change: F.min(F.struct(change.alias("order"), F.col("value").isNull().alias("none"), "value", "change"))
    found = moved.groupBy("target", "dimension").agg(
        F.sum("later").alias("later"), F.sum("earlier").alias("earlier"), first(-F.col("change")).alias("up"), first(F.col("change")).alias("down")
    )
    day_change = cents(F.col("later")) - cents(F.col("earlier"))
    top = F.when(day_change >= 0, F.col("up")).otherwise(F.col("down"))
    return found.where("later IS NOT NULL AND earlier IS NOT NULL").select(
        F.col("target").alias("pickup_date"),
        "dimension",
        top["value"].alias("value"),
        top["change"].cast("double").alias("revenue_change"),
        day_change.cast("double").alias("day_change"),
    )


def detect_month_drift(trips: DataFrame) -> DataFrame:
    """How far each trip column's values in a month differ from those of the month before, 0 to 1.

    Measured numbers are compared by the largest gap between their cumulative
    shares, codes and text by half the sum of differences of their shares.
    Rows are first counted per month and value, so what is ordered
    are the distinct values of a column.
    """
    columns = [n for n in schema.TRIP_NAMES if n not in schema.TIMESTAMP_TRIP_NAMES]
    none = {"number": F.lit(None).cast("double"), "label": F.lit(None).cast("string")}

    def cell(name: str) -> Column:
        own = {"number": nan_to_null(F.col(name))} if name in schema.DOUBLE_TRIP_NAMES else {"label": F.col(name).cast("string")}
        return F.struct(F.lit(name).alias("column_name"), *(c.alias(k) for k, c in (none | own).items()))

    cells = trips.select("source_month", F.inline(F.array(*map(cell, columns))))
    counts = materialize(cells.groupBy("source_month", "column_name", "number", "label").agg(F.count("*").alias("n")))
    filled = F.col("number").isNotNull() | F.col("label").isNotNull()
    months = counts.groupBy("column_name", "source_month").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("present")
    )
    order = Window.partitionBy("column_name").orderBy("source_month")
    missing = 1 - F.col("present") / F.col("rows")
    months = materialize(
        months.withColumn("missing_share", missing).select(
            "*",
            F.lead("source_month").over(order).alias("next_month"),
            *(F.lag(c).over(order).alias(f"previous_{c}") for c in ("source_month", "missing_share", "present")),
        )
    )
    shares = counts.where(filled).join(months.select("column_name", "source_month", "present", "next_month"), ["column_name", "source_month"])
    both = shares.select("column_name", "number", "label", _with_next(F.col("n") / F.col("present"), F.col("source_month"), F.col("next_month")))
    gap = F.sum(F.when(F.col("now"), F.col("row")).otherwise(-F.col("row")))
    gaps = both.where("target IS NOT NULL").groupBy("target", "column_name", "number", "label").agg(gap.alias("gap"))
    up_to = Window.partitionBy("target", "column_name").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = gaps.where("number IS NOT NULL").withColumn("so_far", F.sum("gap").over(up_to))
    drift = numbers.groupBy("target", "column_name").agg(F.max(F.abs("so_far")).alias("drift")).unionByName(
        gaps.where("label IS NOT NULL").groupBy("target", "column_name").agg((F.sum(F.abs("gap")) / 2).alias("drift"))
    )
    found = months.where("previous_source_month IS NOT NULL").join(drift.withColumnRenamed("target", "source_month"), ["source_month", "column_name"], "left")
    comparable = (F.col("present") > 0) & (F.col("previous_present") > 0)
    return found.select(
        "source_month",
        "column_name",
        F.col("previous_source_month").alias("previous_month"),
        "missing_share",
        "previous_missing_share",
        F.when(comparable, F.col("drift")).alias("drift"),
    )
