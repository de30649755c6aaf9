"""Row-level cleaning of trip data: filters, de-duplication, caps and previews.

Each function maps a DataFrame to a DataFrame and keeps the input's columns
unless it says otherwise.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlake import schema
from meterlake.functions.columns import PICKUP, is_missing, is_positive, nan_to_null
from meterlake.operators.layout import sized_broadcast
from meterlake.workspace import materialize


def filter_valid_trips(df: DataFrame) -> DataFrame:
    """Keep trips with distance above 0 and fare above 0; NULL and NaN fail."""
    return df.where(is_positive("trip_distance") & is_positive("fare_amount"))


def incomplete(columns: list[tuple[str, T.DataType]] = schema.TRIP_COLUMNS):
    """True when any of ``columns`` is NULL, or NaN in a DOUBLE column."""
    cond = F.lit(False)
    for name, dtype in columns:
        cond = cond | is_missing(name, dtype)
    return cond


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop every row in which any trip column is NULL or NaN; other columns pass through."""
    return df.where(~incomplete())


def drop_missing_required(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Vendor, pickup time and total only, without rows missing any of them (NaN total is missing).

    ``keep`` names extra columns (such as ``source_month``) carried along
    unchanged and not checked.
    """
    required = ["VendorID", PICKUP, "total_amount"]
    projected = df.select(
        *keep,
        F.col("VendorID").cast(T.LongType()).alias("VendorID"),
        F.col(PICKUP).cast(T.TimestampNTZType()).alias(PICKUP),
        nan_to_null(F.col("total_amount").cast(T.DoubleType())).alias("total_amount"),
    )
    return projected.dropna(how="any", subset=required)


def dedup_rows(df: DataFrame, columns: list[str] = schema.TRIP_NAMES) -> DataFrame:
    """One row per distinct combination of ``columns``; other columns are dropped.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN. Spark plans
    this as a partial aggregate before the shuffle, so a key repeated many
    times collapses on the map side instead of landing whole in one task.
    """
    return df.select(*columns).dropDuplicates()


# Bits of a packed position that hold the row; a file may have about a million million rows.
ROW_BITS = 40


def dedup_keep_first(
    df: DataFrame, columns: list[str] = schema.TRIP_NAMES, file: str = "source_file", row: str = "file_row"
) -> DataFrame:
    """Collapse rows equal in ``columns`` to the one with the smallest file name and row position.

    All further columns, such as the month, must belong to the file. The
    files are numbered in order, and file number and row are packed into one
    long: Spark keeps the smallest number in a hash aggregate, where a text
    would need sorting, and each map task sends at most one row per key.
    """
    of_file = [file, *(c for c in df.columns if c not in columns and c not in (file, row))]
    numbered = df.select(*of_file).distinct().withColumn("_file", F.row_number().over(Window.orderBy(*of_file)))
    numbered = materialize(numbered.select("_file", *[F.col(c).alias(f"_of_{c}") for c in of_file]))
    files = sized_broadcast(numbered)
    same_file = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in of_file])
    position = F.shiftleft(F.col("_file").cast("long"), ROW_BITS) + F.coalesce(F.col(row) + 1, F.lit(0))
    first = df.join(files, same_file).groupBy(*columns).agg(F.min(position).alias("_first"))
    kept_row = F.nullif(F.col("_first").bitwiseAND(F.lit((1 << ROW_BITS) - 1)), F.lit(0)) - 1
    found = first.withColumn("_file", F.shiftright("_first", ROW_BITS).cast("int")).join(files, "_file")
    return found.select(*columns, kept_row.alias(row), *[F.col(f"_of_{c}").alias(c) for c in of_file]).select(*df.columns)


def cap_rows_per_month(
    df: DataFrame,
    n: int | None,
    month: str = "source_month",
    file: str = "source_file",
    row: str = "file_row",
) -> DataFrame:
    """Keep the first ``n`` rows of each month, ordering by file name and row position.

    ``None`` keeps everything. The month is never gathered into one task:

    1. Per-file row counts (one row per file) give each file's offset within
       its month, so a file lies wholly inside the cap, wholly outside it, or
       crosses it; at most one file per month crosses.
    2. For a crossing file with ``room`` rows left, the cut ``row < first +
       room`` is exact when exactly ``room`` rows lie below it, which holds
       for gap-free positions and is verified by one count over that file.
    3. Only a crossing file that fails the check (gaps or repeated positions)
       is ranked, block by block (:func:`_first_rows_by_blocks`), so no task
       ever holds a whole file or month.

    The last file that each month needs is a constant of the later scans, so
    that Parquet skips the files behind it.
    """
    if n is None:
        return df
    if n < 0:
        raise ValueError("n must not be negative")
    files = df.groupBy(month, file).agg(F.count(F.lit(1)).alias("_rows"), F.min(row).alias("_lo"))
    before = Window.partitionBy(month).orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        files.withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .withColumn("_room", F.lit(n) - F.col("_offset"))
        .where(F.col("_room") > 0)
        .withColumn("_cut", F.col("_lo") + F.col("_room"))
    )
    files = materialize(files)
    last_files = files.groupBy(month).agg(F.max(file).alias("last")).collect()
    needed = [(F.col(month) == r[month]) & (F.col(file) <= r["last"]) for r in last_files]
    df = df.where(reduce(or_, needed, F.lit(False)))
    crossing = files.where(F.col("_rows") > F.col("_room")).select(month, file, "_cut")
    if crossing.isEmpty():
        files = files.withColumn("_exact", F.lit(True))
    else:
        below = (
            df.join(sized_broadcast(crossing), [month, file], "inner")
            .where(F.col(row) < F.col("_cut"))
            .groupBy(month, file)
            .agg(F.count(F.lit(1)).alias("_below"))
        )
        files = materialize(
            files.join(below, [month, file], "left").withColumn(
                "_exact", F.coalesce(F.col("_below"), F.lit(0)) == F.col("_room")
            )
        )
    whole = F.col("_rows") <= F.col("_room")
    joined = df.join(sized_broadcast(files), [month, file], "inner")
    simple = joined.where(whole | (F.col("_exact") & (F.col(row) < F.col("_cut")))).select(*df.columns)
    if files.where(~whole & ~F.col("_exact")).isEmpty():
        return simple
    irregular = joined.where(~whole & ~F.col("_exact")).select(*df.columns, "_room")
    return simple.unionByName(_first_rows_by_blocks(irregular, df.columns, month, file, row))


# Positions per block when ranking rows of a file with irregular positions:
# the bound on the rows one window partition sees.
RANK_BLOCK = 1_000_000


def _first_rows_by_blocks(rows: DataFrame, columns: list[str], month: str, file: str, row: str) -> DataFrame:
    """The first ``_room`` rows of each file, for files whose positions have gaps or repeats.

    Identical rows are collapsed first with their multiplicity (a partial
    aggregate, so a large group of copies never meets in one task).
    Positions are then cut into blocks of ``RANK_BLOCK``; a small per-block
    count table gives each block's offset within its file, and rows are
    ranked only within their block. A row whose copies straddle the cut is
    emitted as many times as the cut leaves room for.
    """
    collapsed = rows.groupBy(*columns, "_room").agg(F.count(F.lit(1)).alias("_copies"))
    collapsed = collapsed.withColumn("_block", F.floor(F.col(row) / F.lit(RANK_BLOCK)))
    blocks = collapsed.groupBy(month, file, "_block").agg(F.sum("_copies").alias("_block_rows"))
    earlier = Window.partitionBy(month, file).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = materialize(
        blocks.withColumn("_block_offset", F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0))).drop(
            "_block_rows"
        )
    )
    placed = collapsed.join(sized_broadcast(blocks), [month, file, "_block"], "inner")
    others = [c for c in columns if c not in (month, file, row)]
    within = (
        Window.partitionBy(month, file, "_block")
        .orderBy(row, *others)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    placed = placed.withColumn(
        "_before", F.col("_block_offset") + F.coalesce(F.sum("_copies").over(within), F.lit(0))
    )
    kept = placed.where(F.col("_before") < F.col("_room")).withColumn(
        "_take", F.least(F.col("_copies"), F.col("_room") - F.col("_before"))
    )
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_take")))).select(*columns)


def head_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` trips by pickup (NULLs last), then file name and row position.

    Planned as ``TakeOrderedAndProject``: each partition keeps its own top
    ``n`` and only those reach the final merge.
    """
    return df.orderBy(F.asc_nulls_last(PICKUP), F.asc("source_file"), F.asc("file_row")).limit(n)


def retype_column(df: DataFrame, column: str = "store_and_fwd_flag") -> DataFrame:
    """Change one column to text in place; integers become their decimal digits."""
    if column not in df.columns:
        raise ValueError(f"no column {column!r}")
    return df.withColumn(column, F.col(column).cast(T.StringType()))
