"""Keyed table changes computed as new tables: upsert by key, delete keys not in a source.

Plain Parquet has no in-place ``MERGE`` or ``DELETE``, so both operations
return the table as it should be afterwards; the caller writes that as a new
version. Semantics follow SQL:

* upsert: a target row whose key matches a source row takes the source's
  measures, NULLs included, and every repeated target row of that key is
  updated; a source key without a target row is inserted; NULL keys never
  match; a matched source key that repeats is an error.
* delete-not-in-source: a target row is deleted when ``key NOT IN (source
  keys)`` is true. With no source keys every row goes; a NULL among the
  source keys makes the test unknown for every unmatched row, so nothing
  goes; a NULL target key survives any non-empty source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.errors import MergeConflictError


def matched_duplicates(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Source keys that occur more than once and also occur in the target."""
    repeated = (
        source.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("source_rows"))
        .where(F.col("source_rows") > 1)
    )
    return repeated.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")


def assert_no_matched_duplicates(target: DataFrame, source: DataFrame, key: str) -> None:
    conflicts = matched_duplicates(target, source, key).limit(20).collect()
    if conflicts:
        raise MergeConflictError(
            f"staging keys that match the target repeat: {[r[key] for r in conflicts]}"
        )


def merge_upsert(target: DataFrame, source: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """The target after upserting ``source`` by ``key``; columns are ``key`` then ``measures``.

    One full outer join on the key. A marker column, not ``coalesce``, decides
    which side a row's values come from, so a source NULL overwrites a target
    value.
    """
    t = target.select(key, *measures).withColumn("_in_target", F.lit(True))
    s = source.select(key, *measures).withColumn("_in_source", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), F.col(f"t.{key}") == F.col(f"s.{key}"), "full_outer")
    from_source = F.col("s._in_source").isNotNull()
    return joined.select(
        F.when(from_source, F.col(f"s.{key}")).otherwise(F.col(f"t.{key}")).alias(key),
        *[F.when(from_source, F.col(f"s.{m}")).otherwise(F.col(f"t.{m}")).alias(m) for m in measures],
    )


def checked_merge_upsert(target: DataFrame, source: DataFrame, key: str, measures: list[str]) -> DataFrame:
    """:func:`merge_upsert` after failing on repeated matched source keys."""
    assert_no_matched_duplicates(target, source, key)
    return merge_upsert(target, source, key, measures)


def source_key_summary(source_keys: DataFrame, key: str) -> tuple[int, bool]:
    """Number of source key rows and whether one of them is NULL (one small aggregate)."""
    row = source_keys.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.col(key).isNull()), F.lit(False)).alias("has_null")
    ).first()
    return int(row["n"]), bool(row["has_null"])


def delete_not_in_source(target: DataFrame, source_keys: DataFrame, key: str) -> DataFrame:
    """The target rows that survive ``DELETE ... WHERE key NOT IN (SELECT key FROM source)``.

    Matching rows survive through a left semi join on the distinct source
    keys (one row per key, so a small side that Spark can broadcast); NULL
    keys are handled from a one-row summary of the source.
    """
    n, has_null = source_key_summary(source_keys, key)
    if n == 0:
        return target.where(F.lit(False))
    if has_null:
        return target
    keys = source_keys.select(key).distinct()
    matched = target.join(keys, key, "left_semi")
    return matched.unionByName(target.where(F.col(key).isNull()))
