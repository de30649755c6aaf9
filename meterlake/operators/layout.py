"""Size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side of at most this many bytes is shipped to every executor. That holds
# the per-file tables (months, CSV headers, row counts) of over a million
# delivered files; above it the join is a shuffle join, whose skewed
# partitions adaptive execution splits.
BROADCAST_BYTES = 512 << 20


def row_bytes(schema: T.StructType) -> int:
    """Generous size of a row: 64 bytes for a text, 256 for a nested value, 8 for any other."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return sum(64 if isinstance(f.dataType, T.StringType) else 256 if isinstance(f.dataType, nested) else 8 for f in schema)


def sized_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its rows take at most ``max_bytes``.

    The count stops one row above the bound. Callers pass lookup tables and
    per-file aggregates; anything larger is left to Spark's shuffle join.
    """
    most = max_bytes // row_bytes(df.schema)
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
