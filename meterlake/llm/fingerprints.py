"""SimHash fingerprints of weighted terms, and a search for those within a Hamming radius.

Everything here is built-in column functions, so fingerprints are computed
inside Spark's generated code.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lowest bit of each of two 32-bit counters that share one long.
TWO_COUNTERS = (1 << 32) + 1
LOW_COUNTER = (1 << 32) - 1


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text") -> DataFrame:
    """One row per distinct ``keys`` with ``fingerprint``, a 64-bit SimHash as a long.

    The terms are words with their successor, as often as they occur. A term's
    hash votes on each bit with the term's length as weight, for 1 or against
    it, and the sign of the sum decides. Texts without words (empty or NULL)
    get 0. Rows that share their keys vote together, so repeated rows change
    nothing.
    """
    words = F.array_remove(F.split(F.translate(text_col, "\n\r\t", "   "), " "), "")
    after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    pairs = texts.select(*keys, F.explode_outer(F.arrays_zip(words.alias("a"), after.alias("b"))).alias("term"))
    terms = pairs.select(
        *keys,
        F.xxhash64("term.a", "term.b").alias("hash"),
        F.coalesce(F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0)), F.lit(0)).cast("long").alias("weight"),
    )
    votes = [
        F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(F.lit(TWO_COUNTERS)) * F.col("weight")).alias(f"votes_{i}")
        for i in range(32)
    ]
    counted = terms.groupBy(keys).agg(F.sum("weight").alias("weight"), *votes)

    def bit(i: int) -> Column:
        both = F.col(f"votes_{i % 32}")
        count = F.shiftrightunsigned(both, 32) if i >= 32 else both.bitwiseAND(F.lit(LOW_COUNTER))
        return F.shiftleft((count * 2 > F.col("weight")).cast("long"), i)

    return counted.select(*keys, reduce(Column.bitwiseOR, map(bit, range(64))).alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    """16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / 64


def within_radius(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of the column ``fingerprint`` that differ in at most ``radius`` bits.

    The bits are cut into ``2 * radius`` blocks. Two near fingerprints agree on
    at least ``radius`` whole blocks, so one table for every choice of
    ``radius`` blocks finds them all. A pair is taken from the first table in
    which it meets, so it comes once. ``distinct`` must hold each value once.
    """
    count = max(1, 2 * radius)
    edges = [64 * i // count for i in range(count + 1)]
    masks = [_signed(((1 << high) - 1) ^ ((1 << low) - 1)) for low, high in zip(edges, edges[1:])]
    tables = [reduce(int.__or__, chosen) for chosen in combinations(masks, max(1, radius))]
    value = F.col("fingerprint")
    blocks = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), value.bitwiseAND(_long(m)).alias("block")) for i, m in enumerate(tables))))
    stored = distinct.where(value.isNotNull()).select("fingerprint", blocks.alias("at")).select("fingerprint", "at.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first = reduce(lambda found, i: F.when(differing.bitwiseAND(_long(tables[i])) == 0, i).otherwise(found), reversed(range(len(tables))), F.lit(-1))
    return (
        stored.withColumnRenamed("fingerprint", "a")
        .join(stored.withColumnRenamed("fingerprint", "b"), ["table", "block"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= radius) & (F.col("table") == first))
        .select("a", "b")
    )


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _long(value: int) -> Column:
    return F.lit(value).cast("long")
