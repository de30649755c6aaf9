"""Near-duplicate documents by SimHash, linked through a grid over segment bit counts.

A 64-bit fingerprint is embedded as 32 counts: how many bits are set in each
2-bit segment. Two fingerprints that differ in d bits have count vectors at
most d apart in Manhattan distance, so near vectors are a superset of near
fingerprints. The vector is cut into ``max_bits // 2 + 1`` parts; if two
vectors are at most ``max_bits`` apart, they are at most 1 apart in some
part. Every part is a grid cell, and a fingerprint meets those in its own
cell and one step away. The Hamming distance then decides exactly.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

SEGMENTS = 32
ODD_BITS = 0x5555555555555555
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``.

    A-Z are lower-cased and words end at ASCII white space. Every occurrence of a
    shingle votes with the bits of its XXH64; a bit is set if more than half
    of the votes have it. A text with fewer words is one shingle; a text
    without words (empty or NULL) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def simhash_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """:func:`simhash` of each text, over Arrow batches."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words, seed) for t in texts], dtype="int64")

    return fingerprints(text)


def _bits(value: int) -> Column:
    """A 64-bit pattern as Spark's signed long."""
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("long")


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    A pair may come more than once, found through several parts of the grid.
    ``fingerprints`` must hold each value once; NULL has no partner.
    """
    parts = max_bits // 2 + 1
    step = 1 if max_bits >= parts else 0
    f = F.col("fingerprint")
    one, other = f.bitwiseAND(F.lit(ODD_BITS)), F.shiftrightunsigned(f, 1).bitwiseAND(F.lit(ODD_BITS))
    counts = one.bitwiseXOR(other).bitwiseOR(F.shiftleft(one.bitwiseAND(other), 1))
    vectors = fingerprints.where(f.isNotNull()).select("fingerprint", counts.alias("counts"))
    homes, visits = [], []
    for part in range(parts):
        first, last = part * SEGMENTS // parts, (part + 1) * SEGMENTS // parts
        cell = F.col("counts").bitwiseAND(_bits(sum(3 << 2 * i for i in range(first, last))))
        homes.append(F.struct(F.lit(part).alias("part"), cell.alias("cell"), F.lit(False).alias("away")))
        for i in range(first, last) if step else ():
            count = F.shiftrightunsigned("counts", 2 * i).bitwiseAND(F.lit(3))
            up = F.when(count == 0, cell.bitwiseXOR(_bits(1 << 2 * i))).when(count == 1, cell.bitwiseXOR(_bits(3 << 2 * i)))
            visits.append(F.struct(F.lit(part).alias("part"), up.alias("cell"), F.lit(True).alias("away")))
    at_home = vectors.select(F.col("fingerprint").alias("b"), F.explode(F.array(*homes)).alias("h")).select(
        "b", F.col("h.part").alias("part"), F.col("h.cell").alias("cell")
    )
    coming = (
        vectors.select(F.col("fingerprint").alias("a"), F.explode(F.array(*homes, *visits)).alias("h"))
        .select("a", F.col("h.part").alias("part"), F.col("h.cell").alias("cell"), F.col("h.away").alias("away"))
        .where("cell IS NOT NULL")
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return coming.join(at_home, ["part", "cell"]).where((F.col("away") | (F.col("a") < F.col("b"))) & near).select("a", "b")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked, and ``component_id`` is the smallest id that links can reach.
    Documents with equal fingerprints, empty ones included, are one group
    from the start and never paired with each other. Repeated rows give
    repeated results. A row without an id takes part in links through its
    fingerprint, and a group with no id at all has a NULL ``component_id``.
    """
    hashed = materialize(
        documents.select(F.col(id_col), simhash_column(F.col(text_col), shingle_words).alias("fingerprint"))
    )
    groups = materialize(hashed.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    reached = connected_components(near_fingerprints(groups, max_bits), "a", "b")
    linked = groups.join(reached, groups.fingerprint == reached.node).select("fingerprint", "first", "component")
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    merged = linked.join(lowest, "component").select("fingerprint", "component_id")
    named = groups.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id")
    )
    return hashed.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def first_of_each_group(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without their near duplicates: the smallest id of each group stays.

    All columns are kept. Rows that share an id count as one document and stay
    or go together; rows without an id stay.
    """
    copies = near_duplicates(documents, id_col, text_col).where(F.col("component_id") != F.col(id_col))
    return documents.join(copies.select(id_col).distinct(), id_col, "left_anti").select(documents.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
