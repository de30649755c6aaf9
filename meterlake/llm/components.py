"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.workspace import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node``, ``component``.

    ``links`` may repeat pairs, name them in either order, or link a node to
    itself; pairs with a NULL end are ignored. A node without a link to
    another node is not returned, and an empty table gives an empty result.

    Every round first hangs a node's larger neighbours, then its smaller
    ones, under the smallest node known nearby (large-star and small-star), so
    a chain of n nodes needs about log(n) rounds. A node's neighbours are
    only aggregated and joined, never gathered, so a hub may have any number
    of links. Each round ends in a checkpoint on shared storage.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before, state = None, _fingerprint(edges)
    while state != before:
        edges = materialize(_small_star(_large_star(edges)))
        before, state = state, _fingerprint(edges)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.withColumn("component", F.col("node"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the edges; equal when a round changed nothing."""
    mixed = F.xxhash64("u", "v").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())
