"""A Merkle manifest: one root digest for a whole dataset, and a proof for each of its documents.

Eight neighbouring digests have one parent. An aligned block of 512 neighbours keeps each of
its levels as one string of hexadecimal digests, 64 characters each. Fixed-width substrings of it are
the runs that hash to parents, and what stands beside a digest in its run are its siblings.
The roots of all blocks are the nodes of the next, 512 times smaller, table, until one is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

FAN = 8
#: Levels that a block computes; it holds FAN ** LEVELS digests.
LEVELS = 3
DIGEST = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its UTF-8 byte count, a colon and its value, or ``-`` for NULL."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def number_in_order(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, gapless from 0 in the order of ``order`` within each ``group``, and ``total``, the group's size.

    The rows are sorted in ranges; a table with one row per range and group says how many come before.
    """
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    at = materialize(spread.withColumn("_at", F.monotonically_increasing_id())).withColumn("_range", F.shiftright("_at", 33))
    ranges = at.groupBy(group, "_range").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(
        F.col(group).alias("_group"), F.col("_range").alias("_of"), (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("total")
    )
    found = at.join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
    return found.withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_group", "_of", "_shift")


def climb(nodes: DataFrame, group: str, keep: list[str]) -> DataFrame:
    """One pass up the tree: each node with its siblings on up to LEVELS levels and its block's root.

    ``nodes`` has ``digest``, ``place`` and ``total`` (see :func:`number_in_order`). The result
    has ``group``, ``keep``, ``block``, ``blocks`` (how many the group has), ``top`` and ``siblings``, an array with
    what stands ``left`` and ``right`` of the node's ancestor on each level.
    """
    size = FAN**LEVELS
    members = F.array_sort(F.collect_list(F.struct("place", "digest", *keep)))
    blocks = nodes.groupBy(group, F.floor(F.col("place") / size).alias("block"), "total").agg(members.alias("members"))
    blocks = blocks.withColumn("level_0", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    width, runs = FAN * DIGEST, []
    for level in range(LEVELS):
        text = F.col(f"level_{level}")
        run = F.transform(F.sequence(F.lit(0), F.ceil(F.length(text) / width) - 1), lambda i: F.substring(text, i * width + 1, F.lit(width)))
        climbs = F.col("total") > FAN**level
        blocks = blocks.withColumn(f"runs_{level}", F.when(climbs, run))
        above = F.array_join(F.transform(f"runs_{level}", lambda r: F.sha2(r, 256)), "")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(climbs, above).otherwise(text))
        runs.append(F.col(f"runs_{level}"))

    def beside(i: Column) -> Column:
        pairs = []
        for level, run in enumerate(runs):
            own, at = F.get(run, F.floor(i / FAN ** (level + 1)).cast("int")), F.floor(i / FAN**level) % FAN * DIGEST
            left, right = F.substring(own, F.lit(1), at.cast("int")), F.substring(own, (at + DIGEST + 1).cast("int"), F.lit(width))
            pairs.append(F.when(own.isNotNull(), F.struct(left.alias("left"), right.alias("right"))))
        return F.array_compact(F.array(*pairs))

    rows = F.transform("members", lambda m, i: F.struct(*(m[c].alias(c) for c in keep), beside(i).alias("siblings")))
    count = F.ceil(F.col("total") / size)
    return blocks.select(group, "block", count.alias("blocks"), F.col(f"level_{LEVELS}").alias("top"), F.explode(rows).alias("m")).select(
        group, "block", "blocks", "top", "m.*"
    )


def fold(digest: Column, siblings: Column) -> Column:
    """The digest that ``digest`` leads to with its ``siblings`` on each level."""
    return F.aggregate(siblings, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def merkle_tree(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with their group's root (``top``) and the ``siblings`` that prove it.

    ``leaves`` has ``digest``; in each ``group`` they stand in the order of ``order``. While a level has several
    nodes, every FAN neighbours get one parent, and so does a last run of fewer. A single leaf is the root itself.
    """
    carried = [c for c in leaves.columns if c not in (group, "digest", "place", "total")]
    nodes = number_in_order(leaves, group, order)
    found = materialize(climb(nodes.withColumn("leaf", F.col("digest")), group, [*carried, "leaf"]))
    paths = found.groupBy(group, "block", "blocks").agg(F.first("top").alias("digest"))
    links = []
    while not paths.where("blocks > 1").isEmpty():
        upper = paths.select(group, F.col("block").alias("place"), F.col("blocks").alias("total"), "digest", F.col("block").alias("lower"))
        links.append(materialize(climb(upper, group, ["lower"])))
        paths = links[-1].groupBy(group, "block", "blocks").agg(F.first("top").alias("digest"))
    for link in links:
        upper = link.select(
            F.col(group).alias("_group"), "lower", F.col("block").alias("_block"), F.col("top").alias("_top"), F.col("siblings").alias("_siblings")
        )
        found = (
            found.join(upper, F.col(group).eqNullSafe(F.col("_group")) & (F.col("block") == F.col("lower")))
            .withColumns({"block": F.col("_block"), "top": F.col("_top"), "siblings": F.concat("siblings", "_siblings")})
            .drop("_group", "lower", "_block", "_top", "_siblings")
        )
    return found.select(group, *carried, F.col("leaf").alias("digest"), "top", "siblings")


def manifest(documents: DataFrame, claims: Column | None = None) -> DataFrame:
    """One row per document: ``leaf``, its language's ``subroot``, the dataset's ``root`` and the ``siblings`` between.

    The languages' roots, NULL first, are the leaves of a tree of their own. ``claims`` is another text to
    check against the manifest; its leaf comes back as ``claimed``. Repeated rows are leaves of
    their own, next to each other, and an empty table has no root and no row. Columns besides
    ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text`` don't count.
    """
    own = [F.col(f) for f in FIELDS]
    other = leaf_digest([*own[:-1], claims if claims is not None else own[-1]])
    leaves = materialize(documents.select("doc_id", "lang", leaf_digest(own).alias("digest"), other.alias("claimed")))
    trees = merkle_tree(leaves, "lang", ["doc_id", "digest", "claimed"])
    subroots = trees.groupBy("lang").agg(F.first("top").alias("digest")).withColumn("all", F.lit(0))
    roots = materialize(merkle_tree(materialize(subroots), "all", ["lang"])).select(
        F.col("lang").alias("_lang"), F.col("top").alias("root"), F.col("siblings").alias("_above")
    )
    return trees.join(roots, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "doc_id", F.col("digest").alias("leaf"), "claimed", F.col("top").alias("subroot"), "root", F.concat("siblings", "_above").alias("siblings")
    )


def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document; a third is checked with its capital letters lost, to show that this is found."""
    documents = read_table(spark, data_dir, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    third = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    proof = F.array_join(F.transform("siblings", lambda s: F.concat(s["left"], s["right"])), "")
    folded = fold(F.col("claimed"), F.col("siblings"))
    return manifest(documents, F.when(third, lowered).otherwise(F.col("text"))).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
