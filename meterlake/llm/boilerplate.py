"""Removing lines that many sites repeat, such as licences, menus and banners.

How widely a line is spread is first estimated with one HyperLogLog sketch of
sites per line hash. The lines that may be spread widely enough are then
counted exactly, without documents that are near copies of another one: an
article that many sites reprint is no boilerplate, and near-duplicate removal
decides about it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

#: A line of at least LONG_LINE characters on this many sites or more is boilerplate.
MIN_SITES = 3
#: Shorter lines, which sites also share by chance, need this many.
MIN_SITES_SHORT = 10
LONG_LINE = 25
#: Estimates down to this share below the threshold are counted exactly.
MARGIN = 0.3
SKETCH_LOG_K = 10
#: Line hashes that are sent to every task at most (8 bytes each); more are joined by a shuffle.
SENT_HASHES = 1_000_000
#: Texts are near copies if they share this much of their shingles of SHINGLE_WORDS words, estimated from the SAMPLE smallest hashes.
COPY_SHARE = 0.8
#: A text is also a copy if this much of it, in characters, is lines of one other text that is about as long.
#: It takes several lines: one long passage on many short pages is boilerplate.
LINE_SHARE, COPIED_LINES = 0.7, 4
SHINGLE_WORDS = 5
SAMPLE = 64


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _small(table: DataFrame) -> DataFrame:
    """``table``, broadcast if it has few enough rows."""
    return F.broadcast(table) if table.count() <= SENT_HASHES else table


def shingle_sample(text: Column) -> Column:
    """The smallest hashes of the word shingles of ``text``, in order; a shorter text is one shingle."""
    words = F.transform(F.split(F.trim(text), r"\s+"), lambda word: F.xxhash64(word))
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(F.array(words), lambda w: F.transform(starts(w), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS))))
    return F.slice(F.array_sort(F.array_distinct(F.element_at(shingles, 1))), 1, SAMPLE)


def alike(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, from their samples."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, SAMPLE)
    return F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)


def near_copies(texts: DataFrame, lines: DataFrame, spread: DataFrame) -> DataFrame:
    """Keys (column ``copy``) of texts that are near copies of another text with a smaller key.

    ``texts`` has ``key`` and ``text``, ``lines`` the ``key``, ``length`` of the
    text, ``line`` and ``line_length`` of every line, and ``spread`` for each
    line to look at its number of ``holders`` and the ``first`` text (``key``,
    ``length``) that has it. The lines that a text shares with one first text
    are added up, which tells copies with some lines rewritten. Copies whose edits
    touch more lines are found by their shingles: a text is compared with the
    first texts that have its rarest and its longest such line.
    """
    held = lines.join(spread, "line").groupBy("key", "length", "first").agg(
        F.sum("line_length").alias("shared"), F.count_distinct("line").alias("n_lines"), F.min("holders").alias("holders"), F.max("line_length").alias("line_length")
    )
    shorter, longer = F.least("length", "first.length"), F.greatest("length", "first.length")
    earlier = (F.col("first.key") < F.col("key")) & (shorter >= longer * (COPY_SHARE - 0.1))
    held = materialize(held)
    mostly = (F.col("shared") >= F.col("length") * LINE_SHARE) & (F.col("n_lines") >= COPIED_LINES)
    by_lines = held.where(earlier & mostly).select(F.col("key").alias("copy"))
    firsts = held.groupBy("key", "length").agg(
        F.min_by("first", "holders").alias("rarest"), F.max_by("first", "line_length").alias("longest")
    )
    pairs = firsts.select("key", "length", F.explode(F.array_distinct(F.array("rarest", "longest"))).alias("first"))
    pairs = pairs.where(earlier).select(F.col("key").alias("copy"), F.col("first.key").alias("origin"))
    pairs = materialize(pairs.join(_small(by_lines.distinct()), "copy", "left_anti"))
    needed = pairs.select(F.col("copy").alias("key")).union(pairs.select("origin")).distinct()
    samples = materialize(
        texts.join(_small(needed), "key", "left_semi").select("key", shingle_sample(F.col("text")).alias("sample")).dropDuplicates(["key"])
    )
    copy, origin = (samples.select(F.col("key").alias(c), F.col("sample").alias(f"{c}_sample")) for c in ("copy", "origin"))
    compared = pairs.join(copy, "copy").join(origin, "origin")
    by_shingles = compared.where(alike(F.col("copy_sample"), F.col("origin_sample")) >= COPY_SHARE).select("copy")
    return by_lines.unionByName(by_shingles).distinct()


def boilerplate_lines(
    documents: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES, min_sites_short: int = MIN_SITES_SHORT
) -> DataFrame:
    """Hashes (column ``line``) of the lines that at least ``min_sites`` distinct sites have.

    Lines under ``LONG_LINE`` characters need ``min_sites_short`` sites. Lines
    are compared without the spaces around them; blank lines are not counted.
    Documents without a site count as one site together, and near copies of
    another document do not count.
    """
    site = F.coalesce(F.col(site_col).cast("string"), F.lit(""))
    texts = documents.select(site.alias("site"), F.xxhash64("doc_id", site, "text").alias("key"), "text")
    lines = (
        texts.select("site", "key", F.char_length("text").alias("length"), F.explode(F.split("text", "\n")).alias("line"))
        .where(F.trim("line") != "")
        .select("site", "key", "length", _line_hash(F.col("line")).alias("line"), F.char_length(F.trim("line")).alias("line_length"))
    )
    sketched = lines.groupBy("line").agg(
        F.hll_sketch_agg("site", SKETCH_LOG_K).alias("sites"),
        F.when(F.max("line_length") >= LONG_LINE, min_sites).otherwise(min_sites_short).alias("least"),
        F.count("*").alias("holders"),
        F.min(F.struct("key", "length")).alias("first"),
    )
    wide = materialize(
        sketched.where(F.hll_sketch_estimate("sites") >= F.col("least") * (1 - MARGIN)).select("line", "least", "holders", "first")
    )
    copies = materialize(near_copies(texts, lines, _small(wide)))
    originals = lines.join(_small(wide.select("line", "least")), "line").join(_small(copies), F.col("key") == F.col("copy"), "left_anti")
    counted = originals.select("line", "least", "site").distinct().groupBy("line", "least").count()
    return counted.where(F.col("count") >= F.col("least")).select("line")


def remove_boilerplate(
    documents: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES, min_sites_short: int = MIN_SITES_SHORT
) -> DataFrame:
    """``documents`` with boilerplate lines cut from ``text``, and ``lines_removed``.

    The lines are cut whatever their share of the text, so a document that has
    no others ends up empty. ``n_chars`` follows the text where the column
    exists. A NULL or empty text stays as it is.
    """
    common = materialize(boilerplate_lines(documents, site_col, min_sites, min_sites_short))
    found = (
        documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
        .select("doc_id", _line_hash(F.col("line")).alias("line"))
        .join(_small(common), "line")
        .groupBy(F.col("doc_id").alias("marked_id"))
        .agg(F.collect_set("line").alias("marked_lines"))
    )
    marked = documents.drop("lines_removed", "marked_id", "marked_lines").join(
        found, F.col("doc_id").eqNullSafe(F.col("marked_id")), "left"
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("marked_lines", _line_hash(line)))
    text = F.array_join(kept, "\n")
    cut = F.col("marked_lines").isNotNull()
    result = marked.withColumn("lines_removed", F.when(cut, F.size(lines) - F.size(kept)).otherwise(0))
    result = result.withColumn("text", F.when(F.col("lines_removed") > 0, text).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        result = result.withColumn("n_chars", F.when(F.col("lines_removed") > 0, length).otherwise(F.col("n_chars")))
    return result.select([c for c in documents.columns if c != "lines_removed"] + ["lines_removed"])


def run_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its cross-site boilerplate lines, and how many it lost."""
    return remove_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")
