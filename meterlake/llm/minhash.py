"""Near-duplicate texts by MinHash with tensored banding, confirmed on whole shingle sets.

A text gets COLLECTIONS small collections of minhashes. Any two of them form the key of one table,
so 16 collections of 3 serve 120 tables, which would need 720 minhashes of their own. Texts at the threshold of 0.85
meet in some table but for about one pair in 150,000.

Texts that meet are not all compared with each other. A shingle that no other candidate has bounds how
alike a text can be to any other, which frees most candidates at once. The others are
compared with the most central text of their buckets first. Texts that are still in different groups after that
can only be alike if they differ from the central text in the same places, so they are looked up by these differences.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.components import connected_components
from meterlake.operators.layout import sized_broadcast
from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

SHINGLE_WORDS = 5
#: Texts are linked if they share this many hundredths of all their shingles.
LEAST_SHARE = 85
COLLECTIONS, MINHASHES = 16, 3
SHINGLES_AT_ONCE = 1 << 12
#: Weight of a shared difference when two sets are compared through a third one.
FAR_WEIGHT = 2 * (100 + LEAST_SHARE)
#: Classes of shingle hashes by their last bits; a power of two.
ENDINGS = 16

_RANDOM = np.random.default_rng(2024)
_FACTORS = _RANDOM.integers(0, 1 << 63, COLLECTIONS * MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)
_WEIGHTS = _RANDOM.integers(0, 1 << 63, MINHASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``; a text with fewer words is one shingle.

    A-Z are lower-cased and words end at ASCII white space. Texts without words (empty or NULL) have none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    size = min(size, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(0)), np.uint64))


def collection_hashes(shingles: np.ndarray) -> np.ndarray:
    """One hash for each small collection of minhashes of a set."""
    lowest = np.full(COLLECTIONS * MINHASHES, (1 << 64) - 1, np.uint64)
    for start in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[start : start + SHINGLES_AT_ONCE, None]
        np.minimum(lowest, ((part ^ (part >> np.uint64(31))) * _FACTORS).min(0), out=lowest)
    return ((lowest >> np.uint64(8)).reshape(COLLECTIONS, MINHASHES) * _WEIGHTS).sum(1, dtype=np.uint64)


def sketch_column(text: Column) -> Column:
    """Set size, a 128-bit digest of the set and the collections' hashes of each text."""

    @F.pandas_udf("n_shingles long, digest binary, hashes array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_set(t) for t in texts]
        hashes = [collection_hashes(s).view(np.int64) if len(s) else None for s in sets]
        return pd.DataFrame({"n_shingles": list(map(len, sets)), "digest": [xxhash.xxh3_128_digest(s) for s in sets], "hashes": hashes})

    return sketch(text)


def set_column(text: Column) -> Column:
    """The whole :func:`shingle_set` of each text."""

    @F.pandas_udf("array<long>")
    def whole_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_set(t).view(np.int64))

    return whole_set(text)


def buckets(sets: DataFrame) -> DataFrame:
    """``node`` and table ``key`` of sets that meet another one in the table.

    ``sets`` has ``node`` and ``hashes``. A table's key joins the hashes of two collections. Only hashes that some
    other set has can lead to a shared key, so a set without near relatives takes part in no table.
    """
    single = sets.select("node", F.posexplode("hashes").alias("part", "hash"))
    shared = single.groupBy("part", "hash").count().where("count > 1").select("part", "hash")
    members = F.array_sort(F.collect_list(F.struct("part", "hash")))
    held = single.join(shared, ["part", "hash"]).groupBy("node").agg(members.alias("held")).where(F.size("held") > 1)
    later = lambda i: F.slice("held", i + 2, F.size("held"))
    keys = F.transform("held", lambda a, i: F.transform(later(i), lambda b: F.xxhash64(a["part"], b["part"], a["hash"], b["hash"])))
    keyed = materialize(held.select("node", F.explode(F.flatten(keys)).alias("key")))
    met = keyed.groupBy("key").agg(F.count("*").alias("crowd")).where("crowd > 1")
    return keyed.join(met, "key")


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can reach LEAST_SHARE, by their sizes and what only one of them has."""
    most = F.least(*(F.col(f"{s}.n_shingles") - F.col(f"{s}.own") for s in (a, b)))
    return most * 100 >= (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles") - most) * LEAST_SHARE


def _confirmed(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are alike enough."""
    of = lambda end: shingles.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))
    both = F.size(F.array_intersect("of_a", "of_b"))
    alike = both * 100 >= (F.size("of_a") + F.size("of_b") - both) * LEAST_SHARE
    return materialize(pairs.distinct().join(of("b"), "b").join(of("a"), "a").where(alike).select("a", "b"))


def _apart(spokes: DataFrame, near: DataFrame) -> DataFrame:
    """How each set of ``spokes`` (``hub``, ``node``, ``group``) differs from what most sets of its hub hold.

    ``other`` lists the shingles that only one of the two has, without those that no other candidate has: no two sets can
    share them. Two sets of one hub are alike enough exactly if ``FAR_WEIGHT`` times the
    differences that they share reaches the sum of their ``far``.
    """
    of = lambda end: near.select(F.col("node").alias(end), F.col("shared").alias(f"of_{end}"))
    either = lambda a, b: F.array_union(F.array_except(a, b), F.array_except(b, a))
    told = spokes.join(of("hub"), "hub").join(of("node"), "node").select("hub", "node", "group", either("of_node", "of_hub").alias("from_hub"))
    told = materialize(told)
    sets = told.groupBy("hub").agg(F.count("*").alias("sets"))
    held = told.select("hub", F.explode("from_hub").alias("item")).groupBy("hub", "item").agg(F.count("*").alias("holders"))
    usual = held.join(sets, "hub").where("holders * 2 > sets").groupBy("hub").agg(F.collect_list("item").alias("usual"))
    other = F.when(F.col("usual").isNull(), F.col("from_hub")).otherwise(either("from_hub", "usual"))
    placed = told.join(usual, "hub", "left").select("hub", "node", "group", F.array_sort(other).alias("other"))
    far = (F.size("other") + F.col("own")) * (100 + LEAST_SHARE) - F.col("n_shingles") * (100 - LEAST_SHARE)
    return materialize(placed.join(near.select("node", "n_shingles", "own"), "node").select("hub", "node", "group", "other", far.alias("far")))


def _links_across(apart: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Certain links, and pairs worth a comparison, between sets of one hub that are in different groups.

    Sets that are alike enough without sharing a difference are all linked with the set that differs least. In any
    other pair one set is not (it is ``outer``), and both must share some differences, more the further they are from the
    usual. If two lists in one order share ``least`` items, they share one even without the last ``least - 1`` of each.
    Counts of the differences by their last bits bound how many two sets can share.
    """
    middle = apart.groupBy("hub").agg(F.min(F.struct("far", "node")).alias("middle"))
    placed = apart.join(middle, "hub").withColumn("outer", F.col("far") + F.col("middle.far") > 0)
    certain = placed.where("NOT outer AND node != middle.node").select(F.col("middle.node").alias("a"), F.col("node").alias("b"))
    sum_with_any = F.col("far") + F.when(F.col("outer"), F.col("middle.far")).otherwise(-F.col("middle.far"))
    least = F.greatest(F.ceil(sum_with_any / FAR_WEIGHT), F.lit(1)).cast("int")
    first = F.slice("other", F.lit(1), F.greatest(F.size("other") - least + 1, F.lit(0)))
    ending = lambda k: F.size(F.filter("other", lambda item: item.bitwiseAND(F.lit(ENDINGS - 1)) == k))
    about = F.struct("node", "group", "outer", "far", F.array(*map(ending, range(ENDINGS))).alias("endings"))
    listed = materialize(placed.select("hub", about.alias("set"), first.alias("first")).select("hub", "set", F.explode("first").alias("item")))
    x, y = (listed.withColumnRenamed("set", side) for side in "xy")
    most = sum(F.least(F.col("x.endings")[k], F.col("y.endings")[k]) for k in range(ENDINGS))
    apart_still = (F.col("x.group") != F.col("y.group")) & (F.col("x.outer") | F.col("y.outer"))
    possible = (F.col("x.node") < F.col("y.node")) & apart_still & (most * FAR_WEIGHT >= F.col("x.far") + F.col("y.far"))
    return certain, x.join(y, ["hub", "item"]).where(possible).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def links_between(met: DataFrame, shingles: DataFrame) -> DataFrame:
    """Enough links (``a``, ``b``) between sets for all that belong together to be connected.

    ``met`` comes from :func:`buckets`; ``shingles`` has ``node`` and the whole set of each node in it.
    """
    single = shingles.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
    alone = single.agg(F.count("*").alias("holders"), F.min("node").alias("node")).where("holders = 1").groupBy("node").agg(F.collect_list("shingle").alias("alone"))
    shared = F.when(F.col("alone").isNull(), F.col("shingles")).otherwise(F.array_except("shingles", "alone"))
    bound = shingles.join(alone, "node", "left").select("node", F.size("shingles").alias("n_shingles"), shared.alias("shared"))
    bound = bound.withColumn("own", F.col("n_shingles") - F.size("shared"))
    near = materialize(bound.where(F.size("shared") * 100 >= F.col("n_shingles") * LEAST_SHARE))
    crowds = met.groupBy("node").agg(F.sum("crowd").alias("crowd"))
    set_of = F.struct("crowd", "node", "n_shingles", "own").alias("set")
    placed = materialize(met.select("key", "node").join(near.join(crowds, "node").select("node", set_of), "node").select("key", "set"))
    hubs = placed.groupBy("key").agg(F.max("set").alias("hub"))
    spokes = materialize(placed.join(hubs, "key").where("set.node != hub.node").select("hub", "set").distinct())
    first = _confirmed(spokes.where(_may_link("set", "hub")).select(F.col("hub.node").alias("a"), F.col("set.node").alias("b")), shingles)
    reached = connected_components(first, "a", "b")
    ends = spokes.select(F.col("hub.node").alias("hub"), F.col("set.node").alias("node"))
    grouped = ends.join(reached, "node", "left").select("hub", "node", F.coalesce("component", "node").alias("group"))
    mixed = grouped.groupBy("hub").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("hub")
    certain, rest = _links_across(_apart(grouped.join(mixed, "hub"), near))
    return first.unionByName(certain).unionByName(_confirmed(rest, shingles))


def minhash_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links can reach.

    Texts with equal sets are one class from the start. Texts without words are linked with nothing, not
    even with each other. Repeated rows give repeated results; rows without an id can link others, and
    a group with no id at all has a NULL ``component_id``. Columns besides ``doc_id`` and ``text`` are ignored.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    sketched = materialize(texts.select("doc_id", "text_hash", sketch_column(F.col("text")).alias("s")).select("doc_id", "text_hash", "s.*"))
    classes = sketched.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.min("text_hash").alias("text_hash"), F.first("hashes").alias("hashes")
    )
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()))
    met = materialize(buckets(classes))
    wanted = classes.join(met.select("node").distinct(), "node").select("node", "text_hash")
    found = texts.join(sized_broadcast(materialize(wanted)), "text_hash").groupBy("node").agg(F.min("text").alias("text"))
    shingles = materialize(found.select("node", set_column(F.col("text")).alias("shingles")))
    reached = connected_components(links_between(met, shingles), "a", "b")
    linked = classes.join(reached, "node").select("digest", "first", "component")
    lowest = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    merged = linked.join(lowest, "component").select("digest", "lowest")
    named = classes.select("digest", "first").join(merged, "digest", "left").select("digest", F.coalesce("lowest", "first").alias("component_id"))
    result = sketched.join(named, "digest", "left")
    return result.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def run_minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    found = minhash_groups(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
