"""Even shards that keep linked documents together, by balanced label propagation.

The sizes of all groups of linked documents decide how many each shard can
take whole. One document of each group is a seed and starts in the shard
planned for its group; all others start anywhere. In each round, documents with
settled neighbours move to the shard that most of these are in, as far as its
quota allows, and are settled then. Documents without links fill every shard to
its exact size.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

SHARDS = 8
#: Parts of one round's moves that are admitted or refused together.
MOVE_PARTS = 256
#: Most documents that follow one other of their group, so that no document has many links.
FOLLOWERS = 64
#: Rows that one task numbers in a row.
NUMBERED_AT_ONCE = 100_000


def number_rows(rows: DataFrame, within: str, key: str, total: int) -> DataFrame:
    """``rows`` with ``number``: gapless from 0 for each value of ``within``.

    Each task numbers one part of a value's rows; a small table of counts says
    how many come before. ``key`` must tell the rows apart.
    """
    part = F.pmod(F.xxhash64(key), F.lit(max(1, total // NUMBERED_AT_ONCE)))
    dealt = rows.withColumn("part", part)
    counts = dealt.groupBy(within, "part").count()
    earlier = Window.partitionBy(within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(within, "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy(within, "part").orderBy(key)) - 1
    return dealt.withColumn("place", place).join(offsets, [within, "part"]).withColumn(
        "number", F.col("before") + F.col("place")
    ).drop("part", "place", "before")


def place_groups(counts: dict[int, int], room: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Shards for ``counts[size]`` groups of each size, where shard s has room for ``room[s]`` members.

    Groups of one size are numbered from 0. The first list has runs of whole
    groups (size, first number, number after the last, shard). The second has
    the pieces of groups that no shard could hold: size, number, first member,
    member after the last, shard. Every split fills a shard, so there are
    fewer splits than shards.
    """
    room, whole, pieces = list(room), [], []
    for size in sorted(counts, reverse=True):
        number = 0
        while number < counts[size]:
            left, widest = counts[size] - number, room.index(max(room))
            if room[widest] < size:
                start = 0
                while start < size:
                    widest = room.index(max(room))
                    end = min(size, start + room[widest])
                    pieces.append((size, number, start, end, widest))
                    room[widest] -= end - start
                    start = end
                number += 1
                continue
            above = lambda level: [max(0, r - level) // size for r in room]
            taken = above(bisect_left(range(room[widest]), True, key=lambda level: sum(above(level)) <= left))
            if not any(taken):
                taken[widest] = 1
            for shard, n in enumerate(taken):
                if n:
                    whole.append((size, number, number + n, shard))
                    room[shard] -= n * size
                    number += n
    return whole, pieces


def propagate_labels(nodes: DataFrame, links: DataFrame, quotas: list[int]) -> DataFrame:
    """``nodes`` (``node``, ``shard``, ``settled``) after labels have spread from the settled ones.

    ``links`` (``a``, ``b``) holds each link once. A node settles in the shard
    of most of its settled neighbours, the larger number on a tie, while shard s
    holds at most ``quotas[s]`` settled nodes. Rounds go on until none settles;
    what no settled neighbour or no room reaches stays where it was.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    state = materialize(nodes.select("node", "shard", "settled"))
    while True:
        settled = state.where("settled").select(F.col("node").alias("b"), F.col("shard").alias("target"))
        votes = both.join(settled, "b").groupBy(F.col("a").alias("node"), "target").agg(F.count("*").alias("votes"))
        best = votes.groupBy("node").agg(F.max(F.struct("votes", "target")).alias("best"))
        wishes = materialize(
            state.where("NOT settled").join(best, "node")
            .select("node", F.col("best.target").alias("target"), F.pmod(F.xxhash64("node"), F.lit(MOVE_PARTS)).alias("part"))
        )
        sizes = {r.shard: r["count"] for r in state.where("settled").groupBy("shard").count().collect()}
        room = F.element_at(F.array(*(F.lit(quota - sizes.get(s, 0)) for s, quota in enumerate(quotas))), F.col("target") + 1)
        so_far = F.sum("count").over(Window.partitionBy("target").orderBy("part"))
        admitted = wishes.groupBy("target", "part").count().withColumn("so_far", so_far).where(F.col("so_far") <= room)
        moves = wishes.join(F.broadcast(admitted.select("target", "part")), ["target", "part"]).select("node", "target")
        if moves.isEmpty():
            return state
        state = materialize(
            state.join(moves, "node", "left").select(
                "node", F.coalesce("target", "shard").alias("shard"), (F.col("settled") | F.col("target").isNotNull()).alias("settled")
            )
        )


def seeds_and_links(members: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Start of the propagation for ``members`` (``node``, ``first``, ``low``, ``place``, ``home``).

    ``first`` and ``low`` name a group, or a piece of one that no shard could
    hold. Its member at place 0 is the seed and starts settled at ``home``; the
    others start in a shard chosen by hash. Each is linked with one member
    before it, at most ``FOLLOWERS`` with the same, so labels reach a group of
    n in about log n rounds and no key is hot.
    """
    seed = F.col("place") == 0
    start = F.when(seed, F.col("home")).otherwise(F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int"))
    followed = members.select("first", "low", F.col("place").alias("leader"), F.col("node").alias("b"))
    leader = F.floor((F.col("place") - 1) / FOLLOWERS)
    links = members.where(~seed).withColumn("leader", leader).join(followed, ["first", "low", "leader"])
    return members.select("node", start.alias("shard"), seed.alias("settled")), links.select(F.col("node").alias("a"), "b")


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document; the documents of any two shards differ by one at most.

    Documents with equal texts are linked (a NULL text equals an empty one)
    and share a shard unless no shard has room for their group. Columns: ``doc_id``, ``size`` (bytes of the text plus 1),
    ``text_crc32``, ``shard`` and ``slot``, gapless from 0 in each shard.
    Repeated rows and rows without an id each get a slot of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.monotonically_increasing_id().alias("node"),
        )
    )
    total = rows.count()
    same = ["text_hash", "text_crc32", "size"]
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    groups = materialize(rows.groupBy(same).agg(F.min("node").alias("first"), F.count("*").alias("copies")).where("copies > 1"))
    whole, pieces = place_groups({r.copies: r["count"] for r in groups.groupBy("copies").count().collect()}, quota)
    spark = documents.sparkSession
    runs = spark.createDataFrame(whole, "copies long, low long, high long, shard int")
    here = lambda number: (F.col(number) >= F.col("low")) & (F.col(number) < F.col("high"))
    turns = number_rows(groups, "copies", "first", total).withColumnRenamed("number", "turn")
    found = turns.alias("g").join(F.broadcast(runs).alias("r"), (F.col("g.copies") == F.col("r.copies")) & here("turn"), "left")
    homes = found.select(*same, "first", "g.copies", "turn", "shard")
    members = number_rows(rows.select("node", *same).join(homes, same).drop(*same), "first", "node", total)
    parts = F.broadcast(spark.createDataFrame(pieces, "copies long, turn long, low long, high long, part_shard int"))
    in_piece = (F.col("m.copies") == F.col("p.copies")) & (F.col("m.turn") == F.col("p.turn")) & here("number")
    low = F.coalesce("low", F.lit(0))
    placed = members.alias("m").join(parts.alias("p"), in_piece, "left").select(
        "node", "first", low.alias("low"), (F.col("number") - low).alias("place"), F.coalesce("shard", "part_shard").alias("home")
    )
    start, links = seeds_and_links(materialize(placed), shards)
    gathered = propagate_labels(start, materialize(links), quota).where("settled").select("node", "shard")
    grouped = materialize(number_rows(gathered, "shard", "node", total))

    found = {r.shard: r["count"] for r in grouped.groupBy("shard").count().collect()}
    taken = [min(quota[s], found.get(s, 0)) for s in range(shards)]
    kept = grouped.where(F.col("number") < F.element_at(F.array(*map(F.lit, quota)), F.col("shard") + 1))
    free = rows.select("node").join(kept.select("node"), "node", "left_anti").withColumn("all", F.lit(0))
    filled, shard, slot = 0, F.lit(None).cast("int"), F.lit(None).cast("long")
    for s in range(shards):
        here = (F.col("number") >= filled) & (F.col("number") < filled + quota[s] - taken[s])
        shard = F.when(here, s).otherwise(shard)
        slot = F.when(here, F.col("number") - filled + taken[s]).otherwise(slot)
        filled += quota[s] - taken[s]
    placed = kept.select("node", "shard", F.col("number").alias("slot")).unionByName(
        number_rows(free, "all", "node", total).select("node", shard.alias("shard"), slot.alias("slot"))
    )
    return rows.join(placed, "node").select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long"))


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
