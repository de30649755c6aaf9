"""Packing documents into token sequences of fixed capacity with little waste.

Documents become token ids, each closed by an end token, and only those over
the capacity are cut. Placement follows the sum-of-squares rule: of the open
sequences that have room, take the one after which the squared counts of open
sequences per remaining gap add up to the least, so that no gap size piles up
unfilled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.tokens import ID_BYTES, read_definition, word_tokens
from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

CAPACITY = 4096
END_TOKEN = 1
#: Pieces that one task packs together. More pieces waste less, fewer need less time in a row.
GROUP_PIECES = 30_000


def token_pieces(
    documents: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens.

    Columns: the id, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32`` (of the little-endian 32-bit ids)
    and, on request, the ids themselves as ``ids``. An empty or NULL text is
    the end token alone. Repeated rows give repeated pieces.
    """
    spark = documents.sparkSession
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))
    rows = documents.select(F.col(id_col), F.col(text_col).alias("text"))
    end = END_TOKEN.to_bytes(ID_BYTES, "little")
    width = capacity * ID_BYTES

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = word_tokens(definition.value).ids
        for batch in batches:
            out = []
            for key, text in zip(batch[id_col], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (key, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                    out.append((*row, np.frombuffer(part, "<i4")) if with_ids else row)
            yield pd.DataFrame(out, columns=names)

    kind = documents.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    names = [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return rows.mapInPandas(cut, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, by the sum-of-squares rule.

    Long pieces go first. A new sequence is opened only when no open one has
    room; of equally good gaps the smallest is taken.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        here = open_by_gap[size:]
        growth = open_by_gap[: capacity + 1 - size] - here
        growth[0] = -here[0] - 1  # a full sequence leaves no gap to count
        gap = int(np.argmin(np.where(here > 0, growth, capacity * len(lengths)))) + size
        if open_by_gap[gap]:
            number = waiting[gap].pop()
            open_by_gap[gap] -= 1
        else:
            gap, number, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            waiting[gap - size].append(number)
            open_by_gap[gap - size] += 1
    return sequence, offset


def _deal(length: Column, groups: int) -> Column:
    """A group for each piece: the pieces of a batch go around the groups by length, so all get a like mix."""

    @F.pandas_udf("long")
    def deal(lengths: pd.Series) -> pd.Series:
        values = lengths.to_numpy(np.int64)
        dealt = np.empty(len(values), np.int64)
        dealt[np.argsort(-values, kind="stable")] = (np.arange(len(values)) + zlib.crc32(values.tobytes())) % groups
        return pd.Series(dealt)

    return deal(length)


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; any column besides ``length`` is carried along.

    The pieces are stored and then dealt evenly, copies too, into groups of
    about ``group_pieces``. Each group is packed by one task. Offsets in a
    sequence have no gaps. An empty table gives an empty result.
    """
    pieces = materialize(pieces)
    groups = max(1, round(pieces.count() / group_pieces))

    def place_group(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(rows["length"].to_numpy(np.int64), capacity)
        rows["sequence_id"] = rows.pop("group") * (1 << 32) + sequence
        rows["offset"] = offset
        return rows

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("group", _deal(F.col("length"), groups))
    return dealt.groupBy("group").applyInPandas(place_group, f"{fields}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, one row per ``sequence_id``; ``packed`` must carry ``ids``."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(ordered["ids"]).alias("ids"))


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of each document goes: one row per piece, without the ids."""
    return pack(token_pieces(documents, capacity, tokenizer_path), capacity)


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in training sequences of 4,096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
