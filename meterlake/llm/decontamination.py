"""Finding and removing benchmark passages in training documents.

Every shard of documents (one Arrow batch) is indexed once, and all windows of
the benchmark are searched in it together. Words that no benchmark item uses
cannot be part of a hit; they only part the runs of words that are indexed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.fm_index import FMIndex
from meterlake.sources.tables import read_table

WINDOW_WORDS = 10
#: Words that one index holds at most; longer shards get several indexes.
INDEX_WORDS = 1 << 21
#: Benchmark items searched in one pass over the documents.
ITEMS_AT_ONCE = 20_000

#: A-Z become a-z, and ASCII signs that are neither letters nor digits become spaces.
_TO_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
_WORD = re.compile(r"[^\x00-/:-@\[-`{-\x7f]+")
HITS = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<long>"


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters and digits and of any non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class Phrases:
    """The distinct windows of a set of benchmark items, as numbers."""

    def __init__(self, items: list[tuple[int, str]], window: int = WINDOW_WORDS):
        owners: dict[tuple, set] = defaultdict(set)
        self.vocabulary: dict[bytes, int] = {}
        for item, text in items:
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(window, len(numbers))
            for i in range(len(numbers) - size + 1 if size else 0):
                owners[tuple(numbers[i : i + size])].add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.patterns = np.zeros((len(owners), window), np.int64)
        for row, phrase in zip(self.patterns, owners):
            row[: len(phrase)] = phrase
        self.owners = list(owners.values())
        self.shortest = int(self.lengths.min(initial=window))

    def occurrences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and first position of every occurrence in ``symbols``."""
        edges = np.flatnonzero(np.diff(np.concatenate([[0], symbols != 0, [0]])))
        starts, ends = edges[::2], edges[1::2]
        long_enough = ends - starts >= self.shortest
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts) or not len(self.owners):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        sizes = ends - starts + 1
        shift = np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        origin = np.arange(sizes.sum()) + shift
        runs = np.where(np.arange(len(origin)) + 1 == np.repeat(np.cumsum(sizes), sizes), 0, symbols[np.minimum(origin, len(symbols) - 1)])
        phrases, places = [], []
        overlap = self.patterns.shape[1]
        for at in range(0, len(runs), INDEX_WORDS):
            part = np.append(runs[at : at + INDEX_WORDS + overlap], 0)
            index = FMIndex(part)
            low, high = index.search(self.patterns, self.lengths)
            found = np.flatnonzero(high > low)
            counts = (high - low)[found]
            rows = np.arange(counts.sum()) + np.repeat(low[found] - np.cumsum(counts) + counts, counts)
            phrases.append(np.repeat(found, counts))
            places.append(origin[at + index.locate(rows)])
        return np.concatenate(phrases), np.concatenate(places)

    def hits(self, texts: list[str | None]) -> list[tuple]:
        """Word count, merged spans and occurring items of each text (see :func:`find_benchmark`)."""
        counts, numbers = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            numbers += [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
        offsets = np.concatenate([[0], np.cumsum(np.array(counts, np.int64) + 1)])
        phrase, place = self.occurrences(np.concatenate(numbers)) if texts else (np.zeros(0, int),) * 2
        result = [(n, [], []) for n in counts]
        document = np.searchsorted(offsets, place, "right") - 1
        order = np.lexsort((place, document))
        for rows in np.split(order, np.flatnonzero(np.diff(document[order])) + 1) if len(order) else ():
            i = int(document[rows[0]])
            first = place[rows] - offsets[i]
            last = np.maximum.accumulate(first + self.lengths[phrase[rows]] - 1)
            new = np.concatenate([[True], first[1:] > last[:-1] + 1])
            spans = zip(first[new].tolist(), last[np.append(np.flatnonzero(new)[1:] - 1, len(rows) - 1)].tolist())
            at = [m.span() for m in _WORD.finditer(texts[i])]
            items = sorted(set().union(*(self.owners[p] for p in set(phrase[rows].tolist()))) - {None})
            result[i] = (counts[i], [(a, b, at[a][0], at[b][1]) for a, b in spans], items)
        return result


def _search(text: Column, phrases: Phrases) -> Column:
    shared = SparkSession.active().sparkContext.broadcast(phrases)

    @F.pandas_udf(HITS)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(shared.value.hits(list(texts)), columns=["n_words", "spans", "items"])

    return search(text)


def merge_spans(found) -> list[dict]:
    """Overlapping and adjoining spans as one each."""
    out: list[dict] = []
    for span in sorted((dict(s) for s in found), key=lambda s: (s["first"], s["last"])):
        if not out or span["first"] > out[-1]["last"] + 1:
            out.append(span)
        elif span["last"] > out[-1]["last"]:
            out[-1] |= {"last": span["last"], "end": span["end"]}
    return out


def _merged(spans: Column) -> Column:
    @F.pandas_udf("array<struct<first:int,last:int,start:int,end:int>>")
    def merged(rows: pd.Series) -> pd.Series:
        return rows.map(merge_spans)

    return merged(spans)


def find_benchmark(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, items_at_once: int = ITEMS_AT_ONCE
) -> DataFrame:
    """``documents`` with what each text shares with the benchmark, as column ``benchmark_hits``.

    A window is ``window`` words in a row of an item's text; a shorter item is
    one window, and an item without words (empty or NULL) has none. The new
    column holds ``n_words``, the merged ``spans`` of hit words (first and last
    word, start and end character) and the ``items`` that occur. Repeated
    items count once by their id; items without an id are searched too but
    not listed. Benchmarks above ``items_at_once`` are searched in several
    passes, so what is sent to the tasks stays bounded.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // items_at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    found = documents
    for i in range(passes):
        rows = [(r.item_id, r.text) for r in items.where(part == i).collect()]
        found = found.withColumn(f"__hits_{i}", _search(F.col("text"), Phrases(rows, window)))
    names = [f"__hits_{i}" for i in range(passes)]
    if passes == 1:
        return found.drop("benchmark_hits").withColumnRenamed(names[0], "benchmark_hits")
    merged = F.struct(
        F.col(f"{names[0]}.n_words").alias("n_words"),
        _merged(F.concat(*(F.col(f"{n}.spans") for n in names))).alias("spans"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(f"{n}.items") for n in names)))).alias("items"),
    )
    return found.withColumn("benchmark_hits", merged).drop(*names)


def remove_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without the benchmark passages in their texts.

    Only hit passages are cut, from the first to the last hit word; ``n_chars``
    follows the text where the column exists. All other columns stay.
    """
    spans = F.col("benchmark_hits.spans")
    starts = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    ends = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.char_length("text")))
    kept = F.zip_with(starts, ends, lambda a, b: F.substring(F.col("text"), a + 1, b - a))
    found = find_benchmark(documents, benchmark)
    cut = found.withColumn("text", F.when(F.size(spans) > 0, F.concat_ws("", kept)).otherwise(F.col("text")))
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.size(spans) > 0, length).otherwise(F.col("n_chars")))
    return cut.select(documents.columns)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that benchmark windows cover, and a digest of the items found."""
    found = find_benchmark(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hits = F.col("benchmark_hits")
    covered = F.aggregate(hits["spans"], F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    listed = F.array_sort(F.transform(hits["items"], lambda i: i.cast("string")))
    return found.select("doc_id", hits["n_words"].alias("n_words"), covered.alias("n_hit"), listed.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
