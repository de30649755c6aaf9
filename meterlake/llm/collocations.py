"""Phrases whose words keep company far more often than chance, per language.

Every run of words gets a Rabin-Karp fingerprint: numpy keeps prefix sums of the
word codes' polynomial, so a run's fingerprint is one difference, whatever its
length. Spark adds up fingerprints and not texts. Only for fingerprints that
are frequent is the phrase itself cut out, at a pointer to its first occurrence, and
all other occurrences are compared with it word by word, so two phrases with one
fingerprint are counted apart.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from meterlake.sources.tables import read_table
from meterlake.workspace import materialize

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
NO_LANGUAGE = "und"
#: Words that a task counts together before it hands on the sums. Their arrays take about 100 bytes a word.
WORDS_AT_ONCE = 1 << 20
#: Phrases whose counts a task adds up before it hands them on; they take about 250 bytes each.
PHRASES_AT_ONCE = 1 << 18
#: Frequent fingerprints are sent to the tasks as a bitmap of 2^26 bits (8 MB), however many
#: there are. A bit that two fingerprints share only lets a rare phrase be counted too.
FILTER_BITS = 26

#: Odd, and 3 modulo 4, so that swapped words change all but one bit of the fingerprint's sum.
BASE = 0x9E3779B97F4A7C17
INVERSE = pow(BASE, -1, 1 << 64)
#: Stands between pieces; the byte 0xFF never occurs in UTF-8.
BREAK = b"\xff"
_ENDS_PIECE = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes(0x0A if b in _ENDS_PIECE else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words_and_breaks(text: str | None) -> list[bytes]:
    """Lower-cased words of a text, with BREAK where a piece ends."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).replace(b"\n", b" \xff ").split()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of ``values`` over all 64."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, from 1 on."""
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, out=powers)


def _sums_before(values: np.ndarray, kind: type = np.uint64) -> np.ndarray:
    """For each place, and the end, the sum of all ``values`` before it."""
    sums = np.zeros(len(values) + 1, kind)
    np.cumsum(values, dtype=kind, out=sums[1:])
    return sums


class WordRuns:
    """Words of several texts in a row, as numbers, with the prefix sums of their polynomial."""

    def __init__(self):
        self.number: dict[bytes, int] = defaultdict(count().__next__)
        self.number[BREAK]
        self.parts: list[np.ndarray] = []
        self.languages: dict[str, int] = defaultdict(count().__next__)
        self.texts: list[tuple[int, int]] = []
        self.size = 0
        self.rare: dict[int, np.ndarray] = {}  # how many runs of some length before each word are not frequent

    def add(self, text: str | None, language: str) -> None:
        words = words_and_breaks(text)
        words.append(BREAK)
        self.parts.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.texts.append((self.languages[language], len(words)))
        self.size += len(words)

    def close(self) -> None:
        """Compute prefix sums once all texts are in."""
        self.words = list(self.number)
        self.ids = np.concatenate(self.parts)
        self.parts.clear()
        languages, lengths = np.array(self.texts).T
        self.language = np.repeat(languages.astype(np.int32), lengths)
        codes = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))[self.ids]
        codes *= _powers(BASE, self.size)
        self.down = _powers(INVERSE, self.size)
        self.prefix = _sums_before(codes)
        self.breaks = _sums_before(self.ids == 0, np.int32)
        names = list(self.languages)
        self.salt = np.fromiter((xxhash.xxh64_intdigest(n.encode("utf-8", "surrogatepass")) for n in names), np.uint64, len(names))

    def runs(self, length: int, allowed: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Start and fingerprint of every run of ``length`` words inside a piece whose parts are ``allowed``.

        ``allowed`` has a bit for each frequent fingerprint. A phrase can only be frequent if
        all its runs of one or two words are.
        """
        starts = np.flatnonzero(self.breaks[length:] == self.breaks[:-length])
        part = min(length - 1, 2)
        if allowed is not None and part:
            if part not in self.rare:
                places, prints = self.runs(part, None)
                rare = np.zeros(self.size, bool)
                rare[places[~passes(prints, allowed)]] = True
                self.rare[part] = _sums_before(rare, np.int32)
            starts = starts[self.rare[part][starts + length - part + 1] == self.rare[part][starts]]
        value = self.prefix[starts + length]
        value -= self.prefix[starts]
        value *= self.down[starts]
        value += (self.salt * np.uint64(2 * length + 1))[self.language[starts]]
        return starts, _mixed(value)

    def phrases(self, length: int, allowed: np.ndarray) -> Iterator[tuple[str, int, str, int]]:
        """Language, length, text and count of each frequent phrase, exact even if fingerprints collide."""
        starts, prints = self.runs(length, allowed)
        kept = passes(prints, allowed)
        starts, prints = starts[kept], prints[kept]
        names = list(self.languages)
        while len(starts):
            _, first, group = np.unique(prints, return_index=True, return_inverse=True)
            pointer = starts[first][group]
            same = self.language[starts] == self.language[pointer]
            for i in range(length):
                same &= self.ids[starts + i] == self.ids[pointer + i]
            at = starts[first]
            ids, languages = self.ids[at[:, None] + np.arange(length)].tolist(), self.language[at].tolist()
            for phrase, language, n in zip(ids, languages, np.bincount(group[same], minlength=len(first)).tolist()):
                text = b" ".join([self.words[i] for i in phrase])
                yield names[language], length, text.decode("utf-8", "surrogatepass"), n
            starts, prints = starts[~same], prints[~same]


def passes(prints: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Whether each fingerprint's bit is set in the bitmap ``allowed``."""
    bit = prints >> np.uint64(64 - FILTER_BITS)
    return (allowed[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _in_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[WordRuns]:
    """The texts of a task, about WORDS_AT_ONCE words at a time."""
    runs = WordRuns()
    for batch in batches:
        for text, language in zip(batch["text"], batch["lang"]):
            runs.add(text.as_py(), language.as_py())
            if runs.size >= WORDS_AT_ONCE:
                runs.close()
                yield runs
                runs = WordRuns()
    if runs.size:
        runs.close()
        yield runs


def _frequent(texts: DataFrame, lengths: tuple[int, ...], allowed: Broadcast | None, least: int) -> DataFrame:
    """Fingerprints (column ``print``) that at least ``least`` runs of these ``lengths`` have."""

    def count_prints(batches):
        for runs in _in_runs(batches):
            for length in lengths:
                _, prints = runs.runs(length, allowed and allowed.value)
                found, n = np.unique(prints, return_counts=True)
                yield pa.RecordBatch.from_pydict({"print": found.view(np.int64), "n": n})
            del runs  # before the next ones are read

    counted = texts.mapInArrow(count_prints, "print long, n long")
    return counted.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("print")


def _add_to_bitmap(bitmap: np.ndarray, prints: DataFrame) -> None:
    """Set the bits of ``prints``; at most 2^20 sums of 64 bits each come to the driver."""
    bit = F.shiftrightunsigned("print", 64 - FILTER_BITS)
    words = prints.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(print, {64 - FILTER_BITS}) & 63 AS INT))")).alias("bits")
    )
    found = words.toPandas()
    bitmap[found["word"].to_numpy(np.int64)] |= found["bits"].to_numpy(np.int64).view(np.uint64)


def _counted(counts: Counter) -> pa.RecordBatch:
    """Rows of the phrases in ``counts``, whose keys are language, length and text."""
    languages, sizes, phrases = zip(*counts) if counts else ((), (), ())
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.array(languages, pa.string()),
            "size": pa.array(sizes, pa.int32()),
            "phrase": pa.array(phrases, pa.string()),
            "f": pa.array(counts.values(), pa.int64()),
        }
    )


def phrase_counts(texts: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """Exact counts of all phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    ``texts`` has ``text`` and ``lang``. Columns: ``lang``, ``size`` (words), ``phrase`` and ``f``. An
    empty phrase of size 0 counts all words of the language.
    """
    context = texts.sparkSession.sparkContext
    bitmap, allowed = np.zeros(1 << (FILTER_BITS - 6), np.uint64), None
    for lengths in ((1,), (2,), tuple(range(3, longest + 1))):
        lengths = tuple(n for n in lengths if n <= longest)
        if lengths:
            _add_to_bitmap(bitmap, _frequent(texts, lengths, allowed, least))
            allowed = context.broadcast(bitmap.copy())

    def cut_out(batches):
        counts = Counter()
        for runs in _in_runs(batches):
            for language, n in zip(runs.languages, np.bincount(runs.language[runs.ids > 0], minlength=len(runs.languages)).tolist()):
                counts[language, 0, ""] += n
            for length in range(1, longest + 1):
                for language, size, phrase, n in runs.phrases(length, allowed.value):
                    counts[language, size, phrase] += n
                if len(counts) >= PHRASES_AT_ONCE:
                    yield _counted(counts)
                    counts.clear()
            del runs  # before the next ones are read
        yield _counted(counts)

    found = texts.mapInArrow(cut_out, "lang string, size int, phrase string, f long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def _words(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language whose words occur together more often than apart.

    A phrase has 2 to ``longest`` words of one piece (pieces end at ``.,;:!?`` and line
    breaks) and occurs ``a`` >= ``least`` times. Cut in two, its parts occur ``l`` and ``r``
    times among the language's ``n`` words, which gives floor(1000 * a * n / (l * r)); the
    lowest such score over all cuts counts. A phrase that only ever occurs inside a longer one is
    left out. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A NULL text counts as empty and a NULL language as ``und``; repeated rows count each time, and
    without any frequent phrase the result is empty. Other columns are ignored.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    counts = materialize(phrase_counts(texts, least, longest))
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    cuts = phrases.select(
        "lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size", "words"
    ).select("lang", "phrase", "a", "k", _words(1, F.col("k")).alias("left"), _words(F.col("k") + 1, F.col("size")).alias("right"))
    known = lambda part, f: counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("f").alias(f))
    parted = cuts.join(known("left", "l"), ["lang", "left"]).join(known("right", "r"), ["lang", "right"]).join(totals, "lang")
    exact = lambda name: f"CAST({name} AS DECIMAL(18, 0))"
    scored = parted.withColumn("score", F.expr(f"({exact('a')} * {exact('n')} * 1000) DIV ({exact('l')} * {exact('r')})"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select(
        "lang", F.col("f").alias("outer"), "words", F.explode(F.array(F.lit(1), F.lit(2))).alias("first"), "size"
    )
    held = inner.groupBy("lang", _words(F.col("first"), F.col("size") - 1).alias("phrase")).agg(F.max("outer").alias("outer"))
    free = best.join(held, ["lang", "phrase"], "left").where("outer IS NULL OR outer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2,000 collocations of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
