"""Quality scores, packing, token counts and benchmark removal."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterlake.llm import decontamination, packing, quality, token_counts
from meterlake.llm.tokens import read_definition, tokenizer_file, word_tokens
from meterlake.sources.tables import read_table

ODD = [
    None,
    "",
    " \n ",
    "It's a''s x.. y...z THE,, don't 'S 12 ẞ İstanbul ΟΔΥΣΣΑΣ J̌ e\u0301 a\u00a0b\x1cc\r\n <|endoftext|>.",
    "word " * 9000,
]


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return read_table(spark, sf001, "documents")


def test_quality_tells_good_from_bad_texts_it_never_saw(spark, sf001, documents):
    labels = read_table(spark, sf001, "labels")
    scored = quality.score_documents(documents, labels)
    rows = scored.where(quality.held_out(F.col("doc_id"))).join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) / len(rows) > 0.95
    assert not quality.training_sample(documents, labels).where(quality.held_out(F.col("doc_id"))).count()


def test_quality_of_odd_texts_and_without_labels(spark):
    odd = spark.createDataFrame([(i, t, 5.0) for i, t in enumerate(ODD)], "doc_id long, text string, score double")
    none = spark.createDataFrame([], "doc_id long, quality int")
    scored = quality.score_documents(odd, none)
    assert scored.columns == ["doc_id", "text", "score", "predicted"]
    assert {(r.score, r.predicted) for r in scored.collect()} == {(0.5, 1)}
    mixed = spark.createDataFrame([(1, 1), (1, 0), (2, None), (9, 1), (None, 1)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in quality.score_documents(odd, mixed).collect())
    assert quality.drop_low_quality(odd.limit(0), mixed).count() == 0


def test_word_ids_equal_the_tokenizer(documents):
    encode = word_tokens(read_definition()).ids
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for text in [*ODD[1:], *(r.text for r in documents.select("text").limit(300).collect())]:
        want = b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)
        assert encode(text) == want


def test_packed_sequences_hold_every_document(spark, documents):
    table = documents.select("doc_id", "text").limit(300).unionByName(
        spark.createDataFrame([(10_000 + i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    )
    packed = packing.pack(packing.token_pieces(table, capacity=512, with_ids=True), capacity=512, group_pieces=200).cache()
    stored = {r.sequence_id: r.ids for r in packing.sequences(packed).collect()}
    found: dict[int, list] = {}
    for r in sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(found.setdefault(r.doc_id, []))
        found[r.doc_id] += stored[r.sequence_id][r.offset : r.offset + r.length]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1] for r in table.collect()}
    assert found == want
    total = sum(map(len, want.values()))
    assert sum(map(len, stored.values())) == total and max(map(len, stored.values())) <= 512
    assert len(stored) <= 1.01 * total / 512 + 2
    assert packing.pack_documents(table.limit(0)).count() == 0


def test_copies_are_packed_by_several_tasks(spark):
    copies = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.lit(100).cast("long").alias("length"))
    packed = packing.pack(copies, capacity=1000, group_pieces=200)
    per_task = packed.groupBy((F.col("sequence_id") / (1 << 32)).cast("long")).count().collect()
    assert len(per_task) == 10 and max(r["count"] for r in per_task) < 400
    assert packed.select("sequence_id", "offset").distinct().count() == 2000


def test_token_totals_follow_signed_changes_once(spark, scratch):
    schema = "source string, lang string, tokenizer string, tokens_before long, tokens_after long"
    load = spark.createDataFrame([("a", "en", "t", None, 5), ("a", "en", "t", None, 7), (None, "en", "t", None, 1), ("b", None, "t", None, 2)], schema)
    later = spark.createDataFrame([("a", "en", "t", 5, None), ("a", "en", "t", 7, 9), ("b", None, "t", 2, None), ("a", "en", "t", None, None)], schema)
    table = f"{scratch}/totals"
    assert token_counts.totals(spark, table).count() == 0
    assert [token_counts.commit_batch(spark, table, *b) for b in (("1", load), ("2", later), ("2", later), ("3", later.limit(0)))] == [True, True, False, True]
    got = {(r.source, r.lang, r.documents, r.tokens) for r in token_counts.totals(spark, table).collect()}
    assert got == {("a", "en", 1, 9), (None, "en", 1, 1)}
    texts = spark.createDataFrame([(None,), ("",), ("one two",)], "text string")
    assert [r.n for r in texts.select(token_counts.token_count(F.col("text")).alias("n")).collect()] == [0, 0, 2]


def brute_hits(texts, items, window):
    result = []
    for text in texts:
        words, hit, found = decontamination.words_of(text), set(), set()
        for item, phrase in items:
            wanted = decontamination.words_of(phrase)
            size = min(window, len(wanted))
            for a in range(len(wanted) - size + 1 if size else 0):
                for b in range(len(words) - size + 1):
                    if words[b : b + size] == wanted[a : a + size]:
                        hit |= set(range(b, b + size))
                        found.add(item)
        result.append((len(words), sorted(hit), sorted(found)))
    return result


def test_benchmark_hits_match_brute_force(monkeypatch):
    rng = random.Random(1)
    for _ in range(150):
        letters = "abcd"[: rng.randint(1, 4)] + "xyz"[: rng.randint(0, 3)]
        phrase = lambda n: " ".join(rng.choice(letters) for _ in range(rng.randint(0, n)))
        texts = [phrase(30) for _ in range(rng.randint(1, 6))] + [None, "", "é é a b"]
        items = [(i, rng.choice([phrase(8), phrase(3), "", None])) for i in range(rng.randint(0, 5))]
        window = rng.randint(1, 5)
        monkeypatch.setattr(decontamination, "INDEX_WORDS", rng.choice([7, 50, 1 << 21]))
        got = decontamination.Phrases(items, window).hits(texts)
        spread = [(n, sorted({k for s in spans for k in range(s[0], s[1] + 1)}), found) for n, spans, found in got]
        assert spread == brute_hits(texts, items, window)


def test_benchmark_passages_are_cut_and_the_rest_stays(spark):
    passage = "The quick brown fox jumps over one very lazy dog today"
    docs = [
        (1, f"Before, {passage.upper()}! After.", 0),
        (2, "Nothing shared: émile.", 22),
        (3, None, None),
        (4, "", 0),
        (5, f"Ünï {passage} x {passage}", 9),
    ]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_chars int")
    items = spark.createDataFrame([(1, passage), (1, passage), (2, None), (None, "zz"), (3, "...")], "item_id long, text string")
    got = {r.doc_id: (r.text, r.n_chars) for r in decontamination.remove_benchmark(table, items).collect()}
    assert got == {1: ("Before, ! After.", 16), 2: (docs[1][1], 22), 3: (None, None), 4: ("", 0), 5: ("Ünï  x ", 7)}
    once = decontamination.find_benchmark(table, items).orderBy("doc_id").collect()
    assert decontamination.find_benchmark(table, items, items_at_once=2).orderBy("doc_id").collect() == once
    assert decontamination.remove_benchmark(table, items.limit(0)).count() == 5
    assert decontamination.find_benchmark(table.limit(0), items).count() == 0
