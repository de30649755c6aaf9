"""MinHash groups, the Merkle manifest and collocations against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm import collocations, manifest, minhash
from meterlake.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else "en", "site", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


# MinHash groups ---------------------------------------------------------------


def _groups_by_hand(docs):
    sets = []
    for _, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size = min(5, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    holders, near = {}, {i: {i} for i in range(len(docs))}
    for i, found in enumerate(sets):
        for shingle in found:
            holders.setdefault(shingle, []).append(i)
    for i, found in enumerate(sets):
        for j, both in Counter(j for s in found for j in holders[s] if j > i).items():
            if both * 100 >= (len(found) + len(sets[j]) - both) * 85:
                near[i].add(j), near[j].add(i)
    lowest = [d for d, _ in docs]
    changed = True
    while changed:
        changed = False
        for i in near:
            low = min(lowest[j] for j in near[i])
            changed, lowest[i] = changed or low < lowest[i], low
    return sorted((d, len(s), low) for (d, _), s, low in zip(docs, sets, lowest))


def test_minhash_groups_of_edited_copies(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = []
    for _ in range(12):
        original = [word() for _ in range(150)]
        for edits in [0, 0, 1, 1, 2, 2, 2, 3, 3, 4, 5, 8]:
            copy = list(original)
            for place in rng.sample(range(150), edits):
                copy[place] = word().upper()
            texts.append(" ".join(copy))
    texts += ["", None, " \n ", "one two", "one  TWO", "one two three four five six", "é", "É"]
    want = _groups_by_hand(list(enumerate(texts)))
    assert len({low for _, _, low in want}) < len(texts) - 50
    found = minhash.minhash_groups(_documents(spark, texts).withColumn("component_id", F.lit("old")).repartition(5))
    assert _rows(found) == sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_minhash_groups_of_all_documents(spark, folder, request):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").select("doc_id", "text")
    assert _rows(minhash.minhash_groups(docs)) == sorted(_groups_by_hand([tuple(r) for r in docs.collect()]), key=repr)


def test_minhash_groups_of_nothing(spark):
    assert minhash.minhash_groups(_documents(spark, ["a"]).where("false")).collect() == []


# Merkle manifest ----------------------------------------------------------------


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, lower=False):
    text = row.text and re.sub("[A-Z]", lambda m: m[0].lower(), row.text) if lower else row.text
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return _digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def _tree(nodes):
    """Root, and for each node what stands left and right of it on every level."""
    paths, at, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append(("".join(level[run:i]), "".join(level[i + 1 : run + 8])))
        level = [_digest("".join(level[i : i + 8])) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def _manifest_by_hand(rows):
    langs = sorted({r.lang for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    members = {lang: sorted((r for r in rows if r.lang == lang), key=lambda r: (r.doc_id, _leaf(r))) for lang in langs}
    trees = {lang: _tree([_leaf(r) for r in members[lang]]) for lang in langs}
    root, above = _tree([trees[lang][0] for lang in langs])
    for lang, upper in zip(langs, above):
        for row, path in zip(members[lang], trees[lang][1]):
            path = path + upper
            folded = _leaf(row, lower=zlib.crc32(str(row.doc_id).encode()) % 3 == 0)
            for left, right in path:
                folded = _digest(left + folded + right)
            proof = _digest("".join(left + right for left, right in path))
            yield row.doc_id, _leaf(row), trees[lang][0], root, proof, folded, folded == root


def _write(df, folder):
    df.write.parquet(f"{folder}/documents.parquet")
    return folder


def test_manifest_of_many_sizes(spark, scratch):
    sizes = {None: 1, "a": 8, "b": 9, "c": 64, "d": 65, "e": 512, "é": 513, "f": 1100, "g": 2, "h": 7}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    random.Random(3).shuffle(langs)
    texts = [None if i % 50 == 7 else "" if i % 50 == 8 else f"Text {i} é" if i % 2 else f"text {i}" for i in range(len(langs))]
    docs = _documents(spark, texts, langs).repartition(7)
    want = list(_manifest_by_hand(docs.collect()))
    assert {v for *_, v in want} == {True, False}
    assert _rows(manifest.run_manifest(spark, _write(docs, scratch))) == sorted(want, key=repr)


def test_manifest_with_repeated_rows_and_nulls(spark, odd_dir):
    want = list(_manifest_by_hand(read_table(spark, odd_dir, "documents").collect()))
    assert _rows(manifest.run_manifest(spark, odd_dir)) == sorted(want, key=repr)


def test_manifest_of_nothing_and_of_one(spark):
    docs = _documents(spark, ["One"])
    assert manifest.manifest(docs.where("false")).collect() == []
    (only,) = manifest.manifest(docs.withColumns({"place": F.lit(1), "digest": F.lit("x")})).collect()
    assert only.leaf == only.subroot == only.root == _leaf(docs.first()) and only.siblings == []


# Collocations ---------------------------------------------------------------------


def _collocations_by_hand(docs, least, top):
    counts, words_of = {}, Counter()
    for text, lang in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        n, rows = words_of[lang], []
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for phrase, a in candidates.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    part = phrase[i : i + size]
                    inside[part] = max(inside[part], a)
        for phrase, a in candidates.items():
            if inside[phrase] < a:
                score, _, left, right = min(
                    (1000 * a * n // (found[phrase[:k]] * found[phrase[k:]]), k, found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))
                )
                rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, n, -score


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
@pytest.mark.parametrize("least, top", [(5, 50), (20, 2000)])
def test_collocations_of_all_documents(spark, folder, least, top, request):
    docs = read_table(spark, request.getfixturevalue(folder), "documents").select("text", "lang")
    want = list(_collocations_by_hand([tuple(r) for r in docs.collect()], least, top))
    assert want
    assert _rows(collocations.collocations(docs, least=least, top=top)) == sorted(want, key=repr)


def test_collocations_count_overlaps_and_odd_words(spark):
    texts = ["a a a a a", "\x01b \x1cc\td, \x01b \x1cc\td", "É Ö; É Ö", None, ""] * 3
    docs = _documents(spark, texts, [None, "en", "en", "fr", "fr"] * 3)
    want = list(_collocations_by_hand([(r.text, r.lang) for r in docs.collect()], 3, 10))
    assert _rows(collocations.collocations(docs, least=3, top=10)) == sorted(want, key=repr)
    assert collocations.collocations(docs.where("false")).collect() == []


def test_phrases_with_one_fingerprint_are_counted_apart():
    runs = collocations.WordRuns()
    for text in ["a b, a b, c d", "c d, a b"]:
        runs.add(text, "en")
    runs.close()
    runs.prefix[:] = 0  # every fingerprint collides
    everything = collocations.np.full(1 << (collocations.FILTER_BITS - 6), (1 << 64) - 1, "u8")
    assert sorted(runs.phrases(2, everything)) == [("en", 2, "a b", 3), ("en", 2, "c d", 2)]


def test_fingerprints_take_little_memory_per_word():
    runs = collocations.WordRuns()
    for n in range(2_000):
        runs.add(" ".join(f"w{(n * i) % 97}" for i in range(100)), "en")
    everything = collocations.np.full(1 << (collocations.FILTER_BITS - 6), (1 << 64) - 1, "u8")
    tracemalloc.start()
    runs.close()
    for length in range(1, 6):
        runs.runs(length, everything)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * runs.size
