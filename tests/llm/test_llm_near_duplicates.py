"""SimHash groups against a brute-force version."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from meterlake.llm import near_duplicates as nd
from meterlake.llm.components import connected_components


def brute_simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                parent[max(root(a), root(b))] = min(root(a), root(b))
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_near_fingerprints_finds_every_pair(spark, max_bits):
    rng = random.Random(max_bits)
    values = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(40):
        base = rng.getrandbits(64)
        values |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 8))) for _ in range(5)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = nd.near_fingerprints(spark.createDataFrame([(v,) for v in signed] + [(None,)], "fingerprint long"), max_bits)
    want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= max_bits}
    assert {(min(r), max(r)) for r in map(tuple, got.collect())} == want and want or max_bits == 0


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "Zwei WÖRTER", "zwei wÖrter", "a\u00a0b c\x1cd", "one"]
    for _ in range(12):
        base = rng.choices(words, k=400)
        for _ in range(4):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(changed))
    rows = [(i * 7 % 101, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[9])  # a repeated row
    table = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = {i: brute_simhash(t) for i, t, _ in rows}
    want = groups(list(prints), lambda a, b: bin(prints[a] ^ prints[b]).count("1") <= 3)
    got = nd.near_duplicates(table).collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{prints[i]:016x}", want[i]) for i, _, _ in rows)
    kept = nd.first_of_each_group(table)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in prints if want[i] == i}


def test_empty_tables_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert nd.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = nd.near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "x y z"), (4, "a b c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 4), (4, 4)]


def test_long_texts_vote_in_parts(monkeypatch):
    text = " ".join(str(i % 977) for i in range(5000))
    whole = nd.simhash(text)
    monkeypatch.setattr(nd, "HASHES_AT_ONCE", 64)
    assert nd.simhash(text) == whole


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (None, 3), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
