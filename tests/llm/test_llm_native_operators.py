"""Sharding, fingerprints, pseudonyms, URL rules and boilerplate lines against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterlake.llm import boilerplate, fingerprints, pseudonyms, sharding, url_filter


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = ["same"] * 300 + [f"pair {i // 2}" for i in range(200)] + [f"alone {i}" for i in range(400)] + [None, "", None]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "x", "s"), (5, "same", "s"), (5, "same", "s")]
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string, shard string")).collect()
    sizes = Counter(r.shard for r in got)
    assert sorted(Counter(r.doc_id for r in got).items(), key=str) == sorted(Counter(r[0] for r in rows).items(), key=str)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    slots = defaultdict(set)
    for r in got:
        slots[r.shard].add(r.slot)
    assert all(slots[s] == set(range(n)) for s, n in sizes.items())
    pairs = defaultdict(set)
    for r in got:
        if r.doc_id is not None and 300 <= r.doc_id < 500:
            pairs[r.doc_id // 2].add(r.shard)
    assert sum(len(p) == 1 for p in pairs.values()) >= 95
    assert {r.size for r in got if r.doc_id in (900, 901, 902)} == {1}


def test_groups_that_fit_stay_whole(spark):
    all_in_fours = [f"four {i // 4}" for i in range(1600)]
    two_large = ["large a"] * 120 + ["large b"] * 120 + [f"pair {i // 2}" for i in range(1200)] + [f"alone {i}" for i in range(160)]
    for texts in (all_in_fours, two_large):
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        shards = defaultdict(set)
        sizes = Counter()
        for r in sharding.shard_documents(table).collect():
            shards[texts[r.doc_id]].add(r.shard)
            sizes[r.shard] += 1
        assert set(sizes.values()) == {200} and all(len(s) == 1 for s in shards.values())


def test_labels_gather_a_large_group_in_its_seeds_shard(spark):
    members = [(g * 10_000 + i, g, 0, i, g) for g in (0, 1) for i in range(5000)]
    table = spark.createDataFrame(members, "node long, first long, low long, place long, home int")
    nodes, links = sharding.seeds_and_links(table, 4)
    before = {r.node: r.shard for r in nodes.collect()}
    degree = Counter(n for r in links.collect() for n in r)
    assert links.count() == 9998 and max(degree.values()) <= sharding.FOLLOWERS + 1
    after = {r.node: r.shard for r in sharding.propagate_labels(nodes, links, [5000] * 4).collect()}
    assert all(after[node] == home for node, _, _, _, home in members)
    assert sum(before[n] != after[n] for n in after) > 7000


def test_labels_keep_to_quotas_and_follow_the_majority(spark):
    seeds = [(i, i % 2, True) for i in range(3)]
    waiting = [(i, 3, False) for i in range(10, 410)] + [(500, 3, False)]
    nodes = spark.createDataFrame(seeds + waiting, "node long, shard int, settled boolean")
    links = spark.createDataFrame([(i, s) for i in range(10, 410) for s in range(3)], "a long, b long")
    got = sharding.propagate_labels(nodes, links, [102, 400, 0, 0]).collect()
    assert {r.shard for r in got if r.node >= 10 and r.settled} == {0}  # two of the three seeds are there
    assert 80 <= sum(r.settled and r.shard == 0 for r in got) <= 102
    assert [(r.shard, r.settled) for r in got if r.node == 500] == [(3, False)]


def test_groups_are_placed_once_and_rarely_split():
    rng = random.Random(6)
    for _ in range(300):
        counts = {rng.randint(2, rng.choice((6, 200))): rng.randint(1, 60) for _ in range(rng.randint(1, 6))}
        total = sum(size * n for size, n in counts.items()) + rng.randint(0, 50)
        room = [total // 8 + (s < total % 8) for s in range(8)]
        whole, pieces = sharding.place_groups(counts, room)
        members = Counter((size, i) for size, low, high, _ in whole for i in range(low, high) for _ in range(size))
        members.update((size, i) for size, i, low, high, _ in pieces for _ in range(low, high))
        assert members == {(size, i): size for size, n in counts.items() for i in range(n)}
        used = Counter()
        for size, low, high, shard in whole:
            used[shard] += size * (high - low)
        for _, _, low, high, shard in pieces:
            used[shard] += high - low
        assert all(used[s] <= room[s] for s in range(8)) and len({p[:2] for p in pieces}) < 8


def test_sharding_of_few_or_no_rows(spark):
    schema = "doc_id long, text string"
    assert sharding.shard_documents(spark.createDataFrame([], schema)).count() == 0
    few = sharding.shard_documents(spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], schema)).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}


def test_numbers_have_no_gaps_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(sharding, "NUMBERED_AT_ONCE", 50)
    rows = spark.range(1000).select(F.col("id").alias("node"), (F.col("id") % 3).alias("shard"))
    got = defaultdict(list)
    for r in sharding.number_rows(rows, "shard", "node", 1000).collect():
        got[r.shard].append(r.number)
    assert {s: sorted(n) == list(range(len(n))) for s, n in got.items()} == {0: True, 1: True, 2: True}


def test_fingerprints_are_signs_of_weighted_votes(spark):
    texts = [None, "", "one", "a bb  ccc a bb\nccc", "x " * 3000 + "y", "the same text", "the same text"]
    table = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id int, text string")
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(table, ["doc_id"]).collect()}
    terms = [(i, a, b) for i, t in enumerate(texts) for w in [(t or "").split()] for a, b in zip(w, w[1:] + [None])]
    hashed = spark.createDataFrame(terms, "i int, a string, b string").select("*", F.xxhash64("a", "b").alias("h")).collect()
    votes = {i: [0] * 64 for i in range(len(texts))}
    for r in hashed:
        weight = len(r.a) + len(r.b or "")
        for bit in range(64):
            votes[r.i][bit] += weight if r.h >> bit & 1 else -weight
    want = {i: sum(1 << b for b in range(64) if v[b] > 0) for i, v in votes.items()}
    assert {i: f & (1 << 64) - 1 for i, f in got.items()} == want
    assert fingerprints.fingerprints(table.limit(0), ["doc_id"]).count() == 0


def test_block_tables_find_every_pair_once(spark):
    rng = random.Random(5)
    for radius in (0, 1, 3):
        values = {0, -1, -(1 << 63)}
        for _ in range(30):
            base = rng.getrandbits(64)
            near = {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(5)}
            values |= {v - (1 << 64) if v >> 63 else v for v in near}
        table = spark.createDataFrame([(v,) for v in values] + [(None,)], "fingerprint long")
        want = sorted((a, b) for a in values for b in values if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= radius)
        assert sorted(map(tuple, fingerprints.within_radius(table, radius).collect())) == want


# The personal data below is made up for the test.
CARD, PHONE, IP, SSN, DAY, MAIL = "4539578763621486", "+1 (269) 555-3296", "70.123.182.155", "219-09-9999", "1987-02-28", "ann.lee@mail5.example.com"


def luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def replaced(spark, texts, key="k"):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, replaced string")
    rows = pseudonyms.replace_personal_data(table, key).orderBy("doc_id").collect()
    return [(r.text, r.replaced) for r in rows]


def test_pseudonyms_keep_form_and_link_equal_values(spark):
    text = f"Call {PHONE} or {CARD}, {IP}. {SSN}; {DAY}: <{MAIL}>!"
    (one, n), (two, _), (other, _) = [*replaced(spark, [text, f"again {CARD} {PHONE}"]), *replaced(spark, [text], "other key")]
    assert n == 6 and not any(v in one for v in (CARD, PHONE, IP, SSN, DAY, MAIL)) and one != other
    shape = r"Call (\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}) or (4\d{15}), (\d+\.\d+\.\d+\.\d+)\. (\d{3}-\d\d-\d{4}); ((?:19|20)\d\d-\d\d-\d\d): <u[0-9a-f]{16}@mail\.invalid>!"
    found = re.fullmatch(shape, one)
    assert found and luhn(found[2]) and max(map(int, found[3].split("."))) < 256
    assert two == f"again {found[2]} {found[1]}"


def test_cards_in_groups_of_four_stay_linked_with_plain_ones(spark):
    spaced, dashed = (sign.join(CARD[i : i + 4] for i in range(0, 16, 4)) for sign in " -")
    ((text, n),) = replaced(spark, [f"{CARD}, {spaced}, {dashed}"])
    plain, with_spaces, with_dashes = text.split(", ")
    assert n == 3 and plain != CARD and with_spaces.replace(" ", "") == with_dashes.replace("-", "") == plain
    assert re.fullmatch(r"\d{4}( \d{4}){3}", with_spaces) and re.fullmatch(r"\d{4}(-\d{4}){3}", with_dashes)


def test_pseudonyms_need_a_key(spark):
    with pytest.raises(ValueError):
        replaced(spark, ["text"], "")


def test_phone_numbers_with_any_codes_get_pseudonyms(spark):
    numbers = ["+1 (017) 555-7713", "+1 (269) 155-0001", "(100) 099-0000", "199-200-1234", "+1 (269) 555-3296"]  # made up
    got = replaced(spark, numbers)
    assert all(n == 1 and text != number for (text, n), number in zip(got, numbers))
    low = lambda text: [code < "200" for code in re.findall(r"\d{3}", text.removeprefix("+1"))[:2]]
    assert [re.sub(r"\d", "0", t.removeprefix("+1")) for t, _ in got] == [re.sub(r"\d", "0", n.removeprefix("+1")) for n in numbers]
    assert [low(text) for text, _ in got] == [low(number) for number in numbers]


def test_values_that_fail_their_check_stay(spark):
    texts = [None, "", "no digits", "4539578763621487 1999-02-30 300.1.2.3 000-12-3456 v1.2.3 12 2024", "5.5.5.5.5"]
    assert replaced(spark, texts) == [(t, 0) for t in texts]
    assert replaced(spark, [f"{i} " * 2000 + PHONE for i in range(2)])[0][1] == 1


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(12 * 7).select(F.floor(F.col("id") / 7).alias("a"), (F.col("id") % 7).alias("b"))
    moved = pairs.select(pseudonyms.permute(F.col("a"), F.col("b"), 12, 7, "k", "f").alias("p")).select("p.*").collect()
    assert {tuple(r) for r in moved} == {(a, b) for a in range(12) for b in range(7)}


def brute_judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_rules_match_brute_force(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow"), ("net", "/x/y/", "block"), ("a.net", "/", "block")]
    urls = [None, "", "a.com/en/", "http://", "HTTP://W.A.com/en/1?x=/en/", "http://v.a.com/en/#a", "s://a.com", "s://a.com?/en/", "s://ba.com/en/b/c"]
    urls += ["s://a.net//x", "s://q.net/x/y/z/", "s://q.net/x/y", "s://net/x/y/", "s://É.com/é/://b.net/", "s://a.com/en", "s://a.com#f/", "s://a.com/" + "d/" * 300]
    table = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id int, url string, host string")
    got = url_filter.judge(table, spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string"))
    assert sorted(map(tuple, got.select("page_id", "host", "path", "rule", "verdict").collect())) == sorted((i, *brute_judge(u, rules)) for i, u in enumerate(urls * 2))
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_filter.judge(table, none).collect()} == {"allow"} and url_filter.judge(table.limit(0), none).count() == 0


def test_lines_of_many_sites_are_cut(spark):
    rng = random.Random(2)
    spread = {f"line spread over {n}": n for n in (1, 2, 8, 9, 10, 11, 12, 13, 14, 40)}
    docs = []
    for i in range(400):
        lines = [f"own text number {i} that nobody repeats at all, long enough to stay {i}"] * 2
        lines += [f"  {line}" for line, n in spread.items() if rng.random() < 0.5 or i < n]
        docs.append((i, "\n".join(lines[:1] + [line for line in lines[1:] if int(line.split()[-1]) > i % 40 or "own" in line]), f"s{i % 40}", 0))
    docs += [(1000, None, "s1", None), (1001, "", None, 0), (None, "line spread over 40\n" + "x" * 90, None, 0), (1002, "line spread over 40", "s2", 19)]
    sites = defaultdict(set)
    for _, text, site, _ in docs:
        for line in (text or "").split("\n"):
            sites[line.strip()].add(site or "")
    common = {line for line, found in sites.items() if len(found) >= 10 and line}
    assert 0 < len(common) < len(spread)
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long")
    got = {r.doc_id: r for r in boilerplate.remove_boilerplate(table).collect()}
    assert len(got) == len(docs)
    for i, text, _, _ in docs:
        kept = "\n".join(line for line in (text or "").split("\n") if line.strip() not in common)
        want = text if text is None else kept
        assert got[i].text == want, (i, text)
        assert got[i].lines_removed == 0 or got[i].n_chars == len(want)
    assert boilerplate.remove_boilerplate(table.limit(0)).count() == 0


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def test_lines_are_cut_whatever_their_share_but_reprints_stay(spark):
    rng = random.Random(3)
    passage, article = words(rng, 60), [words(rng, 30) for _ in range(8)]
    pages = [words(rng, 10) for _ in range(30)]
    docs = [(i, f"{own}\n{passage}", f"s{i % 15}") for i, own in enumerate(pages)]
    reprints = ["\n".join(article[: i % 8] + [f"{article[i % 8]} edited{i}"] + article[i % 8 + 1 :]) for i in range(30)]
    docs += [(100 + i, text if i % 2 else "\n".join(article), f"s{i % 15}") for i, text in enumerate(reprints)]
    docs += [(200, f"{passage}\n" + "\n".join(article), "s1"), (201, passage, "s2")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(table).collect()}
    assert [got[i] for i in range(30)] == pages
    assert all(got[i] == text for i, text, _ in docs if 100 <= i < 200)
    assert got[200] == "\n".join(article) and got[201] == ""


def test_passages_on_few_sites_are_cut_beside_a_hot_site(spark):
    rng = random.Random(4)
    passages = {n: words(rng, 55) for n in range(1, 10)}
    docs = []
    for n, passage in passages.items():
        docs += [(f"{words(rng, 80)}\n{passage}\nshort {n}", f"s{i}" if i else "hot") for i in range(n) for _ in range(2)]
    docs += [(words(rng, 80), "hot") for _ in range(len(docs) // 2)]
    table = spark.createDataFrame([(i, *d) for i, d in enumerate(docs)], "doc_id long, text string, source string")
    left = "\n".join(r.text for r in boilerplate.remove_boilerplate(table).collect())
    assert [n for n, passage in passages.items() if passage in left] == [1, 2]
    assert all(f"short {n}" in left for n in passages)
