"""Reprinted articles, very long URLs and benchmark items without an id."""

from __future__ import annotations

import random

from meterlake.llm import boilerplate, decontamination, url_filter


def test_articles_with_one_rewritten_line_lose_nothing(spark):
    rng = random.Random(1)
    sentence = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(9))
    licence, rows = sentence(), []
    for _ in range(40):
        article = [sentence() for _ in range(12)]
        for site in range(4):
            copy = list(article)
            copy[rng.randrange(12)] = sentence()
            rows.append((len(rows), "\n".join(copy), f"site{site}"))
    for site in range(5):
        rows.append((len(rows), "\n".join([*(sentence() for _ in range(6)), licence]), f"site{site}"))
    found = boilerplate.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.lines_removed for r in found} == {i: int(i >= 160) for i, _, _ in rows}


def test_url_with_very_many_folders(spark):
    rules = [("a.com", "/x/", "block"), ("com", "/", "allow"), ("b.a.com", "/x/y", "allow"), ("a.com", "/x/y/z/", "allow")]
    urls = ["http://b.a.com/x/" + "q/" * 100_000, "http://b.a.com/x/y", "http://a.com/x/y", "http://a.com/x/y/z/", "http://a.com/x", "http://com", "http://a.com//x/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert [r.rule for r in sorted(found, key=lambda r: r.page_id)] == ["a.com/x/", "b.a.com/x/y", "a.com/x/", "a.com/x/y/z/", "com/", None, "com/"]


def test_benchmark_items_without_an_id_are_searched_but_not_listed(spark):
    words = [f"word{i}" for i in range(12)]
    items = spark.createDataFrame([(None, " ".join(words)), (7, " ".join(words[::-1]))], "item_id long, text string")
    texts = [" ".join(words), " ".join(words + words[::-1])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.benchmark_hits for r in decontamination.find_benchmark(docs, items).collect()}
    assert found[0]["items"] == [] and found[0]["spans"][0]["last"] == 11
    assert found[1]["items"] == [7] and found[1]["spans"][0]["last"] == 23
