"""Host, path and rule of odd URLs, smoothed chances against a plain version, and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlake.llm import url_filter
from crashlake.llm.url_filter import UrlRule

RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "a.org/x"), UrlRule("allow", "org/")]


# Made up for the test.
@pytest.mark.parametrize("url, host, path, rule", [
    (None, "", "", None),
    ("example.net/en/1", "", "", None),
    ("https://Example.NET/en/1?q=/x#y", "example.net", "/en/1", "example.net/en/"),
    ("http://www.example.net/EN/1", "www.example.net", "/EN/1", "net/"),
    ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/"),
    ("http://x.net", "x.net", "", None),
    ("http://x.net?a=/b", "x.net", "", None),
    ("http://internet/", "internet", "/", None),
    ("http://b.a.org/xyz", "b.a.org", "/xyz", "a.org/x"),
    ("http://b.a.org/y://z", "b.a.org", "/y://z", "org/"),
    ("x://É.org/\nb", "É.org", "/\nb", "org/"),
    ("://", "", "", None),
])
def test_url_parts_and_rules(spark, url, host, path, rule):
    parts = url_filter.split_url(F.col("url"))
    row = spark.createDataFrame([(url,)], "url string").select(*parts, url_filter.match_rules(*parts, RULES)["rule"]).first()
    assert tuple(row) == (host, path, rule)


def test_ratios_equal_plain_counts(spark):
    counts = {"abcd": (3, 0), "xbcd": (1, 2), "abce": (0, 4), "zzzz": (0, 0), "bcda": (5, 1)}
    rows = [(g, a, r) for g, (a, r) in counts.items()]

    def chance(gram: str, which: int, size: int) -> float:
        if size == 0:
            return url_filter.UNSEEN
        by_end, by_context = Counter(), Counter()
        for g, n in counts.items():
            by_end[g[-size:]] += n[which]
            by_context[g[-size:-1]] += n[which]
        end = gram[-size:]
        return (by_end[end] + url_filter.TRUST * chance(gram, which, size - 1)) / (by_context[end[:-1]] + url_filter.TRUST)

    found = url_filter.gram_ratios(spark.createDataFrame(rows, "gram string, accepted long, rejected long")).collect()
    assert len(found) == len(counts)
    for r in found:
        assert r.ratio == pytest.approx(math.log(chance(r.gram, 0, 4) / chance(r.gram, 1, 4)))


def test_models_tell_unlabelled_urls_apart(spark):
    # Made up for the test: the same words under hosts that rules judge and under one that they don't.
    words = {"allow": ["garden", "museum", "library"], "block": ["casino", "jackpot", "pills"]}
    rows = [
        (f"http://{word}{i}.{'good' if verdict == 'allow' else 'bad'}.test/{word}/{i}", None)
        for verdict, some in words.items() for word in some for i in range(60)
    ]
    rows += [(f"http://{word}.other.test/{word}/{i}", verdict) for verdict, some in words.items() for word in some for i in range(5)]
    pages = spark.createDataFrame(rows, "url string, expected string").withColumn("host", F.lit(1))
    judged = url_filter.filter_urls(pages, [UrlRule("allow", "good.test/"), UrlRule("block", "bad.test/")])
    assert judged.count() == len(rows)
    unruled = judged.where("expected IS NOT NULL").collect()
    assert all(r.rule is None for r in unruled)
    assert sum(r.verdict == r.expected for r in unruled) >= 0.9 * len(unruled)


def test_queries_and_urls_without_scheme_are_judged(spark):
    # Made up for the test: only what follows the path tells these URLs apart.
    words = {"allow": ["garden", "museum", "library"], "block": ["casino", "jackpot", "pills"]}
    sites = {"allow": "good.test", "block": "bad.test"}
    rows = [(f"http://{sites[v]}/page?q={word}{i}", None) for v, some in words.items() for word in some for i in range(60)]
    rows += [(f"{start}other.test/page{mark}{word}{i}", v) for v, some in words.items() for word in some for i in range(5)
             for start, mark in (("http://", "?q="), ("http://", "#q="), ("", "?q="))]
    judged = url_filter.filter_urls(
        spark.createDataFrame(rows, "url string, expected string"), [UrlRule("allow", "good.test/"), UrlRule("block", "bad.test/")]
    )
    unruled = judged.where("expected IS NOT NULL").collect()
    assert all(r.score is not None for r in unruled)
    assert sum(r.verdict == r.expected for r in unruled) >= 0.9 * len(unruled)


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([("http://a.b/",), (None,), (None,)], "url string")
    assert [r.verdict for r in url_filter.filter_urls(pages, RULES).collect()] == ["allow"] * 3
    assert url_filter.filter_urls(pages.limit(0), RULES).collect() == []


def test_grams_of_any_text(spark):
    texts = ["", "a", "http://x.org/a b", "é漢😀\n😀", "ab" * 60_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", url_filter._grams(F.col("text")).alias("grams"))
    for text, grams in rows.collect():
        padded = "\x02\x02\x02" + text + "\x03"
        assert grams == [padded[k : k + 4] for k in range(len(text) + 1)]
