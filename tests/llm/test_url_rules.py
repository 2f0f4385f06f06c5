"""URL rules: a plain matcher, exact membership over the corpus, long rule lists."""

from __future__ import annotations

import random

import pytest

from snapline.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"), ("b.net", "/x", "allow")]
ODD = [None, "", "no scheme", "http://", "http:///path", "HTTP://WWW.Example.COM/en/1", "http://example.com", "http://example.com?q=/en/",
       "a://b.net/xyz#/es/", "http://É.net/es/#x", "x://a://net/es/", "http://notnet/es/", "http://..net/fr/a"]


def plain(url):
    rest = (url or "").partition("://")[2]
    cut = min([i for i in (rest.find(c) for c in "/?#") if i >= 0], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    tail = rest[cut:]
    path = tail[:min([i for i in (tail.find(c) for c in "?#") if i >= 0], default=len(tail))]
    fits = [(len(h) + len(p), len(h), h + p, v) for h, p, v in RULES if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("most_listed", [1000, 0], ids=["filters", "join"])
def test_rules_equal_a_plain_matcher(spark, most_listed):
    rng = random.Random(1)
    hosts = ["www.example.com", "example.com", "m.a.net", "b.net", "x.b.net", "org", "q.org", "notexample.com"]
    urls = ODD + [f"http://{rng.choice(hosts)}/{rng.choice(['en', 'es', 'fr', 'x'])}/{i}?a=b" for i in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumnRenamed("url", "URL")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(spark, pages, rules, url="URL", most_listed=most_listed).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id]), urls[r.page_id]


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(60_000).selectExpr("concat('k', id) key")
    listed = universe.where("crc32(key) % 50 = 0")
    cascade = url_rules.Cascade(spark, listed, universe, "test_keys")
    assert len(cascade.levels) > 1  # the first filter alone lets other keys through
    assert universe.where(cascade.holds(universe["key"])).exceptAll(listed).count() == 0
    assert listed.where(~cascade.holds(listed["key"])).count() == 0


def test_no_rules_and_no_pages(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.com/x")], "page_id bigint, url string")
    assert [tuple(r) for r in url_rules.judge_urls(spark, pages, rules).collect()] == [(1, "a.com", "/x", None, "allow")]
    assert url_rules.judge_urls(spark, pages.limit(0), rules).count() == 0
