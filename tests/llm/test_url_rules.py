"""URL rules against a check of every rule on every URL."""

from __future__ import annotations

import itertools

import pytest

from ordersight.llm.url_rules import judge

RULES = "host string, path string, verdict string"


def expected(url: str | None, rules: list[tuple], default: str) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = next((i for i, c in enumerate(rest) if c in "/?#"), len(rest))
    host, tail = "".join(c.lower() if c.isascii() else c for c in rest[:cut]), rest[cut:]
    path = tail[: next((i for i, c in enumerate(tail) if c in "?#"), len(tail))]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or (h and host.endswith("." + h))) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, default))
    return host, path, best[2], best[3]


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("many_ranges")
def test_longest_fitting_rule_decides(spark):
    hosts = ["com", "a.com", "b.a.com", "ba.com", "a-b.com", "c.b.a.com", "org", "A.Com", ""]
    paths = ["", "/", "/x", "/x/", "/x/y/z", "/X/", "//", "/é/"]
    urls = [f"http://{h}{p}{q}" for h, p, q in itertools.product(hosts, paths, ["", "?u=http://org/x", "#/x"])]
    urls += [None, "", "a.com/x", "://a.com/x/", "http://a.com:80/x/", "http://" + "a." * 3000 + "com/x/", "http://a.com/x/" + "y" * 100_000, "x\ny://a.com/x/1"]
    urls += ["http://a.com/x/hot"] * 500  # one page that makes up most rows
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x", "allow"), ("a.com", "/x/y", "allow"), ("org", "", "block"), ("", "/x", "block"), ("com", "/x/y/z", "block")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        assert got[i] == expected(url, rules, "allow"), url


def test_equal_rules_no_rules_and_other_columns(spark):
    pages = spark.createDataFrame([("http://a.com/x", "old", 7)] * 2, "url string, rule string, key int")
    twice = spark.createDataFrame([("A.com", None, "allow"), ("a.com", "", "block")], RULES)
    rows = judge(pages, twice).collect()
    assert [(r.key, r.rule, r.verdict) for r in rows] == [(7, "a.com", "block")] * 2
    none = judge(pages, twice.limit(0), default="block").collect()
    assert [(r.rule, r.verdict) for r in none] == [(None, "block")] * 2
    assert judge(pages.limit(0), twice).count() == 0
