import re

import pytest

from ratingsmith.llm import url_filter


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(url_filter.RULES, "verdict string, rule string")


def by_trying_all(url):
    """(host, path, rule, verdict or none) of a url, by trying every rule."""
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(rule), rule, verdict) for verdict, rule in url_filter.RULES
            if ("." + host).endswith("." + rule.split("/")[0]) and path.startswith(rule[rule.index("/"):])]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_hosts_paths_and_rules(spark, rules):
    urls = ["http://A.Example.COM/en/x?q#f", "https://www.example.com/en/1", "http://example.com/english", "http://x.net/es/a",
            "http://x.net/ES/a", "http://net/fr/", "http://x.com", "http://x.com?u=/en/", "http://com/", "http://notcom/",
            "a://b://c.com/d", "no url", "", None, "http:///path", "http://x.com/\nline", "http://é.com/É", "http://..com/", "://"]
    pages = spark.createDataFrame([(i, url, None, "x", "y") for i, url in enumerate([*urls, urls[0]])],
                                  "page_id long, url string, html string, rule string, host string")
    got = {row.page_id: row for row in url_filter.judge(pages, rules).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(urls):
        host, path, rule, verdict = by_trying_all(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or verdict is None, url


def test_trust_and_distrust_follow_links(spark, rules):
    link = '<a href="http://{}/x">x</a> <a HREF = //{}/y>again</a> <a href="/own">own</a>'
    pages = [("good.com", "friend.org"), ("friend.org", "second.org"), ("spam.net/es", "other.org"), ("farm.org", "spam.net"),
             ("mixed.org", "spam.net"), ("good.com", "mixed.org"), ("lonely.org", "lonely.org")]
    table = spark.createDataFrame([(i, f"http://{a}/", link.format(b, b)) for i, (a, b) in enumerate(pages)],
                                  "page_id long, url string, html string")
    got = {row.host: row for row in url_filter.judge(table, rules).collect()}
    # Two thirds of what links to spam.net would go to neither: each of its two sources gets half of 0.85 times its rank.
    assert got["farm.org"].distrust == pytest.approx(0.15 * 0.85 / 2)
    assert got["friend.org"].trust == pytest.approx(0.15 * 0.85 / 2)
    assert got["mixed.org"].trust == got["mixed.org"].distrust
    assert {h for h, row in got.items() if row.verdict == "block"} == {"spam.net"}


def test_ranks_equal_those_of_a_dense_matrix(spark):
    import numpy as np
    chooser = np.random.default_rng(5)
    n = np.where(chooser.random((12, 12)) < 0.3, chooser.integers(1, 9, (12, 12)), 0) * (1 - np.eye(12, dtype=int))
    links = spark.createDataFrame([(f"h{a}", f"h{b}", int(n[a, b])) for a, b in zip(*np.nonzero(n))],
                                  "source string, target string, n long")
    seeds = spark.createDataFrame([("trust", "h0"), ("trust", "h3"), ("distrust", "h7")], "kind string, host string")
    got = {(row.kind, row.host): row["rank"] for row in url_filter.spread(seeds, links).collect()}
    for kind, flow, start in [("trust", n, [0, 3]), ("distrust", n.T, [7])]:
        moves = 0.85 * flow / np.maximum(flow.sum(1, keepdims=True), 1)
        seed = np.zeros(12)
        seed[start] = 0.15
        ranks = np.linalg.solve(np.eye(12) - moves.T, seed)
        for host in range(12):
            assert got.get((kind, f"h{host}"), 0) == pytest.approx(ranks[host], abs=0.01)


def test_no_pages(spark, rules):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge(none, rules).collect() == []
