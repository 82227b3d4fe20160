"""Address rules against plain string handling, and host ranks against plain matrices."""

import re

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.url_filters import DAMPING, STEPS, host_of, host_standing, judge_urls, matching_rule, page_links, path_of

RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
URLS = [None, "", "no scheme", "http://a.net", "http://a.net/", "HTTP://WWW.Example.NET/en/x?q=/de/", "http://example.net/En/", "https://notexample.com/de/", "https://example.com/de/#top",
        "https://x.example.com/de", "ftp://é.ORG/fr/é?x://y", "://org/fr/", "http://org?/fr/", "http://planet/en/", "a\nb://net/x"]


def plain(url):
    if "://" not in (url or ""):
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(r), r) for _, r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/"):])]
    return host, path, max(fits)[1] if fits else None


def test_hosts_paths_and_rules(spark):
    urls = spark.createDataFrame([(u,) for u in URLS], "url string")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = urls.select("url", host, path, matching_rule(host, path, RULES)["rule"]).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {u: plain(u) for u in URLS}


def test_links_between_hosts_are_counted(spark):
    html = """<a href="http://B.com/x">1</a> <A class=k HREF='//b.com'>2</A> <a href=/own>3</a> <a href="https://a.com/">4</a> <link href="http://c.com/s.css"> <a href=http://d.com>5</a>"""
    pages = spark.createDataFrame([(1, "http://a.com/", html), (2, None, html), (3, "http://e.com", None)], "page_id long, url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == [("a.com", "b.com", 2), ("a.com", "d.com", 1)]


def test_standing_equals_ranks_by_matrix(spark):
    rng = np.random.default_rng(2)
    n = 12
    counts = rng.integers(0, 3, (n, n)) * (rng.random((n, n)) < 0.3)
    np.fill_diagonal(counts, 0)
    pages, good, bad = rng.integers(5, 9, n), rng.integers(0, 3, n), rng.integers(0, 3, n)
    hosts = spark.createDataFrame([(f"h{k}", int(pages[k]), int(good[k]), int(bad[k])) for k in range(n)], "host string, n_pages long, n_allowed long, n_blocked long")
    links = spark.createDataFrame([(f"h{i}", f"h{j}", int(counts[i, j])) for i in range(n) for j in range(n) if counts[i, j]], "from_host string, to_host string, n long")

    def share(moves, seeds):
        moves = DAMPING * moves / np.maximum(moves.sum(1, keepdims=True), 1)
        ranks = start = np.stack([seeds, pages]).astype(float)
        for _ in range(STEPS):
            ranks = start + ranks @ moves
        return ranks[0] / ranks[1]

    found = {r.host: (r.trust, r.distrust) for r in host_standing(hosts, links).collect()}
    expected = list(zip(share(counts, good), share(counts.T, bad)))
    assert np.allclose([found[f"h{k}"] for k in range(n)], expected)


def test_a_host_that_links_to_blocked_hosts_is_blocked_and_others_are_not(spark):
    urls = ["http://bad.net/", "http://farm.com/", "http://good.org/fr/", "http://fine.com/", "http://alone.com/", None]
    pages = spark.createDataFrame([*enumerate(urls), (1, urls[1])], "page_id long, url string")
    links = spark.createDataFrame([("farm.com", "bad.net", 9), ("bad.net", "fine.com", 5), ("good.org", "fine.com", 1)], "from_host string, to_host string, n long")
    # One blocked page isn't enough against the farm's own two; eleven are.
    found = judge_urls(pages.dropDuplicates(), links, RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {0: "block", 1: "allow", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    many = pages.union(spark.range(10, 20).select("id", F.lit("http://bad.net/")))
    found = judge_urls(many, links, RULES).collect()
    assert {r.page_id: r.verdict for r in found if r.page_id < 6} == {0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}
    assert len(found) == 17


def test_no_pages_give_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "from_host string, to_host string, n long"), RULES).collect() == []
