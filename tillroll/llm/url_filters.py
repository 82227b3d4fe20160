"""Allows or blocks web pages by host rules, and by links where no rule speaks.

A rule names a host with all its subdomains and the beginning of a path. Hosts that
no rule settles are judged by the company they keep: trust flows along links from
hosts with allowed pages, distrust flows back along links from hosts with blocked
ones, since a page answers for what it links to. Both are personalised PageRanks.
Each is taken as a share of the rank that the host would get if every page had the
seeds' standing, so it lies between 0 and 1 and large hosts are judged like small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import shared_dir

#: Part of a host's rank that it passes on over links, and how often: what remains to be moved is then below 3%.
DAMPING, STEPS = 0.85, 22
#: A host is blocked if at least this share of its distrust rank comes from blocked pages, and more than its trust.
LEAST_DISTRUST = 0.5
#: Steps between checkpoints.
SAVED_STEPS = 6

#: An absolute or host-relative address that a page links to.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case (A to Z only); empty without ``://``."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), letters, letters.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    ``rules`` are pairs of a verdict and a host with the beginning of a path, such as
    ``("block", "example.org/shop/")``.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def page_links(pages: DataFrame) -> DataFrame:
    """Links (``from_host``, ``to_host``, ``n``) between different hosts in pages (``url``, ``html``)."""
    links = pages.select(host_of(F.col("url")).alias("from_host"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
    # An address without a scheme takes the page's own.
    to_host = host_of(F.regexp_replace("link", "^//", "http://"))
    return count_links(links.select("from_host", to_host.alias("to_host"), F.lit(1).cast("long").alias("n")))


def count_links(links: DataFrame) -> DataFrame:
    """Adds up repeated links, and leaves out those within a host or without one."""
    return links.where("from_host != to_host and from_host != '' and to_host != ''").groupBy("from_host", "to_host").agg(F.sum("n").alias("n"))


def host_standing(hosts: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` (0 to 1) of every host that is named or linked.

    ``hosts`` has one row per ``host`` with its ``n_pages`` and how many of them
    rules allow (``n_allowed``) and block (``n_blocked``); ``links`` is the result of
    ``page_links``. A host without pages or links from any seed stands at 0.
    """
    shared_dir(hosts.sparkSession)
    # Ranks in both directions move together: "with" the links for trust, "against" them for distrust.
    edges = links.select(F.lit("with").alias("way"), F.col("from_host").alias("host"), F.col("to_host").alias("next"), "n").union(
        links.select(F.lit("against"), "to_host", "from_host", "n"))
    out = edges.groupBy("way", "host").agg(F.sum("n").alias("all"))
    edges = edges.join(out, ["way", "host"]).select("way", "host", "next", (DAMPING * F.col("n") / F.col("all")).alias("part")).checkpoint()
    starts = [hosts.select(F.lit(way).alias("way"), "host", F.col(seeds).cast("double").alias("seeded"), F.col("n_pages").cast("double").alias("usual"))
              for way, seeds in (("with", "n_allowed"), ("against", "n_blocked"))]
    start = reduce(DataFrame.union, starts).checkpoint()
    ranks = start
    for step in range(1, STEPS + 1):
        moved = ranks.join(edges, ["way", "host"]).select("way", F.col("next").alias("host"), (F.col("seeded") * F.col("part")).alias("seeded"), (F.col("usual") * F.col("part")).alias("usual"))
        ranks = start.union(moved).groupBy("way", "host").agg(F.sum("seeded").alias("seeded"), F.sum("usual").alias("usual"))
        if step % SAVED_STEPS == 0:
            ranks = ranks.checkpoint()
    share = F.when(F.col("usual") > 0, F.col("seeded") / F.col("usual")).otherwise(0.0)
    shares = [F.coalesce(F.max(F.when(F.col("way") == way, share)), F.lit(0.0)).alias(name) for way, name in (("with", "trust"), ("against", "distrust"))]
    return ranks.groupBy("host").agg(*shares)


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Whether each page (``page_id``, ``url``) is allowed: by the longest rule that fits, else by its host's links.

    Returns one row per row: ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` (``allow`` or ``block``), and the host's ``trust`` and
    ``distrust``. A null url, or one without ``://``, has an empty host and path, no
    links, and is allowed.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("found"))
    hosts = judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("n_pages"), *(F.count_if(F.col("found.verdict") == v).alias(n) for v, n in (("allow", "n_allowed"), ("block", "n_blocked"))))
    # Saved, so that Spark knows its size when it joins: a few rows are broadcast, many are not.
    standing = host_standing(hosts.checkpoint(), links).checkpoint()
    by_links = F.when((F.col("distrust") >= LEAST_DISTRUST) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return judged.join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
