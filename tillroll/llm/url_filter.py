"""URL filtering: allow and block rules, and for what they leave open, trust and distrust carried along links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import written

#: The target of a link that names a host.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first :// and the path, in lower case; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: source, target and the number of links. Relative links stay on their host."""
    target = F.explode(F.regexp_extract_all(html_col, F.lit(LINK), F.lit(1)))
    links = pages.select(url_host(F.col(url_col)).alias("source"), target.alias("link")).select(
        "source", url_host(F.concat(F.lit(":"), F.regexp_extract("link", "//.*", 0))).alias("target"))
    return links.where("source != target and source != '' and target != ''").groupBy("source", "target").agg(
        F.count("*").alias("links"))


def carried_along(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rest: float = 0.01) -> DataFrame:
    """Personalised PageRank: how much of the seeds' weight reaches each host.

    ``seeds`` has host and weight, ``links`` has source, target and links. In each round, a host passes ``damping`` of
    what it has just received to its targets, by their number of links. Rounds end when less than ``rest`` of all weight
    is on its way. What arrives at a host is summed before the shuffle, so a host that very many link to does no harm.
    """
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = written(links.join(out, "source").select("source", "target", (damping * F.col("links") / F.col("all"))
                                                      .alias("share")), "link-shares")
    moving, total = written(seeds.select("host", F.col("weight").cast("double").alias("weight")), "weights"), None
    rounds = [moving]
    while True:
        weight = moving.agg(F.sum("weight")).first()[0] or 0.0
        total = weight if total is None else total
        if weight <= rest * total:
            break
        moving = written(moving.join(shares, moving.host == shares.source).groupBy(F.col("target").alias("host")).agg(
            F.sum(F.col("weight") * F.col("share")).alias("weight")), "weights")
        rounds.append(moving)
    return reduce(DataFrame.union, rounds).groupBy("host").agg(F.sum("weight").alias("weight"))


def _fits(host: Column, path: Column, rule: str) -> Column:
    """Whether a rule ``host/path`` covers a URL: its host or a subdomain of it, and a path that begins like the rule's."""
    name, slash, rest = rule.partition("/")
    return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


def judge_urls(pages: DataFrame, allow: list[str], block: list[str], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", least_share: float = 0.25) -> DataFrame:
    """Allow or block each page by its URL.

    Rules are given as ``host/path``, and the longest that fits decides. Pages that no rule fits are judged by their
    host. Each page that a rule allows gives its host trust, which links carry on to the hosts they lead to. Each page
    that a rule blocks gives its host distrust, which is carried against the links, to the hosts that lead there. A
    host is blocked if it has more distrust than trust, and at least as much as ``least_share`` of its pages.

    Returns ``id_col``, host, path, rule and verdict for each row. A null URL, or one without ://, has neither host
    nor path and is allowed. Null pages have no links; repeated rows count one by one.
    """
    host, path = F.col("host"), F.col("path")
    rules = sorted([*allow, *block], key=len, reverse=True)
    rule = F.coalesce(*[F.when(_fits(host, path, r), r) for r in rules], F.lit(None).cast("string"))
    judged = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"),
                          url_path(F.col(url_col)).alias("path")).withColumn("rule", rule).withColumn(
        "verdict", F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block"))
    hosts = written(judged.where("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allowed"),
        F.count_if(F.col("verdict") == "block").alias("blocked")), "hosts")
    links = written(host_links(pages, url_col, html_col), "host-links")
    trust = carried_along(hosts.where("allowed > 0").select("host", F.col("allowed").alias("weight")), links)
    distrust = carried_along(hosts.where("blocked > 0").select("host", F.col("blocked").alias("weight")),
                             links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links"))
    bad = written(
        hosts.join(distrust.withColumnRenamed("weight", "distrust"), "host")
        .join(trust.withColumnRenamed("weight", "trust"), "host", "left")
        .where((F.col("distrust") > F.coalesce("trust", F.lit(0.0))) & (F.col("distrust") >= least_share * F.col("pages")))
        .select("host", F.lit("block").alias("by_links")), "distrusted-hosts")
    return judged.join(bad, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule",
        F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict"))
