"""Judging web pages by url rules and by trust that spreads over host links.

A rule names a host and the start of a path. Pages that no rule fits get the
verdict of their host. Trust flows from hosts that the rules mostly allow along
links to the hosts they link to; distrust flows from hosts that the rules mostly
block against the links, to the hosts that link to them. Both are personalised
PageRanks, computed with joins over the edge table. A host is blocked when its
distrust passes a threshold and exceeds its trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.sources.tables import cut_lineage

DAMPING = 0.85
# A host's distrust counts from this score on; a seed is given 1 - DAMPING, 0.15.
LEAST_DISTRUST = 0.05
# Scores are settled when all hosts together would gain no more than this.
TOLERANCE = 1e-4
# Parts into which every host's pages are split when its verdict is looked up.
HOST_PARTS = 32


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: str | Column) -> Column:
    """Lower-cased text between ``://`` and the next ``/``, ``?``, ``#`` or the end; empty without ``://`` or url."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), capitals, capitals.lower())


def url_path(url: str | Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: str, path: str, rules: list[Rule], field: str) -> Column:
    """``field`` (``name`` or ``verdict``) of the longest rule that fits, else null.

    A rule fits its host and every subdomain where the path starts with the
    rule's. Between rules of equal length the one with the longer host wins.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((F.col(host) == rule.host) | F.col(host).endswith("." + rule.host)) & F.col(path).startswith(rule.path)
        chosen = F.when(fits, F.lit(getattr(rule, field))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``(source, target, weight)``: links between different hosts, with the share of the source's links."""
    found = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^/?#"'\s>]+)"""), F.lit(1))
    links = pages.select(F.col(host).alias("source"), F.explode(found).alias("url"))
    target = url_host(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url")))
    edges = links.select("source", target.alias("target")).where("source <> target and source <> '' and target <> ''")
    edges = edges.groupBy("source", "target").agg(F.count("*").alias("n"))
    total = edges.groupBy("source").agg(F.sum("n").alias("total"))
    return edges.join(total, "source").select("source", "target", (F.col("n") / F.col("total")).alias("weight"))


def personalised_pagerank(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``(host, score)`` of every host that rank from ``seeds(host)`` reaches over ``edges``.

    Each seed starts with ``1 - damping`` and is given it anew at every step, so
    scores only grow, and what they gain shrinks at least by ``damping`` a step. Steps
    go on until all further gains together are at most ``tolerance``.
    Only hosts with a score are joined, so the work follows the reached part of the graph.
    """
    start = seeds.select("host", F.lit(1 - damping).alias("score"))
    if edges.isEmpty():
        return start
    scores, before, gain = start, 0.0, float("inf")
    while gain * damping > tolerance * (1 - damping):
        passed = scores.join(edges, scores["host"] == edges["source"]).select(F.col("target").alias("host"), (damping * F.col("score") * F.col("weight")).alias("score"))
        scores = cut_lineage(start.union(passed).groupBy("host").agg(F.sum("score").alias("score")))
        total = scores.agg(F.sum("score")).first()[0] or 0.0
        before, gain = total, total - before
    return scores


def host_verdicts(judged: DataFrame, edges: DataFrame, least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """``(host, host_verdict)`` of blocked hosts, from pages with ``host`` and ``rule_verdict``.

    A host is a seed when rules of one verdict fit more than half of its pages.
    """
    share = lambda verdict: F.avg(F.when(F.col("rule_verdict") == verdict, 1).otherwise(0))
    hosts = cut_lineage(judged.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    edges = cut_lineage(edges)
    trust = personalised_pagerank(edges, hosts.where("allowed > 0.5"))
    # Against the links: what a host passes back is shared among those that link to it.
    back = edges.groupBy("target").agg(F.sum("weight").alias("total"))
    reverse = edges.join(back, "target").select(F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight"))
    distrust = personalised_pagerank(reverse, hosts.where("blocked > 0.5"))
    both = distrust.withColumnRenamed("score", "distrust").join(trust, "host", "left")
    bad = both.where((F.col("distrust") >= least_distrust) & (F.col("distrust") > F.coalesce("score", F.lit(0.0))))
    return bad.select("host", F.lit("block").alias("host_verdict"))


def judge_pages(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row per page.

    Pages with a null url or one without ``://`` have an empty host and path and
    are allowed, as are hosts about which nothing is known.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html).alias("html"))
    judged = rows.drop("html").withColumns({"rule": matching_rule("host", "path", rules, "name"), "rule_verdict": matching_rule("host", "path", rules, "verdict")})
    hosts = host_verdicts(judged, host_links(rows))
    hosts = hosts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    judged = judged.withColumn("part", F.pmod(F.hash("page_id", "path"), F.lit(HOST_PARTS)))
    return judged.join(hosts, ["host", "part"], "left").select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", "host_verdict", F.lit("allow")).alias("verdict"))
