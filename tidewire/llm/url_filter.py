"""Allowing and blocking pages by rules for their urls, and by links for hosts that no rule covers.

Rules judge the urls that they fit.  Their verdicts also seed two scores per host: trust follows
links forwards (personalised PageRank), as good hosts seldom link to bad ones, and distrust follows
them backwards, to hosts that link to blocked ones.  A host takes on the mean distrust of what its links
lead to, however many other hosts link there too.  A host whose distrust exceeds its trust by more than a
threshold is blocked where no rule says otherwise.
"""

from __future__ import annotations

import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import stored, table

ALLOW, BLOCK = "allow", "block"
#: The weight of what reaches a host over links; the rest of its score comes from its own seeds.
DAMPING = 0.85
#: Half of what a host has from its own seeds when rules block all its pages.
MAX_DISTRUST = 0.5 * (1 - DAMPING)
_STEPS_PER_TABLE = 4
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)href\s*=\s*["']?((?:https?:)?//[^"'\s<>]+)"""


class Rule(NamedTuple):
    """A verdict for urls whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, in lower case (A-Z); else empty."""
    host = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(rules: tuple[Rule, ...]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits the columns ``host`` and ``path``, or null."""
    fits = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (len(rule.name), rule.name)):
        below = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        this = F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))
        fits = F.when(below & F.col("path").startswith(rule.path), this).otherwise(fits)
    return fits


def host_links(pages: DataFrame) -> DataFrame:
    """``source, url`` of every absolute link in the ``html`` of ``pages`` to another host."""
    link = F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1))
    found = pages.select(url_host(F.col("url")).alias("source"), link.alias("url"))
    absolute = F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))
    return found.select("source", absolute.alias("url")).where((F.col("source") != "") & (url_host(F.col("url")) != F.col("source")))


def seed_scores(urls: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``kind, host, seed``: the share of each host's ``url`` that rules allow (trust) or block (distrust)."""
    judged = urls.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).where("host != ''")
    verdict = matching_rule(rules)["verdict"]
    share = lambda wanted: F.avg(F.when(verdict == wanted, 1.0).otherwise(0.0))
    hosts = judged.groupBy("host").agg(share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    return hosts.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (kind, seed)"))


def host_edges(links: DataFrame) -> DataFrame:
    """``kind, source, target, weight`` along which the scores flow.

    A link weighs its share of the linking host's links in both directions.  So a host divides its trust among
    the hosts it links to, and its distrust is a mean over them, which does not shrink with their other linkers.
    """
    counted = links.groupBy("source", url_host(F.col("url")).alias("target")).agg(F.count(F.lit(1)).alias("n")).where("target != ''")
    totals = counted.groupBy("source").agg(F.sum("n").alias("total"))
    weighted = counted.join(totals, "source").withColumn("weight", F.col("n") / F.col("total"))
    forwards = weighted.select(F.lit("trust").alias("kind"), "source", "target", "weight")
    return forwards.unionByName(weighted.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))


def propagate(seeds: DataFrame, edges: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """``kind, host, score`` after scores have flowed over ``edges`` until none changes by ``tolerance``."""
    base = seeds.select("kind", "host", ((1 - DAMPING) * F.col("seed")).alias("base"))
    scores = base.withColumnRenamed("base", "score")

    def step(now: DataFrame, _: int) -> DataFrame:
        passed = (
            edges.join(now.withColumnRenamed("host", "source"), ["kind", "source"])
            .groupBy("kind", F.col("target").alias("host"))
            .agg((DAMPING * F.sum(F.col("weight") * F.col("score"))).alias("passed"))
        )
        score = F.col("base") + F.coalesce("passed", F.lit(0.0))
        return base.join(passed, ["kind", "host"], "left").select("kind", "host", score.alias("score"))

    while True:
        before = scores.withColumnRenamed("score", "before")
        after = reduce(step, range(_STEPS_PER_TABLE), scores).join(before, ["kind", "host"])
        scores = stored(after, "host_scores")
        if scores.where(F.abs(F.col("score") - F.col("before")) > tolerance).isEmpty():
            return scores.drop("before")
        scores = scores.drop("before")


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, max_distrust: float = MAX_DISTRUST) -> DataFrame:
    """A verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id, host, path, rule, verdict, trust, distrust``.  A null url or one without ``://``
    has an empty host and path; no rule fits it, it has no scores, and it is allowed.  Pages with a null or
    empty ``html`` have no links.  Repeated rows are judged alike and count each for their host.
    """
    links = stored(host_links(pages), "host_links")
    seeds = stored(seed_scores(pages.select("url").unionByName(links.select("url")), rules), "host_seeds")
    scores = propagate(seeds, stored(host_edges(links), "host_edges"))
    of_kind = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("score"))).alias(kind)
    hosts = scores.groupBy("host").agg(of_kind("trust"), of_kind("distrust"))
    judged = (
        pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
        .withColumn("fit", matching_rule(rules))
        .join(hosts, "host", "left")
    )
    by_links = F.when(F.col("distrust") - F.col("trust") > max_distrust, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", by_links)
    return judged.select("page_id", "host", "path", F.col("fit.name").alias("rule"), verdict.alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may enter the corpus, by the default rules and the links between hosts."""
    return judge_pages(table(spark, folder, "pages"))
