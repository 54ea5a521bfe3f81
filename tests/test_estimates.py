"""Sketch-based and sampled jobs stay within their stated error against exact brute force."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tidewire.plans import article_table as at
from tidewire.plans import estimates as es
from tidewire.plans import topic_health as th


def test_distinct_urls_within_five_percent(spark, sf001):
    rows = th.articles(spark, sf001).where(F.col("url").isNotNull()).collect()
    exact = defaultdict(set)
    for r in rows:
        exact[r["timestamp"].date()].add(r["url"])
    got = {r["day"]: r["urls_est"] for r in es.approx_distinct_urls_daily(spark, sf001).collect()}
    assert set(got) == set(exact)
    for day, urls in exact.items():
        assert abs(got[day] - len(urls)) <= 0.05 * len(urls)


def test_heavy_hitters_within_bounds(spark, sf001):
    counts = Counter(r["url"] for r in th.articles(spark, sf001).where(F.col("url").isNotNull()).select("url").collect())
    n = sum(counts.values())
    twentieth = sorted(counts.values(), reverse=True)[19]
    got = es.approx_heavy_hitter_urls(spark, sf001).collect()
    assert len(got) == 20
    for r in got:
        assert abs(r["records_est"] - counts[r["url"]]) <= 0.001 * n
        assert counts[r["url"]] >= twentieth - 0.002 * n


def test_lag_quantiles_rank_error(spark, sf001):
    a = th.articles(spark, sf001).where(F.col("source").isNotNull() & F.col("published_at").isNotNull()).collect()
    lags = defaultdict(list)
    for r in a:
        ts = r["timestamp"]
        lags[r["source"]].append((ts - r["published_at"]).total_seconds())
    for r in es.approx_lag_quantiles(spark, sf001).collect():
        values = sorted(lags[r["source"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.25, "p25_s"), (0.5, "p50_s"), (0.75, "p75_s"), (0.99, "p99_s")):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < r[col] - 1e-6) + 1
            hi = sum(1 for v in values if v <= r[col] + 1e-6)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r["source"], col)


def test_sample_is_reproducible_and_within_bounds(spark, sf001):
    first = sorted(map(tuple, at.sample_by_source(spark, sf001).collect()), key=str)
    second = sorted(map(tuple, at.sample_by_source(spark, sf001).collect()), key=str)
    assert first == second
    per_source = Counter(r[1] for r in first)
    total = Counter(r["source"] for r in spark.read.parquet(f"{sf001}/loaded_articles.parquet").where("source is not null").collect())
    for source, n in total.items():
        k = per_source.get(source, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
