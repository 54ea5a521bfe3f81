"""Sketch-based estimates over the topic: distinct urls, heavy hitters and lag quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timestamps import ntz_micros, utc_date, utc_micros
from tidewire.operators.articles import topic_articles
from tidewire.operators.sketches import distinct_estimate, quantile_estimates, top_frequent
from tidewire.sources.catalog import read_table

LAG_QUANTILES = [0.25, 0.5, 0.75, 0.99]


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_articles(read_table(spark, data_dir, "topic_records"))


def approx_distinct_urls_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day (UTC), an HLL estimate of the distinct urls the topic carried."""
    a = _articles(spark, data_dir).where(F.col("url").isNotNull()).select(
        utc_date(F.col("timestamp")).alias("day"),
        "url",
    )
    return distinct_estimate(a, ["day"], "url").select("day", F.col("est").cast("bigint").alias("urls_est"))


def approx_heavy_hitter_urls(spark: SparkSession, data_dir: str, n: int = 20, k: int = 4096) -> DataFrame:
    """The ``n`` most republished urls with estimated record counts."""
    a = _articles(spark, data_dir).select("url")
    return top_frequent(a, [], "url", n, k).select("url", F.col("est").cast("bigint").alias("records_est"))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: records and estimated quartiles and 99th percentile of delivery lag."""
    a = _articles(spark, data_dir).where(F.col("source").isNotNull() & F.col("published_at").isNotNull())
    lags = a.select("source", ((utc_micros(F.col("timestamp")) - ntz_micros(F.col("published_at"))) / F.lit(1_000_000.0)).alias("lag_s"))
    q = quantile_estimates(lags, ["source"], "lag_s", LAG_QUANTILES)
    return q.select("source", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25_s", "p50_s", "p75_s", "p99_s"])])
