"""Headlines that several publishers carry: who follows whom, and which headlines another confirms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.text import title_word_set
from tidewire.functions.timestamps import utc_micros
from tidewire.operators.articles import topic_articles
from tidewire.operators.order_stats import lower_median
from tidewire.operators.similarity import numbered_sets, set_pairs
from tidewire.plans.titles import SIMILARITY
from tidewire.sources.catalog import read_table
from tidewire.workspace import written_once


def first_appearances(articles: DataFrame, sources: DataFrame) -> DataFrame:
    """Per distinct title and listed source, its first time: ``set_key, words, n, source, at`` (microseconds).

    ``set_key`` is the same for titles with the same set of words; titles without words are left out.
    """
    listed = articles.where(F.col("title").isNotNull()).join(sources.select("source").distinct(), "source", "left_semi")
    first = listed.groupBy("title", "source").agg(F.min(utc_micros(F.col("timestamp"))).alias("at"))
    worded = first.withColumn("words", F.array_sort(title_word_set(F.col("title")))).where(F.size("words") > 0)
    return worded.select(F.array_join("words", " ").alias("set_key"), "words", F.size("words").alias("n"), "source", "at")


def matching_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Ordered pairs ``ka, kb`` of the numbers of similar word sets, each set with itself too."""
    near = written_once(set_pairs(sets, threshold).select(F.col("ia").alias("ka"), F.col("ib").alias("kb")), "similar_word_sets")
    return near.unionByName(near.select(F.col("kb").alias("ka"), F.col("ka").alias("kb"))).unionByName(
        sets.select(F.col("id").alias("ka"), F.col("id").alias("kb"))
    )


def follow_lags(appearances: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """Per leader and follower, the pairs of near-copies and the lower median of the follower's delay.

    Titles are compared by word set, each set once however many titles and publishers share it.  Two
    publishers then meet once for each pair of similar sets, with all their times, and only delays are
    passed on, not titles.

    Columns: ``leader, follower, pairs, median_lag_s``.
    """
    appearances = written_once(appearances, "title_appearances")
    sets = numbered_sets(appearances)
    matches = matching_sets(sets, threshold)
    numbered = appearances.join(sets.select("set_key", "id"), "set_key")
    times = numbered.groupBy("id", "source").agg(F.collect_list("at").alias("times"))
    met = matches.join(times.toDF("ka", "leader", "led"), "ka").join(times.toDF("kb", "follower", "followed"), "kb")
    delays = F.flatten(F.transform("led", lambda a: F.transform(F.filter("followed", lambda b: b > a), lambda b: b - a)))
    lags = met.where(F.col("leader") != F.col("follower")).select("leader", "follower", F.explode(delays).alias("lag"))
    found = lower_median(lags, ["leader", "follower"], "lag")
    return found.select("leader", "follower", F.col("n").alias("pairs"), (F.col("median") / 1e6).alias("median_lag_s"))


def confirmed_headlines(breaks: DataFrame, within_hours: int = 48, threshold: float = SIMILARITY) -> DataFrame:
    """Headlines that another publisher carried later, at most ``within_hours`` after, with the first to do so.

    ``breaks`` has a row for each ``title, source`` with the time ``broke_at``.  Near-copies of a title count
    as the same headline.  A word set meets each other publisher once for each similar one, with all times
    of that set, and only the earliest time that fits is passed on.

    Columns: ``title, source, broke_at, confirmed_at, confirmed_by``.
    """
    words = F.array_sort(title_word_set(F.col("title")))
    worded = breaks.select("title", "source", "broke_at", words.alias("words")).where(F.size("words") > 0)
    keyed = worded.withColumn("set_key", F.array_join("words", " ")).withColumn("n", F.size("words"))
    keyed = written_once(keyed, "headline_breaks")
    sets = numbered_sets(keyed)
    numbered = keyed.join(sets.select("set_key", "id"), "set_key")
    times = numbered.groupBy("id", "source").agg(F.collect_set("broke_at").alias("times")).toDF("kb", "confirmed_by", "times")
    # Titles of one set, publisher and time are confirmed alike, so only these are compared.
    asked = numbered.select(F.col("id").alias("ka"), "source", "broke_at").distinct()
    met = asked.join(matching_sets(sets, threshold), "ka").join(times, "kb").where(F.col("source") != F.col("confirmed_by"))
    until = F.col("broke_at") + F.make_dt_interval(hours=F.lit(within_hours))
    next_time = F.array_min(F.filter("times", lambda t: (t > F.col("broke_at")) & (t <= until)))
    later = met.withColumn("confirmed_at", next_time).where(F.col("confirmed_at").isNotNull())
    first = F.min(F.struct("confirmed_at", "confirmed_by")).alias("first")
    confirmed = later.groupBy(F.col("ka").alias("id"), "source", "broke_at").agg(first)
    return numbered.join(confirmed, ["id", "source", "broke_at"]).select("title", "source", "broke_at", "first.*")


def headline_follow_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whose headlines follow whose, and how much later."""
    articles = topic_articles(read_table(spark, data_dir, "topic_records"))
    return follow_lags(first_appearances(articles, read_table(spark, data_dir, "news_sources")))
