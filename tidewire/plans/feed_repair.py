"""Finding articles that the feed lost on its way to the table, and bringing them back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.articles import flatten_answers, topic_articles
from tidewire.operators.backfill import TOPIC_SOURCE, accepted_messages, append_missing, latest_by_url
from tidewire.operators.loading import TableStore
from tidewire.plans.stage_load import run_load
from tidewire.sources.catalog import read_table
from tidewire.sources.stage import is_header, read_stage_rows
from tidewire.sources.topic import HEADLINES_TOPIC
from tidewire.workspace import new_run_dir

#: The places an article passes, in order.
HOPS = ("answers", "messages", "staged", "loaded")


def _headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_articles(read_table(spark, data_dir, "topic_records").where(F.col("topic") == HEADLINES_TOPIC))


def feed_gap_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the waiting stage files, then append the articles that only the topic has; returns the latter.

    ``root`` is a workspace to go on with; a new one is taken by default.
    """
    store = TableStore(root or new_run_dir(spark, "feed_gap_backfill"))
    run_load(spark, data_dir, root=store.root)
    candidates = latest_by_url(accepted_messages(_headlines(spark, data_dir)))
    return append_missing(spark, store, read_table(spark, data_dir, "loaded_articles"), candidates, TOPIC_SOURCE + HEADLINES_TOPIC)


def follow_urls(hops: dict[str, DataFrame]) -> DataFrame:
    """Per url, its rows at every hop and the first hop that lost it; ``hops`` are in order, each with ``url``.

    All hops are counted in one aggregation.  Outer spaces of a url don't count, null and empty urls are
    left out.  ``lost_at`` is the first hop without the url after the first one that has it.
    """
    tagged = reduce(
        DataFrame.unionByName,
        [rows.select(F.trim("url").alias("url"), F.lit(i).alias("hop")) for i, rows in enumerate(hops.values())],
    )
    counts = [F.count_if(F.col("hop") == i).alias(name) for i, name in enumerate(hops)]
    found = tagged.where(F.col("url") != "").groupBy("url").agg(*counts, F.min("hop").alias("first"))
    lost = F.coalesce(*[F.when((F.col("first") < i) & (F.col(name) == 0), F.lit(name)) for i, name in enumerate(hops)])
    return found.select("url", *hops, lost.alias("lost_at"))


def feed_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every article url from API answer to topic, stage and table, and where it was lost."""
    tables = {name: read_table(spark, data_dir, name) for name in ("fetch_responses", "fetch_requests", "stage_files", "loaded_articles")}
    rows = (
        flatten_answers(tables["fetch_responses"], tables["fetch_requests"]),
        _headlines(spark, data_dir),
        read_stage_rows(tables["stage_files"]).where(~is_header()),
        tables["loaded_articles"],
    )
    return follow_urls(dict(zip(HOPS, rows, strict=True)))
