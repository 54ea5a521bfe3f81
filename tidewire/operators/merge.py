"""Upserting staged rows into the article table, keyed on url.

Per url, the row with the greatest publishedAt wins (nulls lowest); on a tie an incoming row
beats a stored one, then the greatest title and source.  The winner is a struct maximum, so
the merge is one partial aggregation.  The merged table is written as a new version folder;
readers take the highest committed version, which makes the replacement atomic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.loading import NEWS_TABLE, TableStore, load_stage, next_load_id, read_ledger, table_rows
from tidewire.workspace import has_data, list_children


def merge_latest(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per url of either side, the latest version winning."""
    both = target.select("title", "source", "publishedAt", "url", F.lit(0).alias("_in")).unionByName(
        incoming.select("title", "source", "publishedAt", "url", F.lit(1).alias("_in"))
    )
    return (
        both.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.max(F.struct("publishedAt", "_in", "title", "source")).alias("_w"))
        .select("_w.title", "_w.source", "_w.publishedAt", "url")
    )


def current_version(spark: SparkSession, versions_root: str) -> str | None:
    """The highest committed version folder, or None."""
    done = [
        int(name.split("=", 1)[1])
        for name in list_children(spark, versions_root)
        if name.startswith("version=") and has_data(spark, f"{versions_root}/{name}")
    ]
    return f"{versions_root}/version={max(done)}" if done else None


def upsert_latest(
    spark: SparkSession, files: DataFrame, store: TableStore, base: DataFrame, ledger_seed: DataFrame | None = None
) -> DataFrame:
    """Load the stage's new files and merge them into the table; returns the merged table.

    A version is numbered after the last load in it.  So a run that was stopped between its load
    and its merge is made up for by the next one, and a run with nothing to merge writes no version.
    """
    versions = f"{store.root}/merged"
    current = current_version(spark, versions)
    target = spark.read.parquet(current) if current else base
    merged = int(current.rsplit("=", 1)[1]) if current else 0
    load_stage(spark, files, store, NEWS_TABLE, ledger_seed=ledger_seed)
    last = next_load_id(read_ledger(spark, store)) - 1
    if last <= merged:
        return target.select("title", "source", "publishedAt", "url").where(F.col("url").isNotNull())
    incoming = table_rows(spark, store, None, after_load=merged)
    path = f"{versions}/version={last}"
    merge_latest(target, incoming).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
