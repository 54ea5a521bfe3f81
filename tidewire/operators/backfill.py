"""Appending what a table lacks: an insert-only merge that never touches rows the table has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.messages import ARTICLE_FIELDS
from tidewire.functions.text import null_if_token
from tidewire.operators.loading import (
    BATCH_SCHEMA,
    LOADED,
    NEWS_TABLE,
    TableStore,
    convert_rows,
    load_batches,
    next_load_id,
    read_ledger,
    table_rows,
)

#: The ledger names a merge by what it read; no stage file has this name.
TOPIC_SOURCE = "topic:"


def accepted_messages(articles: DataFrame) -> DataFrame:
    """Parsed messages as a load would take them: trimmed, with null tokens, without rejected times."""
    fields = {name: null_if_token(F.trim(name)) for name in ARTICLE_FIELDS}
    return convert_rows(articles.withColumns(fields)).where(F.col("outcome") == LOADED)


def latest_by_url(messages: DataFrame) -> DataFrame:
    """Per non-null url, its message with the greatest timestamp, then partition, then offset."""
    place = F.struct("timestamp", "partition", "offset")
    row = F.struct("title", "source", "publishedAt", "published_at")
    return messages.where(F.col("url").isNotNull()).groupBy("url").agg(F.max_by(row, place).alias("row")).select("url", "row.*")


def append_missing(spark: SparkSession, store: TableStore, base: DataFrame, candidates: DataFrame, source: str) -> DataFrame:
    """Append the ``candidates`` whose url no row of the table has, and return them.

    The table is ``base`` plus the finished loads of ``store``, where the rows go as a load of their own.
    A run stopped before the ledger names it is made up for by the next one, which overwrites its rows.
    """
    load_id = next_load_id(read_ledger(spark, store))
    known = table_rows(spark, store, base).where(F.col("url").isNotNull()).select("url").distinct()
    new = {
        "file": F.lit(source),
        "record_no": F.lit(None),
        "source_description": F.lit(None),
        "report_generated_at": F.localtimestamp(),
        "table_name": F.lit(NEWS_TABLE),
        "load_id": F.lit(load_id),
        "outcome": F.lit(LOADED),
    }
    batch = candidates.join(known, "url", "left_anti").select(
        *[new.get(field.name, F.col(field.name)).cast(field.dataType).alias(field.name) for field in BATCH_SCHEMA]
    )
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "load_id", "outcome")
        .parquet(store.loads)
    )
    added = load_batches(spark, store).where((F.col("table_name") == NEWS_TABLE) & (F.col("load_id") == load_id))
    if not added.isEmpty():
        now = F.current_timestamp()
        entry = spark.range(1).select(
            F.lit(NEWS_TABLE).alias("table_name"), F.lit(source).alias("path"), F.lit(0).cast("long").alias("length"),
            now.alias("modificationTime"), now.alias("loaded_at"), F.lit(load_id).cast("long").alias("load_id"),
        )
        entry.write.mode("append").parquet(store.ledger)
    return added.select("title", "source", F.col("published_at").alias("publishedAt"), "url")
