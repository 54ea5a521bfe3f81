"""A stage whose many small files give way to few large ones, without loads losing or repeating a row.

Small files are compacted together only if the same tables have loaded them.  So a large file is wholly
loaded or wholly new for every table, and the ledger can name it like any other file: loads need no rule
of their own.  Layout under the root of a workspace::

    stage/compacted-<id>/loaded=<tables>/*.csv      the large files
    retired/                                        the small files that each compaction replaced

A compaction counts once ``retired`` names it, which is written last.  Until then the small files are still
in the stage and the large ones are not.  The small files themselves are left where they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.messages import ARTICLE_FIELDS
from tidewire.operators.compaction import TARGET_FILE_BYTES
from tidewire.operators.csv_io import CSV_WRITE_OPTIONS
from tidewire.operators.loading import FILE_KEY, NEWS_TABLE, REPORT_TABLE, LoadOutcome, TableStore, load_stage, read_ledger
from tidewire.sources.stage import is_header, list_stage, matching_files, read_stage_folder, read_stage_rows
from tidewire.workspace import has_data

TABLES = (NEWS_TABLE, REPORT_TABLE)
RETIRED_DDL = "path STRING, length BIGINT, modificationTime TIMESTAMP, compaction STRING"


def _retired(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/retired"
    return spark.read.schema(RETIRED_DDL).parquet(path) if has_data(spark, path) else spark.createDataFrame([], RETIRED_DDL)


def small_files(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """The matching files of a listing that no compaction has replaced."""
    return matching_files(files).join(_retired(spark, root).select(*FILE_KEY), FILE_KEY, "left_anti")


def large_files(spark: SparkSession, root: str) -> DataFrame:
    """``path, length, modificationTime`` of the files of all complete compactions."""
    complete = _retired(spark, root).select("compaction").distinct()
    if complete.isEmpty():
        return spark.createDataFrame([], "path STRING, length BIGINT, modificationTime TIMESTAMP")
    listed = list_stage(spark, f"{root}/stage").select(*FILE_KEY)
    return listed.join(complete, F.substring_index("path", "/", 1) == F.col("compaction"), "left_semi")


def compact(spark: SparkSession, files: DataFrame, store: TableStore, ledger_seed: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Replace the small files of a stage listing with files of about ``target_bytes``; nothing to do if there are none."""
    small = small_files(spark, files, store.root)
    total = small.agg(F.sum("length")).first()[0]
    if total is None:
        return
    loads = read_ledger(spark, store, ledger_seed).where(F.col("table_name").isin(*TABLES))
    by_file = loads.groupBy(*FILE_KEY).agg(F.array_join(F.array_sort(F.collect_set("table_name")), ",").alias("loaded"))
    states = small.select(*FILE_KEY).join(by_file, FILE_KEY, "left").select(*FILE_KEY, F.coalesce("loaded", F.lit("none")).alias("loaded"))
    rows = read_stage_rows(small).where(~is_header()).join(states.select(F.col("path").alias("file"), "loaded"), "file")

    name = f"compacted-{uuid.uuid4().hex}"
    options = dict(CSV_WRITE_OPTIONS, quoteAll="true")
    parts = max(1, -(-total // target_bytes))
    rows.select(*ARTICLE_FIELDS, "loaded").repartition(parts).write.partitionBy("loaded").options(**options).csv(f"{store.root}/stage/{name}")

    large = list_stage(spark, f"{store.root}/stage").where(F.col("path").startswith(f"{name}/")).select(*FILE_KEY)
    known = large.select(F.explode(F.array(*map(F.lit, TABLES))).alias("table_name"), *FILE_KEY)
    known = known.where(F.contains(F.url_decode(F.split("path", "/")[1]), F.col("table_name")))
    entries = known.select("table_name", *FILE_KEY, F.current_timestamp().alias("loaded_at"), F.lit(0).cast("long").alias("load_id"))
    entries.write.mode("append").parquet(store.ledger)
    states.select(*FILE_KEY, F.lit(name).alias("compaction")).write.mode("append").parquet(f"{store.root}/retired")


def load_compacted(spark: SparkSession, store: TableStore, table_name: str, ledger_seed: DataFrame) -> LoadOutcome:
    """Load the large files that are new for ``table_name``, each read by Spark's CSV reader."""
    folder = f"{store.root}/stage"

    def read(todo: DataFrame) -> DataFrame:
        return read_stage_folder(spark, folder).join(todo.select(F.col("path").alias("file")), "file", "left_semi")

    return load_stage(spark, large_files(spark, store.root), store, table_name, ledger_seed=ledger_seed, read=read)
