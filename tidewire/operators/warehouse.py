"""Loading the stage into the catalog's article tables, each with a history of its loads.

Every article table ``t`` has two tables beside it, replaced whenever ``t`` is::

    t_files      the stage files it has loaded, with the load that brought them
    t_loads      one summary for each finished load

A load first writes the parsed rows to the shared folder, so the table, its history and the summary all
come from one reading.  The table is partitioned by ``load_id``, and a load that is repeated after a
failure takes the same id and overwrites its own partition.  A file counts as loaded once ``t_files``
names it, which is written after the rows.  This assumes one loader per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.loading import (
    FILE_KEY,
    LOADED,
    NEWS_TABLE,
    REPORT_TABLE,
    convert_rows,
    new_files,
    next_load_id,
    summarize_results,
)
from tidewire.operators.tables import NEWS_TABLE_DDL, REPORT_TABLE_DDL
from tidewire.sources.stage import read_stage_rows
from tidewire.workspace import written_once

ARTICLE_TABLES = {NEWS_TABLE: NEWS_TABLE_DDL, REPORT_TABLE: REPORT_TABLE_DDL}
FILES_DDL = "path STRING, length BIGINT, modificationTime TIMESTAMP, loaded_at TIMESTAMP, load_id BIGINT"
LOADS_DDL = "load_id BIGINT, files_processed BIGINT, rows_loaded BIGINT, errors BIGINT, finished_at TIMESTAMP"


def replace_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the database under ``location`` if needed, and both article tables anew with no load history."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}'")
    for table, columns in ARTICLE_TABLES.items():
        for name in (table, f"{table}_files", f"{table}_loads"):
            spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{table} ({columns}, load_id BIGINT) USING parquet PARTITIONED BY (load_id)")
        spark.sql(f"CREATE TABLE {database}.{table}_files ({FILES_DDL}) USING parquet")
        spark.sql(f"CREATE TABLE {database}.{table}_loads ({LOADS_DDL}) USING parquet")


def load_new_files(spark: SparkSession, database: str, table: str, files: DataFrame) -> DataFrame:
    """Load the stage files that ``table`` has not loaded as they are now; returns the load's summary.

    ``files`` is a stage listing with content; an empty one is an error.  Rows whose time does not convert
    are left out and counted.  Columns that the stage lacks take their default.
    """
    if files.isEmpty():
        raise ValueError("the stage lists no files")
    name = f"{database}.{table}"
    history = spark.table(f"{name}_files").withColumn("table_name", F.lit(table))
    load_id = next_load_id(history)
    todo = new_files(files, history, table)
    rows = written_once(convert_rows(read_stage_rows(todo)), "warehouse_load")
    listed = written_once(todo.select(*FILE_KEY), "warehouse_files")
    summary = summarize_results(
        listed.select(F.col("path").alias("file"))
        .join(
            rows.groupBy("file").agg(
                F.count_if(F.col("outcome") == LOADED).alias("rows_loaded"), F.count_if(F.col("outcome") != LOADED).alias("errors")
            ),
            "file",
            "left",
        )
    )
    summary = summary.select(F.lit(load_id).cast("long").alias("load_id"), "*", F.current_timestamp().alias("finished_at"))
    if not listed.isEmpty():
        accepted = rows.where(F.col("outcome") == LOADED).select("title", "source", F.col("published_at").alias("publishedAt"), "url")
        spark.sql(
            f"INSERT OVERWRITE {name} PARTITION (load_id = {load_id}) (title, source, publishedAt, url) SELECT * FROM {{accepted}}",
            accepted=accepted,
        )
        entries = listed.select(*FILE_KEY, F.current_timestamp().alias("loaded_at"), F.lit(load_id).cast("long").alias("load_id"))
        entries.write.insertInto(f"{name}_files")
    summary = written_once(summary, "warehouse_summary")
    summary.write.insertInto(f"{name}_loads")
    return summary


def warehouse_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The rows of ``table`` from finished loads, in its declared columns."""
    finished = spark.table(f"{database}.{table}_files").select("load_id").distinct()
    return spark.table(f"{database}.{table}").join(finished, "load_id", "left_semi").drop("load_id")
