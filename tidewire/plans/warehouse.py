"""Setting up the article warehouse from nothing and filling it from the stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.loading import NEWS_TABLE, REPORT_TABLE
from tidewire.operators.warehouse import load_new_files, replace_warehouse, warehouse_rows
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir


def build_warehouse(spark: SparkSession, files: DataFrame, database: str, location: str, loads: int = 2) -> DataFrame:
    """Create both article tables in ``database`` and load ``files`` into each, ``loads`` times.

    The first load takes every matching file; later ones find nothing new.  Returns the rows of both
    tables: ``table_name``, then the columns of the report table, null where the other one has none.
    """
    replace_warehouse(spark, database, location)
    for _ in range(loads):
        for table in (NEWS_TABLE, REPORT_TABLE):
            load_new_files(spark, database, table, files)
    news, report = (
        warehouse_rows(spark, database, table).select(F.lit(table).alias("table_name"), "*") for table in (NEWS_TABLE, REPORT_TABLE)
    )
    return news.unionByName(report, allowMissingColumns=True)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new warehouse filled from the stage, in a database of its own."""
    location = new_run_dir(spark, "warehouse")
    database = "tidewire_" + location.rsplit("-", 1)[-1]
    return build_warehouse(spark, read_table(spark, data_dir, "stage_files"), database, location)
