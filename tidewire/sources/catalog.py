"""Named Parquet tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.  Reading through
``spark.read.parquet`` keeps column pruning and filter pushdown down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "news_sources",
    "fetch_requests",
    "fetch_responses",
    "topic_records",
    "stage_files",
    "load_ledger",
    "loaded_articles",
    "snapshot_lines",
)


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table of an external database; with a partition column, in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8))
        )
    return reader.options(**(properties or {})).load()
