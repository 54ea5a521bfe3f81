"""Catalog tables for the article data: a database with the two typed article tables.

``news_report_table`` gives ``report_generated_at`` a default of the current wall-clock time,
so loads that name only the article columns still fill it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NEWS_TABLE_DDL = "title STRING, source STRING, publishedAt TIMESTAMP_NTZ, url STRING"
REPORT_TABLE_DDL = (
    "title STRING, source STRING, publishedAt TIMESTAMP_NTZ, url STRING, source_description STRING, "
    "report_generated_at TIMESTAMP_NTZ DEFAULT localtimestamp()"
)


def replace_article_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database (stored under ``location``) if needed and reset both article tables.

    The tables are managed by the catalog, so dropping one also drops the data it holds.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}'")
    for name, ddl in (("news_tables", NEWS_TABLE_DDL), ("news_report_table", REPORT_TABLE_DDL)):
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
        spark.sql(f"CREATE TABLE {database}.{name} ({ddl}) USING parquet")


def append_articles(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table by column name; absent columns take their default."""
    columns = ", ".join(f"`{c}`" for c in df.columns)
    view = f"_append_{abs(hash(table))}"
    df.createOrReplaceTempView(view)
    df.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {view}")
    df.sparkSession.catalog.dropTempView(view)
