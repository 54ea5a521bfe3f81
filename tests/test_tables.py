"""Catalog tables: creation, column defaults and partitioned JDBC-style reads of Parquet."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewire.operators.tables import append_articles, replace_article_tables
from tidewire.workspace import new_run_dir


def test_report_table_fills_its_default(spark):
    root = new_run_dir(spark, "test_catalog")
    replace_article_tables(spark, "tidewire_test", root)
    rows = spark.createDataFrame(
        [("t", "s", None, "u")], "title STRING, source STRING, publishedAt TIMESTAMP_NTZ, url STRING"
    )
    append_articles(rows, "tidewire_test.news_report_table")
    out = spark.table("tidewire_test.news_report_table").collect()
    assert len(out) == 1 and out[0]["report_generated_at"] is not None and out[0]["source_description"] is None
    append_articles(rows, "tidewire_test.news_tables")
    assert spark.table("tidewire_test.news_tables").where(F.col("url") == "u").count() == 1
    replace_article_tables(spark, "tidewire_test", root)
    assert spark.table("tidewire_test.news_report_table").count() == 0
