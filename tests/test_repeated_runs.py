"""Jobs that go on with an earlier workspace, and the strict forms of messages, times and records."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewire.functions.messages import value_kind
from tidewire.functions.timestamps import load_timestamp
from tidewire.operators import merge
from tidewire.operators.loading import NEWS_TABLE, TableStore, create_tables, load_stage, table_rows
from tidewire.operators.sketches import top_frequent
from tidewire.plans import stage_load
from tidewire.sources.catalog import read_table
from tidewire.sources.stage import read_stage_rows
from tidewire.workspace import new_run_dir


@pytest.mark.parametrize(
    "job", [stage_load.stage_load_news_tables, stage_load.stage_load_report_table, stage_load.report_table_enriched]
)
def test_second_run_of_a_load_job_appends_nothing(spark, odd, job):
    root = new_run_dir(spark, "test_second_run")
    assert job(spark, odd, root=root).count() > 0
    assert job(spark, odd, root=root).count() == 0


def test_reset_tables_hold_no_old_rows(spark, odd):
    store = TableStore(new_run_dir(spark, "test_reset"))
    files = read_table(spark, odd, "stage_files")
    create_tables(spark, store)
    first = load_stage(spark, files, store, NEWS_TABLE).appended().count()
    create_tables(spark, store)
    assert table_rows(spark, store, None).count() == 0
    load_stage(spark, files, store, NEWS_TABLE)
    assert table_rows(spark, store, None).count() == first


def test_upsert_makes_up_for_a_stop_before_its_merge(spark, odd, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped between the load and the merge")

    root = new_run_dir(spark, "test_upsert_stop")
    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(merge, "merge_latest", stop)
        stage_load.article_upsert_merge(spark, odd, root=root)
    rows = lambda df: sorted(map(str, df.collect()))
    retried = rows(stage_load.article_upsert_merge(spark, odd, root=root))
    assert retried == rows(stage_load.article_upsert_merge(spark, odd))
    assert retried == rows(stage_load.article_upsert_merge(spark, odd, root=root))


def test_equally_common_items_fill_the_top_list(spark):
    items = spark.range(3000).select(F.col("id").cast("string").alias("url"))
    assert top_frequent(items, [], "url", 20, 100).count() == 20


def test_only_one_strict_json_value_is_accepted(spark):
    # Made-up messages, some of them broken on purpose.
    kinds = {
        '{"a": 1}': "object",
        "{'a': 1}": "malformed",
        '{"a": 1} x': "malformed",
        '{"a": 1}, {"b": 2}': "malformed",
        '{"a": "x\ny"}': "malformed",
        '{"a": 1, "a": 2}': "object",
        "[1, 2]": "not_object",
        "null": "not_object",
    }
    rows = spark.createDataFrame([(text,) for text in kinds], "text string")
    found = rows.select("text", value_kind(F.col("text").cast("binary")).alias("kind")).collect()
    assert {r["text"]: r["kind"] for r in found} == kinds


def test_times_end_where_the_text_ends(spark):
    times = spark.createDataFrame([("2025-07-01T10:00:00Z",), ("2025-07-01T10:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(load_timestamp(F.col("t"))).collect()] == [False, True]


def test_a_quote_encloses_only_at_the_start_of_a_field(spark):
    content = '5" TV,a,,u1\nb,"x, ""y""\nz",,u2\n27" screen,c,,u3\r\n\n d , "e" ,,u4\n'
    files = spark.createDataFrame([("a.csv", bytearray(content.encode()))], "path string, content binary")
    rows = read_stage_rows(files).orderBy("record_no").collect()
    assert [(r["title"], r["source"], r["url"]) for r in rows] == [
        ('5" TV', "a", "u1"), ("b", 'x, "y"\nz', "u2"), ('27" screen', "c", "u3"), ("d", "e", "u4"),
    ]
