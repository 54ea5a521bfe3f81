"""Loads from a compacted stage against loads from its small files."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tidewire.operators.compacted_stage import compact, large_files, load_compacted, small_files
from tidewire.operators.loading import NEWS_TABLE, REPORT_TABLE, TableStore, create_tables
from tidewire.plans import stage_load
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir

ARTICLE = ("title", "source", "publishedAt", "url")


def _bag(rows, *more):
    return Counter((*more, *(r[c] for c in ARTICLE)) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_append_the_same_rows_as_before_compaction(spark, folder):
    data = f"{data_root()}/{folder}"
    root = new_run_dir(spark, "test_compacted")
    expected = _bag(stage_load.stage_load_news_tables(spark, data).collect(), NEWS_TABLE)
    expected += _bag(stage_load.stage_load_report_table(spark, data).collect(), REPORT_TABLE)
    found = Counter(tuple(r) for r in stage_load.compacted_stage_load(spark, data, root).collect())
    assert found == expected
    assert stage_load.compacted_stage_load(spark, data, root).count() == 0


def test_later_small_files_are_loaded_once(spark, sf001):
    files = read_table(spark, sf001, "stage_files")
    ledger = read_table(spark, sf001, "load_ledger").limit(0)
    store = TableStore(new_run_dir(spark, "test_compacted"))
    create_tables(spark, store)
    loaded = Counter()
    for some in (files.where("length % 2 = 0"), files, files):
        compact(spark, some, store, ledger)
        assert small_files(spark, some, store.root).isEmpty()
        loaded += _bag(load_compacted(spark, store, NEWS_TABLE, ledger).appended().collect())
    whole = TableStore(new_run_dir(spark, "test_compacted"))
    create_tables(spark, whole)
    assert loaded == _bag(stage_load.load_stage(spark, files, whole).appended().collect())
    assert 0 < large_files(spark, store.root).count() < stage_load.matching_files(files).count()


def test_unfinished_compaction_leaves_the_stage_as_it_was(spark, sf001):
    files = read_table(spark, sf001, "stage_files")
    root = new_run_dir(spark, "test_compacted")
    # As if a compaction had ended before it named the files that it replaces.
    files.limit(3).select(F.lit("a,b,,c").alias("value")).write.text(f"{root}/stage/compacted-x/loaded=none")
    assert large_files(spark, root).count() == 0
    assert small_files(spark, files, root).count() == stage_load.matching_files(files).count()
