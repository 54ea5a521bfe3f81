"""The article warehouse: creation, loads with a history, defaults and repeated runs."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.conftest import data_root
from tidewire.operators.loading import NEWS_TABLE, REPORT_TABLE
from tidewire.operators.warehouse import load_new_files, replace_warehouse, warehouse_rows
from tidewire.plans.stage_load import stage_parse_rows
from tidewire.plans.warehouse import build_warehouse
from tidewire.operators.loading import convert_rows
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir

ARTICLE = ("title", "source", "publishedAt", "url")


def _bag(rows):
    return Counter(tuple(str(r[c]) for c in ARTICLE) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_both_tables_hold_every_accepted_row_once(spark, folder):
    data = f"{data_root()}/{folder}"
    files = read_table(spark, data, "stage_files")
    rows = build_warehouse(spark, files, f"warehouse_{folder.replace('.', '_')}", new_run_dir(spark, "test_warehouse")).collect()
    accepted = convert_rows(stage_parse_rows(spark, data)).where("outcome = 'loaded'").selectExpr("title", "source", "published_at publishedAt", "url")
    expected = _bag(accepted.collect())
    for table in (NEWS_TABLE, REPORT_TABLE):
        held = [r for r in rows if r["table_name"] == table]
        assert _bag(held) == expected
        assert all((r["report_generated_at"] is not None) == (table == REPORT_TABLE) for r in held)
        assert all(r["source_description"] is None for r in held)


def test_stage_may_be_loaded_as_it_fills_up(spark, sf001):
    files = read_table(spark, sf001, "stage_files")
    name = "warehouse_in_steps"
    replace_warehouse(spark, name, new_run_dir(spark, "test_warehouse"))
    first = load_new_files(spark, name, NEWS_TABLE, files.where("length % 2 = 0")).first()
    second = load_new_files(spark, name, NEWS_TABLE, files).first()
    third = load_new_files(spark, name, NEWS_TABLE, files).first()
    assert first["rows_loaded"] and second["rows_loaded"] and first["errors"] + second["errors"]
    assert (third["files_processed"], third["rows_loaded"], third["errors"]) == (0, 0, 0)
    assert warehouse_rows(spark, name, NEWS_TABLE).count() == first["rows_loaded"] + second["rows_loaded"]
    assert spark.table(f"{name}.{NEWS_TABLE}_loads").count() == 3
    replace_warehouse(spark, name, new_run_dir(spark, "test_warehouse"))
    again = load_new_files(spark, name, NEWS_TABLE, files).first()
    assert again["rows_loaded"] == first["rows_loaded"] + second["rows_loaded"]


def test_load_stopped_before_its_history_is_made_up_for(spark, sf001):
    files = read_table(spark, sf001, "stage_files")
    name = "warehouse_stopped"
    replace_warehouse(spark, name, new_run_dir(spark, "test_warehouse"))
    loaded = load_new_files(spark, name, NEWS_TABLE, files).first()["rows_loaded"]
    # As if the load had ended right after it wrote its rows.
    spark.sql(f"TRUNCATE TABLE {name}.{NEWS_TABLE}_files")
    assert warehouse_rows(spark, name, NEWS_TABLE).count() == 0
    load_new_files(spark, name, NEWS_TABLE, files)
    assert spark.table(f"{name}.{NEWS_TABLE}").count() == loaded


def test_empty_stage_is_an_error(spark, sf001):
    files = read_table(spark, sf001, "stage_files")
    with pytest.raises(ValueError, match="no files"):
        build_warehouse(spark, files.limit(0), "warehouse_empty", new_run_dir(spark, "test_warehouse"))
