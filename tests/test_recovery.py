"""Recovery: a load that dies before its ledger write, and streams restarted on their checkpoint."""

from __future__ import annotations

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from tidewire.operators.loading import NEWS_TABLE, TableStore, create_tables, load_batches, load_stage
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir


def test_retry_after_crash_before_ledger_loads_once(spark, odd, monkeypatch):
    files = read_table(spark, odd, "stage_files")
    store = TableStore(new_run_dir(spark, "test_crash"))
    create_tables(spark, store)
    real_parquet = DataFrameWriter.parquet

    def crash_on_ledger(self, path, *args, **kwargs):
        if path == store.ledger:
            raise RuntimeError("driver lost before the ledger write")
        return real_parquet(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", crash_on_ledger)
    with pytest.raises(RuntimeError):
        load_stage(spark, files, store, NEWS_TABLE)
    monkeypatch.setattr(DataFrameWriter, "parquet", real_parquet)

    retry = load_stage(spark, files, store, NEWS_TABLE)
    assert retry.load_id == 1
    once = TableStore(new_run_dir(spark, "test_clean"))
    create_tables(spark, once)
    clean = load_stage(spark, files, once, NEWS_TABLE)
    assert load_batches(spark, store).count() == load_batches(spark, once).count()
    assert sorted(map(tuple, retry.appended().collect()), key=str) == sorted(map(tuple, clean.appended().collect()), key=str)
    assert load_stage(spark, files, store, NEWS_TABLE).appended().count() == 0
