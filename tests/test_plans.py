"""Physical plans: no cartesian or nested-loop joins, and Python only where it is needed."""

from __future__ import annotations

import pytest

from tidewire.plans import article_table
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_prune_columns_and_push_filters(spark, tiny):
    plan = _plan(article_table.source_daily_counts(spark, tiny))
    assert "PushedFilters: [IsNotNull(source), IsNotNull(publishedAt)]" in plan
    assert "ReadSchema: struct<source:string,publishedAt:timestamp_ntz,url:string>" in plan
