"""The command-line runner: it lists the jobs and writes one job's result."""

from __future__ import annotations

from tidewire.__main__ import jobs, main
from tidewire.workspace import new_run_dir


def test_lists_every_plan_job(capsys):
    main(["--list"])
    listed = set(capsys.readouterr().out.split())
    assert {"stage_load.stage_load_news_tables", "snapshot_report.snapshot_report", "titles.story_clusters"} <= listed
    assert listed == set(jobs())


def test_runs_a_job_and_writes_its_result(spark, tiny):
    out = new_run_dir(spark, "test_cli") + "/kpis"
    main(["article_table.source_kpis", tiny, out])
    written = spark.read.parquet(out)
    assert written.columns == ["source", "rows", "urls", "latest", "listed", "source_description"]
    assert written.count() > 0
