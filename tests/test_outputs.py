"""Written outputs: report-table loads, published messages and the full run's report."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F
from tidewire.plans import stage_load as sl
from tidewire.sources.catalog import read_table


def _bag(rows):
    return Counter(tuple(r) for r in rows)


def _expected_load(spark, d, table_name):
    """Accepted rows of the stage files new for ``table_name``, read by the brute-force reader."""
    import re

    from tests.plain_csv_reader import load_time, parse_file

    ledger = read_table(spark, d, "load_ledger").where(F.col("table_name") == table_name).collect()
    known = {(r["path"], r["length"], r["modificationTime"]) for r in ledger}
    rows = []
    for f in read_table(spark, d, "stage_files").collect():
        if re.fullmatch(r".*\.csv", f["path"]) and (f["path"], f["length"], f["modificationTime"]) not in known:
            for r in parse_file(f["path"], bytes(f["content"])):
                t = load_time(r["publishedAt"])
                if t is not False:
                    rows.append((r["title"], r["source"], t, r["url"]))
    return Counter(rows)


def test_report_table_load_fills_absent_columns(spark, odd):
    report = sl.stage_load_report_table(spark, odd).collect()
    assert _bag(r[:4] for r in report) == _expected_load(spark, odd, "news_report_table")
    assert all(r["source_description"] is None for r in report)
    assert len({r["report_generated_at"] for r in report}) <= 1


def test_enriched_report_rows_take_directory_descriptions(spark, odd):
    directory = {r["source"]: r["source_description"] for r in read_table(spark, odd, "news_sources").collect()}
    rows = sl.report_table_enriched(spark, odd).collect()
    assert _bag(r[:4] for r in rows) == _expected_load(spark, odd, "news_report_table")
    assert all(r["source_description"] == directory.get(r["source"]) for r in rows)


def test_answers_are_passed_on_before_many_bodies_pile_up():
    from tidewire.sources.headlines import answer_frames

    # Made-up answers, one of them without a body.
    base = {"attempt": 1, "url": "u", "fetched_at": None, "status_code": 200, "error": None}
    answers = [base | {"request_id": n, "body": None if n == 4 else "x" * 10} for n in range(12)]
    taken = []
    frames = answer_frames((taken.append(a) or a for a in answers), most_chars=30)
    assert list(next(frames)["request_id"]) == [0, 1, 2] and len(taken) == 3
    assert [list(f["request_id"]) for f in frames] == [[3, 4, 5, 6], [7, 8, 9], [10, 11]]
