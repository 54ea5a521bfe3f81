"""The stage dialect, once-only loads and their accounting, against a brute-force reading."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.plain_csv_reader import load_time, parse_file
from tidewire.operators.loading import NEWS_TABLE, TableStore, create_tables, load_stage
from tidewire.plans import stage_load as sl
from tidewire.sources.catalog import read_table
from tidewire.sources.stage import read_stage_rows
from tidewire.workspace import new_run_dir

CSV_NAME = re.compile(r".*\.csv")


def _expected_rows(spark, data_dir):
    files = read_table(spark, data_dir, "stage_files").collect()
    out = []
    for f in files:
        if CSV_NAME.fullmatch(f["path"]):
            out.extend(parse_file(f["path"], bytes(f["content"])))
    return out


def _key(r):
    return (r["file"], r["record_no"], r["title"], r["source"], r["publishedAt"], r["url"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_rows_match_plain_reader(spark, folder):
    from tests.conftest import data_root

    d = f"{data_root()}/{folder}"
    got = sorted(_key(r.asDict()) for r in sl.stage_parse_rows(spark, d).collect())
    want = sorted(_key(r) for r in _expected_rows(spark, d))
    assert got == want


# Made-up stage lines covering the dialect's edge cases.
EDGE_FILE = (
    'title,source,publishedAt,url\n'
    '"say ""hi"", ok",s,2025-06-17T10:00:00Z,u\n'
    'short,s\n'
    'long,s,2025-06-17T10:00:00Z,u,x,y\n'
    'a,  sp  ,2025-06-17T10:00:00Z,\\N\n'
    '"",NULL,,"NULL"\n'
    'a,s,2025-06-17T10:00:00+05:30,u\n'
    'a,s,2025-02-30T00:00:00Z,u\n'
    '"multi\nline",s,2025-06-17 10:00:00.5,u\r\n'
    ',,,\n'
)


def _edge_files(spark):
    return spark.createDataFrame(
        [("stage/a.csv", 1, len(EDGE_FILE.encode()), bytearray(EDGE_FILE.encode())),
         ("stage/notes.json", 1, 2, bytearray(b"{}")),
         ("stage/empty.csv", 1, 0, bytearray(b""))],
        "path STRING, modificationTime_s LONG, length LONG, content BINARY",
    ).select("path", F.timestamp_seconds("modificationTime_s").alias("modificationTime"), "length", "content")


def test_dialect_edge_cases(spark):
    rows = {r["record_no"]: r for r in read_stage_rows(_edge_files(spark)).collect()}
    assert len(rows) == 10
    assert rows[2]["title"] == 'say "hi", ok'
    assert (rows[3]["publishedAt"], rows[3]["url"]) == (None, None)
    assert rows[4]["url"] == "u"
    assert rows[5]["source"] == "sp" and rows[5]["url"] is None
    assert all(rows[6][k] is None for k in ("title", "source", "publishedAt", "url"))
    assert rows[9]["title"] == "multi\nline"
    assert all(rows[10][k] is None for k in ("title", "source", "publishedAt", "url"))


def test_load_accepts_and_rejects_by_time(spark):
    store = TableStore(new_run_dir(spark, "test_edge_load"))
    create_tables(spark, store)
    outcome = load_stage(spark, _edge_files(spark), store, NEWS_TABLE)
    results = {r["file"]: r for r in outcome.results().collect()}
    assert set(results) == {"stage/a.csv", "stage/empty.csv"}
    assert (results["stage/a.csv"]["rows_parsed"], results["stage/a.csv"]["rows_loaded"], results["stage/a.csv"]["errors"]) == (10, 8, 2)
    assert (results["stage/empty.csv"]["rows_parsed"], results["stage/empty.csv"]["errors"]) == (0, 0)
    times = sorted(str(r["publishedAt"]) for r in outcome.appended().collect() if r["publishedAt"] is not None)
    assert "2025-06-17 10:00:00" in times and "2025-06-17 10:00:00.500000" in times
    rejected = sorted(r["record_no"] for r in outcome.rejected().collect())
    assert rejected == [1, 8]
    again = load_stage(spark, _edge_files(spark), store, NEWS_TABLE)
    assert again.appended().count() == 0
    assert [tuple(r) for r in again.summary().collect()] == [(0, 0, 0)]


def test_stage_without_files_fails(spark):
    store = TableStore(new_run_dir(spark, "test_empty_stage"))
    create_tables(spark, store)
    with pytest.raises(ValueError):
        load_stage(spark, _edge_files(spark).limit(0), store, NEWS_TABLE)


def test_news_table_load_matches_plain_reader(spark, sf001):
    outcome = sl.run_load(spark, sf001, NEWS_TABLE)
    ledger = read_table(spark, sf001, "load_ledger").where(F.col("table_name") == NEWS_TABLE).collect()
    known = {(r["path"], r["length"], r["modificationTime"]) for r in ledger}
    files = read_table(spark, sf001, "stage_files").collect()
    new = [f for f in files if CSV_NAME.fullmatch(f["path"]) and (f["path"], f["length"], f["modificationTime"]) not in known]
    want_loaded, want_errors = [], 0
    for f in new:
        for r in parse_file(f["path"], bytes(f["content"])):
            t = load_time(r["publishedAt"])
            if t is False:
                want_errors += 1
            else:
                want_loaded.append((r["title"], r["source"], t, r["url"]))
    got = [tuple(r) for r in outcome.appended().collect()]
    assert sorted(got, key=str) == sorted(want_loaded, key=str)
    summary = outcome.summary().collect()[0]
    assert (summary["files_processed"], summary["rows_loaded"], summary["errors"]) == (len(new), len(want_loaded), want_errors)
    per_file = outcome.results().collect()
    assert all(r["rows_parsed"] == r["rows_loaded"] + r["errors"] for r in per_file)
    quarantined = sl.load_rejects_quarantine(spark, sf001).count()
    assert quarantined == want_errors


def test_header_drift_lists_headerless_and_empty_files(spark, sf001):
    files = read_table(spark, sf001, "stage_files").collect()
    want = set()
    for f in files:
        if not CSV_NAME.fullmatch(f["path"]):
            continue
        rows = parse_file(f["path"], bytes(f["content"]))
        first = rows[0] if rows else None
        if first is None or (first["title"], first["source"], first["publishedAt"], first["url"]) != ("title", "source", "publishedAt", "url"):
            want.add((f["path"], len(rows)))
    got = {(r["file"], r["records"]) for r in sl.header_drift(spark, sf001).collect()}
    assert got == want


def test_stage_folder_reader_matches_content_parser(spark, odd):
    import os

    from tidewire.sources.stage import list_stage, read_stage_folder
    from tidewire.workspace import new_run_dir

    root = new_run_dir(spark, "test_stage_folder").removeprefix("file:")
    for f in read_table(spark, odd, "stage_files").collect():
        target = os.path.join(root, f["path"])
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "wb") as fh:
            fh.write(bytes(f["content"]))
    by_reader = sorted(_key(r.asDict()) for r in read_stage_folder(spark, root).collect())
    by_parser = sorted(_key(r.asDict()) for r in read_stage_rows(list_stage(spark, root)).collect())
    assert by_reader == by_parser
    assert len(by_parser) == sl.stage_parse_rows(spark, odd).count()


def test_random_stage_files_match_plain_reader(spark):
    import random

    from tidewire.sources.stage import read_stage_rows

    rng = random.Random(11)
    pieces = ["a", "b", " ", "é", "速", ",", '"', "\n", "\r\n", "NULL", "\\N", "2025-06-17T10:00:00Z"]

    def field():
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 4)))
        if rng.random() < 0.5 or any(c in text for c in ',"\r\n'):
            return " " * rng.randint(0, 1) + '"' + text.replace('"', '""') + '"' + " " * rng.randint(0, 1)
        return text

    def record():
        return ",".join(field() for _ in range(rng.choice([1, 2, 4, 4, 4, 6])))

    # Made-up stage files in the load dialect, with ragged rows and padded fields.
    files = []
    for i in range(30):
        lines = [record() for _ in range(rng.randint(0, 12))]
        ending = rng.choice(["\n", "\r\n"])
        body = ending.join(line for line in lines if line.strip(" ") != "") + (ending if rng.random() < 0.7 else "")
        files.append((f"s/f{i}.csv", 0, len(body.encode()), bytearray(body.encode())))
    df = spark.createDataFrame(files, "path STRING, modificationTime_s LONG, length LONG, content BINARY").select(
        "path", F.timestamp_seconds("modificationTime_s").alias("modificationTime"), "length", "content"
    )
    got = sorted(_key(r.asDict()) for r in read_stage_rows(df).collect())
    want = sorted(_key(r) for f in files for r in parse_file(f[0], bytes(f[3])))
    assert len(want) > 100
    assert any("\n" in (v or "") for r in want for v in r[2:])
    assert any(v is not None and v != v.strip(" ") for r in want for v in r[2:])
    assert got == want
