"""Compare a Spark result with a DuckDB statement of the same result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

PROJECT_TABLES = (
    "news_sources",
    "fetch_requests",
    "fetch_responses",
    "topic_records",
    "stage_files",
    "load_ledger",
    "loaded_articles",
    "snapshot_lines",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over views of the data folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NA:
        return None
    return v


def normalized(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows; else a short description of the difference."""
    cols = spark_df.columns
    got = normalized([tuple(r) for r in spark_df.collect()])
    names, ref = duckdb_rows(data_dir, sql)
    missing_cols = [c for c in cols if c not in names]
    if missing_cols:
        return False, f"the statement lacks columns {missing_cols}"
    pick = [names.index(c) for c in cols]
    want = normalized([tuple(r[i] for i in pick) for r in ref])
    if got == want:
        return True, f"{len(got)} rows equal"
    gs, ws = set(got), set(want)
    extra = [r for r in got if r not in ws][:3]
    lack = [r for r in want if r not in gs][:3]
    return False, f"spark {len(got)} rows, DuckDB {len(want)}; only in Spark: {extra}; only in DuckDB: {lack}"
