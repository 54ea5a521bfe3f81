"""Bucketed sequence operators with tiny buckets, so that every stitch across buckets runs.

The inputs are made up: random offsets with holes and random times with repeats, exact
threshold gaps and events out of order.
"""

from __future__ import annotations

import datetime as dt
import random

from tidewire.operators.sequences import (
    behind_running_max,
    consecutive_gaps,
    offset_gaps,
    sessions,
    silences,
    value_changes,
)

EPOCH = dt.datetime(2025, 6, 17)
HOUR = 3_600_000_000


def _records(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for part in range(3):
        offset, t = 0, 0
        for _ in range(120):
            offset += rng.choice([1, 1, 1, 2, 5])
            t += rng.choice([0, 60, 600, 3 * 3600, 6 * 3600, 7 * 3600]) * 1_000_000
            jitter = -rng.choice([0, 0, 0, 5 * 3600]) * 1_000_000
            rows.append((part, offset, EPOCH + dt.timedelta(microseconds=t + jitter), rng.choice(["a", "b", "c"])))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "partition INT, offset BIGINT, timestamp TIMESTAMP, title STRING")


def _us(ts):
    return int((ts - EPOCH).total_seconds() * 1_000_000)


def test_offset_gaps_across_buckets(spark):
    rows = _records(spark)
    got = sorted(tuple(r) for r in offset_gaps(_df(spark, rows), ["partition"], "offset", bucket=4).collect())
    want = []
    for p in range(3):
        offs = sorted(o for q, o, _, _ in rows if q == p)
        want += [(p, a + 1, b - 1) for a, b in zip(offs, offs[1:]) if b > a + 1]
    assert got == sorted(want)


def test_running_max_across_buckets(spark):
    rows = _records(spark)
    got = sorted(tuple(r) for r in behind_running_max(_df(spark, rows), ["partition"], "offset", "timestamp", bucket=4).collect())
    want = []
    for p in range(3):
        best = None
        for _, o, ts, _ in sorted((r for r in rows if r[0] == p), key=lambda r: r[1]):
            if best is not None and _us(ts) < best:
                want.append((p, o, best - _us(ts)))
            best = _us(ts) if best is None else max(best, _us(ts))
    assert got == sorted(want)


def test_silences_and_sessions_at_exact_thresholds(spark):
    rows = _records(spark)
    df = _df(spark, rows)
    got_sil = sorted((r["partition"], _us(r["silent_from"]), _us(r["silent_to"])) for r in silences(df, ["partition"], "timestamp", 6 * HOUR).collect())
    got_ses = sorted((r["partition"], _us(r["session_start"]), _us(r["session_end"]), r["records"]) for r in sessions(df, ["partition"], "timestamp", 2 * HOUR).collect())
    want_sil, want_ses = [], []
    for p in range(3):
        times = sorted(_us(ts) for q, _, ts, _ in rows if q == p)
        want_sil += [(p, a, b) for a, b in zip(times, times[1:]) if b - a > 6 * HOUR]
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last <= 2 * HOUR:
                last, n = t, n + 1
            else:
                want_ses.append((p, start, last + 2 * HOUR, n))
                start, last, n = t, t, 1
        want_ses.append((p, start, last + 2 * HOUR, n))
    assert got_sil == sorted(want_sil)
    assert got_ses == sorted(want_ses)


def test_value_changes_and_gaps_across_buckets(spark):
    rows = _records(spark)
    df = _df(spark, rows)
    order = ["timestamp", "offset"]
    got = sorted((r["partition"], _us(r["timestamp"]), r["offset"], r["title"]) for r in value_changes(df, "partition", order, "title", "timestamp", bucket_us=HOUR).collect())
    want = []
    for p in range(3):
        prev = None
        for _, o, ts, title in sorted((r for r in rows if r[0] == p), key=lambda r: (r[2], r[1])):
            if prev is None or prev != title:
                want.append((p, _us(ts), o, title))
            prev = title
    assert got == sorted(want)
    gaps = sorted(tuple(r) for r in consecutive_gaps(df, "partition", "timestamp", bucket_us=HOUR).collect())
    want_gaps = []
    for p in range(3):
        times = sorted(_us(ts) for q, _, ts, _ in rows if q == p)
        want_gaps += [(p, b - a) for a, b in zip(times, times[1:])]
    assert gaps == sorted(want_gaps)


def test_rank_quantile_with_a_coarse_sketch(spark):
    import math

    from tidewire.operators.order_stats import rank_quantile

    rng = random.Random(3)
    # Made-up values with heavy ties and one very large group.
    rows = [("big", float(rng.choice(range(50)))) for _ in range(5000)] + [
        (f"g{i % 7}", rng.random()) for i in range(700)
    ]
    df = spark.createDataFrame(rows, "k STRING, v DOUBLE")
    for q in (0.5, 0.9, 0.01):
        got = {r["k"]: (r["n"], r["quantile"]) for r in rank_quantile(df, ["k"], "v", q, accuracy=50).collect()}
        for key in {k for k, _ in rows}:
            values = sorted(v for k, v in rows if k == key)
            rank = max(1, math.ceil(q * len(values)))
            assert got[key] == (len(values), values[rank - 1]), (key, q)
