"""Passages that repeat, settled in whatever batches the sorted rows arrive, over texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidewire.llm import repeated_bytes
from tidewire.llm.repeated_bytes import DEPTH


def batches(rows: list[tuple], names: list[str], size: int) -> list[pa.RecordBatch]:
    columns = {name: list(column) for name, column in zip(names, zip(*rows, strict=True), strict=True)}
    return pa.table(columns).combine_chunks().to_batches(size)


@pytest.mark.parametrize("size", [1, 3, 1000])
def test_stretches_are_judged_alike_in_any_batches(size):
    pick = random.Random(5)
    rows = sorted((pick.randrange(60), pick.randrange(3), pick.randrange(6), False) for _ in range(150))
    found = set()
    for batch in repeated_bytes._judged_stretches(iter(batches(rows, ["digit", "body", "doc_id", "settled"], size))):
        found |= {tuple(row.values()) for row in batch.to_pylist()}
    expected = set()
    for digit, body, doc_id, _ in rows:
        whole = any(r[:2] == (digit, body) and r[2] < doc_id for r in rows)
        if whole or any(r[0] == digit and r[1] != body for r in rows):
            expected.add((doc_id, body, whole))
    assert found == expected


@pytest.mark.parametrize(("size", "at_once"), [(1, 4), (7, 20), (1000, 1000)])
def test_windows_are_compared_where_their_stretches_meet(monkeypatch, size, at_once):
    monkeypatch.setattr(repeated_bytes, "_TEXTS_AT_ONCE", at_once)
    pick = random.Random(6)
    passages = [pick.randbytes(DEPTH + 20) for _ in range(12)]
    rows = []
    for doc_id in range(90):
        digit = pick.choice([*[0] * 12, *range(12)])
        cut = pick.randrange(12)
        rows.append((digit, doc_id, 1, 1000 * doc_id, pick.randbytes(5) + passages[digit][cut : cut + DEPTH + 8] + pick.randbytes(5)))
    rows.sort(key=lambda row: row[0])
    covered, windows, runs = set(), [], 0
    for batch in repeated_bytes._repeated_windows(iter(batches(rows, ["digit", "doc_id", "version", "start", "part"], size))):
        for row in batch.to_pylist():
            if row["window"] is None:
                covered |= {(row["doc_id"], row["start"] + i) for i in range(row["size"])}
                runs += 1
            else:
                windows.append(row)
    first = {}
    for row in windows:
        first[row["window"]] = min(first.get(row["window"], row["doc_id"]), row["doc_id"])
    covered |= {(row["doc_id"], row["start"] + i) for row in windows if first[row["window"]] < row["doc_id"] for i in range(DEPTH)}

    earliest, expected = {}, set()
    for _, doc_id, _, start, part in sorted(rows, key=lambda row: row[1]):
        for i in range(len(part) - DEPTH + 1):
            if earliest.setdefault(part[i : i + DEPTH], doc_id) < doc_id:
                expected |= {(doc_id, start + i + j) for j in range(DEPTH)}
    assert covered == expected
    assert bool(windows) == (at_once < 1000)
    assert runs <= len(rows)
    assert np.all([row["size"] == DEPTH for row in windows])
