"""Results that grow run by run, and headlines that several publishers carry, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import pytest
from tidewire.plans import followers
from tidewire.sources.catalog import read_table
from tidewire.sources.snapshots import read_jsonl
from tidewire.workspace import new_run_dir

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def test_lines_of_a_split_file_keep_their_numbers(spark):
    folder = new_run_dir(spark, "test_split_lines")
    # Made-up lines of very different length, some of them blank.
    lines = ["" if n % 11 == 0 else f'{{"url": "{n}", "title": "{"x" * (n % 97)}"}}' for n in range(1, 3001)]
    spark.createDataFrame([("\r\n".join(lines),), ('{"url": "1"}',)], "value STRING").repartition(2).write.text(folder)
    settings = {"spark.sql.files.maxPartitionBytes": "10000", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        assert spark.read.text(folder).rdd.getNumPartitions() > 5
        found = Counter((r["line_no"], r["line"]) for r in read_jsonl(spark, folder).collect())
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert found == Counter([(n, line) for n, line in enumerate(lines, 1) if line] + [(1, '{"url": "1"}')])


def words_of(title):
    return frozenset(re.findall(r"[^\W_]+", title.lower()))


def confirmed_by_all_pairs(first):
    """``first`` maps (title, source) to its time; every pair is compared."""
    worded = [(title, source, at, words_of(title)) for (title, source), at in first.items() if words_of(title)]
    found = set()
    for title, source, at, words in worded:
        later = [
            (b, other)
            for _, other, b, others in worded
            if other != source and at < b <= at + dt.timedelta(hours=48) and len(words & others) >= 0.8 * len(words | others)
        ]
        if later:
            found.add((title, source, at, *min(later)))
    return found


def test_confirmed_headlines_equal_those_of_all_pairs(spark):
    # Made-up headlines: near-copies, other word orders, ties, and times around the limit of two days.
    pick = random.Random(5)
    words = [f"word{n}" for n in range(9)]
    texts = [" ".join(pick.sample(words, pick.randint(7, 9))) for _ in range(30)] + ["Short one", "short ONE!", "...", ""]
    start = dt.datetime(2025, 7, 1)
    first = {(pick.choice(texts), f"s{pick.randint(0, 5)}"): start + dt.timedelta(hours=12 * pick.randint(0, 16)) for _ in range(120)}
    rows = [(title, source, at) for (title, source), at in first.items()]
    breaks = spark.createDataFrame(rows, "title STRING, source STRING, broke_at TIMESTAMP")
    expected = confirmed_by_all_pairs(first)
    assert 0 < len(expected) < len(rows)
    assert set(map(tuple, followers.confirmed_headlines(breaks).collect())) == expected
