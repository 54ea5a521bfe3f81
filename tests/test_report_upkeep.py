"""Reports by file, their freshness, and publishers that follow others, against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tests.conftest import data_root
from tidewire.plans import followers, report_upkeep, topic_health
from tidewire.sources.catalog import read_table
from tidewire.workspace import new_run_dir

# Made-up snapshot files: (file, line).
LINES = [
    ("good", '{"title":"a","URL":"u1"}'),
    ("good", '{"title":"a","URL":"u1"}'),
    ("good", '{"title":"b","title":"c"}'),
    ("good", " "),
    ("good", '{"URL":"nowhere"}'),
    ("broken", '{"url":"u1"}'),
    ("broken", '{"url":'),
    ("list", "[1]"),
    ("mixed", '{"url":"u1"}'),
    ("mixed", '{"Url":"u1"}'),
    ("bare", '{"title":"u1"}'),
    ("blank", ""),
]
TABLE = [("t1", "s", None, "u1"), ("t2", "s", None, "u1"), ("t3", "s", None, None)]


def test_files_are_read_by_path(spark):
    folder = f"{new_run_dir(spark, 'test_snapshots')}/lines"
    spark.createDataFrame([("a",), ("b",), ("",)], "value STRING").coalesce(1).write.text(folder)
    lines = report_upkeep.snapshot_file_lines(spark, folder).collect()
    assert sorted(r["line"] for r in lines) == ["", "a", "b"]
    assert len({r["file"] for r in lines}) == 1 and lines[0]["file"].endswith(".txt")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_follow_lags_equal_those_of_all_pairs(spark, folder):
    data = f"{data_root()}/{folder}"
    listed = {r["source"] for r in read_table(spark, data, "news_sources").collect()}
    first = {}
    for r in topic_health.articles(spark, data).selectExpr("title", "source", "unix_micros(timestamp) at").collect():
        if r["title"] is not None and r["source"] in listed:
            key = (r["title"], r["source"])
            first[key] = min(first.get(key, r["at"]), r["at"])
    worded = [(frozenset(re.findall(r"[^\W_]+", title.lower())), source, at) for (title, source), at in first.items()]
    lags = defaultdict(list)
    for words, leader, led in worded:
        for others, follower, followed in worded:
            if leader != follower and led < followed and words and others and len(words & others) >= 0.8 * len(words | others):
                lags[leader, follower].append(followed - led)
    expected = {pair: (len(some), sorted(some)[(len(some) - 1) // 2] / 1e6) for pair, some in lags.items()}
    assert expected
    assert {(r["leader"], r["follower"]): (r["pairs"], r["median_lag_s"]) for r in followers.headline_follow_lag(spark, data).collect()} == expected
