"""Hard negatives against scores of all pairs, over small vectors made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewire.llm.hard_negatives import Summaries, hard_negatives, scores_between

SCHEMA = "vec_id long, embedding array<float>, label int, least int, row string"


def plain_negatives(rows: list[tuple], every: int) -> list[tuple]:
    kept = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        whole = [math.floor(256 * float(np.float32(x))) for x in vector]
        kept[vec_id] = min(kept.get(vec_id, (label, whole)), (label, whole))
    found = []
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, l) for i, (l, v) in kept.items() if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            hard = [row for row in scored if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            found += [(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(hard, 1)]
    return sorted(found)


def made_up_vectors(count: int, size: int) -> list[tuple]:
    """Vectors around a few centres, with copies, ties, zero vectors and odd ones."""
    pick = random.Random(5)
    centres = [[pick.gauss(0, 0.2) for _ in range(size)] for _ in range(4)]
    rows = []
    for i in range(count):
        vector = [x + pick.gauss(0, 0.15) for x in pick.choice(centres)]
        if i % 9 == 0:
            vector = [round(4 * x) / 4 for x in vector]
        rows.append((i, vector, pick.randrange(3), 1, "r"))
    rows += [(1000 + i, rows[3][1], i % 2, 1, "r") for i in range(30)]
    odd = [None, [], [0.0] * size, [None] * size, [math.nan] * size, [math.inf] * size, [0.5], rows[0][1][:5]]
    rows += [(2000 + 10 * i, vector, 1, 1, "r") for i, vector in enumerate(odd)]
    return [*rows, (None, rows[0][1], 1, 1, "r"), (3000, rows[0][1], None, 1, "r"), rows[10], (20, rows[7][1], 0, 1, "r")]


def test_negatives_equal_those_of_all_pairs(spark):
    for count, size in ((150, 64), (2500, 7)):
        rows = made_up_vectors(count, size)
        found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
        expected = plain_negatives(rows, 10)
        assert expected
        assert sorted(map(tuple, found.collect())) == expected


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_summaries_rule_out_only_pairs_outside_the_range():
    pick = np.random.default_rng(2)
    # Two halves far apart: segments tell most pairs apart without their scores.
    one, other = (np.repeat(pick.normal(0, 9, (40, 8)), 8, axis=1) + pick.normal(0, 1, (40, 64)) for _ in range(2))
    exact, least, most = one @ other.T, np.full(40, 500.0), np.full(40, 900.0)
    scores = scores_between(Summaries(one), Summaries(other), np.ones((40, 40), bool), least, most)
    inside = (exact >= 500) & (exact <= 900)
    assert np.array_equal(scores[inside], exact[inside])
    assert np.isnan(scores).mean() > 0.8
