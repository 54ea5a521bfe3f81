"""Nearest neighbours against all inner products, over vectors made up for the tests."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewire.llm import neighbour_graph
from tidewire.llm.blocks import matrix
from tidewire.llm.neighbour_graph import CELL_COMPONENTS, cell_size, compared_neighbours, followed_links, nearest

SCHEMA = "vec_id long, embedding array<float>, node int, vector string"


def plain_nearest(rows: dict[int, list[float]], query: int, count: int) -> list[tuple[int, float]]:
    width = max(map(len, rows.values()))
    ids = np.array(sorted(rows))
    whole = np.array([np.pad(np.float32(rows[i]), (0, width - len(rows[i]))) for i in ids], np.float64)
    scores = whole @ whole[np.searchsorted(ids, query)]
    order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:count]
    return [(int(ids[i]), float(scores[i])) for i in order]


def answers(spark, rows: list[tuple], every: int, count: int) -> dict[int, list[tuple[int, float]]]:
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest(frame, frame.where(F.col("vec_id") % every == 0), count).collect()
    lists: dict = {}
    for row in sorted(found, key=lambda row: (row["query_id"], row["rank"])):
        lists.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(lists[row["query_id"]])
    return lists


def test_small_tables_are_answered_exactly(spark):
    pick = np.random.default_rng(1)
    vectors = {i: pick.normal(0, 1, 6).tolist() for i in range(90)}
    vectors |= {100 + i: vectors[4] for i in range(40)}  # more copies than a result holds
    vectors |= {200: vectors[1][:3], 210: [2.0]}
    odd = [None, [], [0.0] * 6, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5]
    rows = [(i, v, 1, "v") for i, v in vectors.items()] + [(300 + 10 * i, v, 1, "v") for i, v in enumerate(odd)]
    rows += [(None, vectors[1], 1, "v"), rows[7], rows[110]]
    found = answers(spark, rows, 10, 7)
    assert set(found) == {i for i in vectors if i % 10 == 0}
    for query, near in found.items():
        expected = plain_nearest(vectors, query, 7)
        assert [i for i, _ in near] == [i for i, _ in expected]
        assert np.allclose([s for _, s in near], [s for _, s in expected], rtol=1e-12)


def test_fewer_rows_than_asked_for_all_come_back(spark):
    rows = [(i, [1.0, float(i)], 1, "v") for i in range(4)]
    assert [i for i, _ in answers(spark, rows, 4, 20)[0]] == [1, 2, 3]
    assert answers(spark, rows[:1], 1, 20) == {}
    assert answers(spark, [], 1, 20) == {}


@pytest.mark.parametrize("spread", [0.2, 1.0])
def test_most_true_neighbours_are_found(spark, spread):
    pick = np.random.default_rng(3)
    centres = pick.normal(0, 1, (12, 48))
    vectors = centres[pick.integers(0, 12, 6000)] * (1 - spread) + pick.normal(0, spread, (6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    whole = dict(enumerate(vectors.tolist()))
    found = answers(spark, [(i, v, 1, "v") for i, v in whole.items()], 100, 20)
    shared = [len({i for i, _ in found[q]} & {i for i, _ in plain_nearest(whole, q, 20)}) for q in range(0, 6000, 100)]
    assert np.mean(shared) / 20 >= 0.9


def as_lists(rows: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))


def most_held(run) -> int:
    """The most bytes that ``run`` held in Python at once."""
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_a_task_holds_the_vectors_around_a_search_once():
    vectors = np.random.default_rng(5).normal(0, 1, (40_000, 64)).astype(np.float32)
    cut = pa.chunked_array([as_lists(vectors[:30_000]), as_lists(vectors[30_000:])])
    assert np.array_equal(matrix(cut, np.float32), vectors)
    assert most_held(lambda: matrix(cut, np.float32)) < 1.5 * vectors.nbytes
    links = pa.table({"node": [0], "others": [[7, 9]]})
    around = pa.concat_tables([links, pa.table({"node": np.arange(len(vectors)), "vector": cut})], promote_options="default")
    pools = pa.table({"node": [0], "vector": as_lists(vectors[:1]), "pool": [[0]], "scores": [[1.0]], "followed": [[False]]})
    found = []
    assert most_held(lambda: found.append(followed_links(pools, around))) < 1.5 * vectors.nbytes
    assert sorted(found[0]["pool"].to_pylist()[0]) == [0, 7, 9]


def test_cells_of_a_large_table_take_fewer_items():
    assert cell_size(512, 4800, 100_000, 64) == 512
    assert cell_size(512, 4800, 10**8, 64) * 4800 * 64 <= CELL_COMPONENTS


def test_lists_kept_in_parts_hold_the_same_best_neighbours(monkeypatch):
    pick = np.random.default_rng(6)
    vectors = pa.table({"other": np.arange(700), "vector": as_lists(pick.normal(0, 1, (700, 8)).astype(np.float32)), "worst": np.full(700, -np.inf, np.float32)})
    links = pa.table({"node": np.arange(700), "others": as_lists(pick.integers(0, 700, (700, 12))), "fresh": as_lists(np.ones((700, 12), bool))})

    def best() -> dict:
        lists = compared_neighbours(links, vectors)
        return neighbour_graph._lists(*neighbour_graph._flat(lists), neighbour_graph.NEIGHBOURS).to_pydict()

    whole = best()
    monkeypatch.setattr(neighbour_graph, "CELL_PAIRS", 1)
    assert best() == whole
