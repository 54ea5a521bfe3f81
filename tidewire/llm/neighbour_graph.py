"""Approximate nearest neighbours by inner product, over a graph that links near vectors.

The graph is built by NN-descent.  Every vector starts with its best neighbours within a few random
groups.  Then, round after round, the neighbours of each vector are joined to it and compared with one
another, as neighbours of one vector are often near each other, and each keeps the best it has seen.
Pairs that met before are skipped.

A search starts at the query's own vector and goes greedily from the best vectors found so far to their
neighbours.  The scores it ends with are computed anew from the original vectors.

Work is dealt to cells of bounded size.  A vector goes only once to each cell that needs it.  Equal
vectors are one node of the graph, which keeps as many of its row ids as a result can hold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.llm.blocks import apart, best_of, by_cell, dealt, matrix, usable
from tidewire.llm.tables import Stored, stored, table

#: Neighbours that each node keeps, and of the nodes that keep it, how many count as neighbours too.
NEIGHBOURS = 40
#: Random groups that each node starts in, and their size.
START_GROUPS = 3
GROUP_NODES = 1024
#: Most rounds of the descent; it ends earlier once fewer than this share of the neighbours changes.
ROUNDS = 5
SETTLED = 0.02
#: Nodes a search holds, how many of them it follows in one step, and its most steps.
POOL = 150
FOLLOWED = 60
STEPS = 6
#: Nodes, and queries, of one cell.
CELL_NODES = 12_000
CELL_QUERIES = 512
#: Components of all vectors that meet in one cell.  Once a table has more, cells take fewer nodes and queries.
CELL_COMPONENTS = 1 << 26
#: Pairs that a cell holds before it keeps only the best of each node.
CELL_PAIRS = 1 << 22
#: Neighbour lists compared at once.
LISTS = 256

_LISTS = pa.schema([("node", pa.int64()), ("neighbours", pa.list_(pa.int64())), ("scores", pa.list_(pa.float32())), ("fresh", pa.list_(pa.bool_()))])
_LISTS_DDL = "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
_POOLS_DDL = "node long, cell int, vector array<float>, pool array<long>, scores array<float>, followed array<boolean>"


def cells(spark: SparkSession, count: int, size: int) -> int:
    """Cells for ``count`` items: as many as there are cores or a multiple, unless they would be tiny."""
    cores = spark.sparkContext.defaultParallelism
    return max(1, min(math.ceil(count / size / cores) * cores, math.ceil(count / min(size, 64))))


def cell_size(most: int, needed: int, count: int, width: int) -> int:
    """Items of a cell, at most ``most``, if each needs up to ``needed`` of ``count`` vectors with ``width`` components."""
    held = CELL_COMPONENTS // max(width, 1)
    return most if count <= held else max(1, min(most, held // needed))


def _lists(node: np.ndarray, neighbour: np.ndarray, score: np.ndarray, fresh: np.ndarray, most: int) -> pa.Table:
    """The ``most`` best neighbours of each node as lists; of a neighbour that repeats, one that is not fresh counts."""
    first = np.lexsort((fresh, neighbour, node))
    node, neighbour, score, fresh = node[first], neighbour[first], score[first], fresh[first]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (neighbour[1:] != neighbour[:-1])
    new &= neighbour != node
    node, neighbour, score, fresh = node[new], neighbour[new], score[new], fresh[new]
    best = best_of(node, score, neighbour, most)
    node = node[best]
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]]) if len(node) else best
    offsets = pa.array(np.r_[starts, len(node)].astype(np.int32))
    values = (neighbour[best], score[best].astype(np.float32), fresh[best])
    return pa.table([pa.array(node[starts]), *[pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]], schema=_LISTS)


def _flat(lists: pa.Table) -> tuple[np.ndarray, ...]:
    """``node, neighbour, score, fresh`` with an entry for each neighbour."""
    lengths = lists["neighbours"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    values = [lists[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("neighbours", "scores", "fresh")]
    return np.repeat(lists["node"].to_numpy(), lengths), *values


def best_lists(parts: DataFrame, parts_of: int) -> DataFrame:
    """One list for each node from any number of partial ones."""

    def merge(lists: pa.Table) -> pa.Table:
        return _lists(*_flat(lists.drop_columns(["cell"])), NEIGHBOURS)

    # Nodes are merged on their own, so each task takes few of them.
    return parts.withColumn("cell", dealt("node", 4 * parts_of)).repartition(4 * parts_of, "cell").groupBy("cell").applyInArrow(merge, _LISTS_DDL)


def first_lists(nodes: DataFrame, count: int) -> DataFrame:
    """The best neighbours of each node within each of its random groups."""

    def compare(group: pa.Table) -> pa.Table:
        ids, vectors = group["node"].to_numpy(), matrix(group["vector"], np.float32)
        found = []
        for start in range(0, len(ids), LISTS):
            scores = vectors[start : start + LISTS] @ vectors.T
            scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
            most = min(NEIGHBOURS, len(ids) - 1)
            best = np.argpartition(-scores, most - 1, axis=1)[:, :most] if most else np.zeros((len(scores), 0), np.int64)
            found.append((np.repeat(ids[start : start + LISTS], most), ids[best].ravel(), np.take_along_axis(scores, best, 1).ravel()))
        node, neighbour, score = (np.concatenate(part) for part in zip(*found, strict=True))
        return _lists(node, neighbour, score, np.ones(len(node), bool), NEIGHBOURS)

    groups = math.ceil(count / GROUP_NODES)
    turns = F.explode(F.sequence(F.lit(0), F.lit(START_GROUPS - 1 if groups > 1 else 0)))
    grouped = nodes.select("node", "vector", turns.alias("turn")).withColumn("group", F.pmod(F.xxhash64("node", "turn"), F.lit(groups)))
    return grouped.groupBy("turn", "group").applyInArrow(compare, _LISTS_DDL)


def linked(graph: DataFrame) -> DataFrame:
    """``node, others, fresh``: the neighbours of each node, and in a row of their own the best of those that have it as one."""
    edges = graph.select(F.col("node").alias("other"), F.inline(F.arrays_zip("neighbours", "scores", "fresh")))
    nearest = Window.partitionBy("neighbours").orderBy(F.desc("scores"), "other")
    back = edges.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= NEIGHBOURS)
    lists = back.groupBy(F.col("neighbours").alias("node")).agg(F.collect_list(F.struct("other", "fresh")).alias("back"))
    return graph.select("node", F.col("neighbours").alias("others"), "fresh").unionByName(
        lists.select("node", F.col("back.other").alias("others"), F.col("back.fresh").alias("fresh"))
    )


def compared_neighbours(links: pa.Table, vectors: pa.Table) -> pa.Table:
    """Partial lists, any number for a node, from comparing the neighbours of each node with one another and with the node."""
    ids, worst, rows = vectors["other"].to_numpy(), vectors["worst"].to_numpy(), matrix(vectors["vector"], np.float32)
    order = np.argsort(ids)
    lengths = links["others"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    others, fresh = (links[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("others", "fresh"))
    # The node itself is one of those compared.
    owners = np.unique(links["node"].to_numpy())
    owner = np.r_[np.repeat(links["node"].to_numpy(), lengths), owners]
    place = order[np.searchsorted(ids, np.r_[others, owners], sorter=order)]
    fresh = np.r_[fresh, np.zeros(len(owners), bool)]
    by_owner = np.lexsort((fresh, place, owner))
    repeated = np.zeros(len(owner), bool)
    repeated[1:] = (np.diff(owner[by_owner]) == 0) & (np.diff(place[by_owner]) == 0)
    by_owner = by_owner[~repeated]
    owner, place, fresh = owner[by_owner], place[by_owner], fresh[by_owner]
    starts = np.r_[np.searchsorted(owner, owners), len(owner)]
    lists, found = [_LISTS.empty_table()], []
    for start in range(0, len(owners), LISTS):
        cut = starts[start : start + LISTS + 1]
        lengths, some = np.diff(cut), slice(cut[0], cut[-1])
        at = (np.repeat(np.arange(len(lengths)), lengths), np.arange(cut[0], cut[-1]) - np.repeat(cut[:-1], lengths))
        members = np.zeros((len(lengths), lengths.max()), np.int64)
        here, new = np.zeros(members.shape, bool), np.zeros(members.shape, bool)
        members[at], here[at], new[at] = place[some], True, fresh[some]
        picked = rows[members]
        scores = picked @ picked.transpose(0, 2, 1)
        better = (scores > worst[members][:, :, None]) & here[:, :, None] & here[:, None, :] & (new[:, :, None] | new[:, None, :])
        i, j, k = np.nonzero(better)
        found.append((members[i, j], members[i, k], scores[i, j, k]))
        if start + LISTS >= len(owners) or sum(len(part[0]) for part in found) > CELL_PAIRS:
            node, neighbour, score = (np.concatenate(part) for part in zip(*found, strict=True))
            lists.append(_lists(ids[node], ids[neighbour], score, np.ones(len(node), bool), NEIGHBOURS))
            found = []
    return pa.concat_tables(lists).combine_chunks()


def neighbour_graph(nodes: DataFrame, count: int, width: int) -> DataFrame:
    """``node, neighbours, scores, fresh`` for ``nodes`` (``node, vector``), which are ``count`` in number, ``width`` the longest."""
    parts = cells(nodes.sparkSession, count, cell_size(CELL_NODES, 1 + 2 * NEIGHBOURS, count, width))
    graph = Stored(best_lists(first_lists(nodes, count), parts), "neighbours")
    for _ in range(ROUNDS if count > GROUP_NODES else 0):
        links = linked(graph.rows).withColumn("cell", dealt("node", parts))
        full = F.size("scores") == NEIGHBOURS
        worst = graph.rows.select("node", F.when(full, F.array_min("scores")).otherwise(float("-inf")).cast("float").alias("worst"))
        known = nodes.join(worst, "node", "left").select(
            F.col("node").alias("other"), "vector", F.coalesce("worst", F.lit(float("-inf")).cast("float")).alias("worst")
        )
        needed = links.select("cell", F.explode("others").alias("other")).unionByName(links.select("cell", F.col("node").alias("other")))
        needed = needed.distinct().join(known, "other")
        sides = by_cell(links, parts, "cell").cogroup(by_cell(apart(needed), parts, "cell"))
        found = sides.applyInArrow(lambda lists, vectors: compared_neighbours(lists, vectors), _LISTS_DDL)
        old = graph.rows.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        before, graph = graph, Stored(best_lists(old.unionByName(found), parts), "neighbours")
        before.discard()
        changed = graph.rows.agg(F.sum(F.size(F.filter("fresh", lambda x: x)))).first()[0] or 0
        if changed < SETTLED * count * NEIGHBOURS:
            break
    return graph.rows


def followed_links(pools: pa.Table, around: pa.Table) -> pa.Table:
    """One step of some searches: score the neighbours of the nodes followed and keep the best."""
    ids, vectors = around["node"].to_numpy(), matrix(around["vector"], np.float32)
    order = np.flatnonzero(around["vector"].is_valid().to_numpy())
    order = order[np.argsort(ids[order])]
    ids = ids[order]
    lists = around.select(["node", "others"]).filter(around["others"].is_valid()).combine_chunks()
    linked_to = lists["others"].combine_chunks()
    lengths, linked_to = linked_to.value_lengths().to_numpy(zero_copy_only=False), linked_to.flatten().to_numpy(zero_copy_only=False)
    others = dict(zip(lists["node"].to_pylist(), np.split(linked_to, np.cumsum(lengths))[:-1], strict=True))
    out = {"pool": [], "scores": [], "followed": []}
    queries = matrix(pools["vector"], np.float32)
    for query, row in zip(queries, pools.select(list(out)).to_pylist(), strict=True):
        pool, scores, followed = np.array(row["pool"]), np.array(row["scores"], np.float32), np.array(row["followed"])
        now = np.flatnonzero(~followed)[:FOLLOWED]
        followed[now] = True
        met = np.unique(np.concatenate([others[node] for node in pool[now].tolist() if node in others] or [pool[:0]]))
        met = np.setdiff1d(met, pool, assume_unique=True)
        near = vectors[order[np.searchsorted(ids, met)]] @ query[: vectors.shape[1]] if len(met) else scores[:0]
        pool, scores, followed = np.r_[pool, met], np.r_[scores, near], np.r_[followed, np.zeros(len(met), bool)]
        best = np.lexsort((pool, -scores))[:POOL]
        for name, values in zip(out, (pool, scores, followed), strict=True):
            out[name].append(values[best])
    kept = pools.drop_columns(list(out))
    for name, kind in zip(out, (pa.int64(), pa.float32(), pa.bool_()), strict=True):
        kept = kept.append_column(name, pa.array(out[name], pa.list_(kind)))
    return kept


def search(graph: DataFrame, nodes: DataFrame, queries: DataFrame, count: int, width: int) -> DataFrame:
    """``node, pool``: for each of ``queries`` (``node``) the nodes with the greatest inner products found, best first.

    ``nodes`` are as for ``neighbour_graph``.
    """
    spark = nodes.sparkSession
    around = stored(linked(graph).groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")), "neighbours_both_ways")
    parts = cells(spark, queries.count(), cell_size(CELL_QUERIES, FOLLOWED * 2 * NEIGHBOURS, count, width))
    start = queries.join(nodes, "node").withColumn("cell", dealt("node", parts))
    own = F.aggregate("vector", F.lit(0.0).cast("float"), lambda total, x: (total + x * x).cast("float"))
    pools = Stored(
        start.select("node", "cell", "vector", F.array("node").alias("pool"), F.array(own).alias("scores"), F.array(F.lit(False)).alias("followed")),
        "search_pools",
    )
    for _ in range(STEPS):
        # Pools are in order, so these are the best not followed yet.
        waiting = F.filter(F.arrays_zip("pool", "followed"), lambda x: ~x["followed"])
        followed = pools.rows.select("cell", F.explode(F.slice(waiting, 1, FOLLOWED)["pool"]).alias("node")).distinct()
        lists = Stored(followed.join(around, "node").select("cell", "node", "others"), "followed_neighbours")
        met = lists.rows.select("cell", F.explode("others").alias("node")).distinct().join(nodes.select("node", "vector"), "node")
        here = lists.rows.withColumn("vector", F.lit(None).cast("array<float>")).unionByName(
            met.withColumn("others", F.lit(None).cast("array<long>"))
        )
        sides = by_cell(pools.rows, parts, "cell").cogroup(by_cell(apart(here), parts, "cell"))
        stepped = sides.applyInArrow(lambda some, around: followed_links(some, around), _POOLS_DDL)
        before, pools = pools, Stored(stepped, "search_pools")
        before.discard()
        lists.discard()
        if pools.rows.where(F.exists("followed", lambda x: ~x)).isEmpty():
            break
    return pools.rows.select("node", "pool")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` rows of ``vectors`` (``vec_id, embedding``) nearest to each of ``queries`` (``vec_id``) found.

    Nearness is the inner product in double precision.  Returns ``query_id, rank, vec_id, score``, nearest
    first, ties by ``vec_id``; a query is one of the rows and never its own neighbour.  Fewer rows come back
    only if there are no more.  Which rows are found is approximate, their scores are exact.

    Rows with a null ``vec_id`` or vector, with a component that is null or not finite, or with nothing but
    zeros take no part.  Of rows with one ``vec_id`` the one with the least vector counts.  Shorter vectors
    end in zeros.  An empty table gives no rows; further columns are ignored.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable("embedding", also_zero=False))
    rows = stored(valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding")), "vectors")
    largest, width = rows.agg(
        F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double"))))), F.max(F.size("embedding"))
    ).first()
    largest, width = largest or 1.0, width or 0
    # A result holds no more than this many copies of one vector, the query left out.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    copies = rows.withColumn("copy", copy).where(F.col("copy") <= count + 1)
    nodes = stored(
        copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("vec_ids"))
        .withColumn("vector", F.transform("embedding", lambda x: (x.cast("double") / largest).cast("float"))),
        "distinct_vectors",
    )
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct().join(rows, "vec_id")
    asked = stored(asked.join(nodes.select("embedding", "node"), "embedding").select(F.col("vec_id").alias("query_id"), "node"), "queries")
    places = nodes.select("node", "vector")
    size = places.count(), width
    pools = search(neighbour_graph(places, *size), places, asked.select("node").distinct(), *size)

    product = F.zip_with("asked", "embedding", lambda a, b: F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0)))
    near = (
        pools.select(F.col("node").alias("query"), F.explode(F.slice("pool", 1, 2 * count + 1)).alias("node"))
        .join(nodes.select("node", "embedding", "vec_ids"), "node")
        .join(nodes.select(F.col("node").alias("query"), F.col("embedding").alias("asked")), "query")
        .select("query", F.explode("vec_ids").alias("vec_id"), F.aggregate(product, F.lit(0.0), lambda total, x: total + x).alias("score"))
    )
    best = F.struct((-F.col("score")).alias("order"), "vec_id", "score")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    lists = near.withColumn("place", place).where(F.col("place") <= count + 1).groupBy("query").agg(F.array_sort(F.collect_list(best)).alias("best"))
    answers = asked.join(lists, asked["node"] == lists["query"])
    others = F.slice(F.filter("best", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return answers.select("query_id", F.posexplode(others).alias("place", "found")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
