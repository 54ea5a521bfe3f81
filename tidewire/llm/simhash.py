"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Candidates come from the generalised pigeonhole principle.  The 64 bits are split into partitions,
and partition i gets a threshold t_i so that the thresholds add up to ``max_bits - partitions + 1``.
Two fingerprints within ``max_bits`` then differ in at most t_i bits of some partition (-1: never
looked at).  Correlated bits are grouped, and a dynamic programme picks the thresholds with the
least estimated work.  To find values within t bits of each other, t bits at a time are masked out
and equal rests are brought together, where every pair is compared.

Equal fingerprints are one item throughout, so exact copies cost nothing here.  A rest
shared by very many fingerprints is split into blocks, each pair of which is compared in a task of
its own.  Of the links found only those that connect something new are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import stored, table
from tidewire.operators.similarity import connected_components

BITS = 64
HASH_SEED = 42
#: Fingerprints with one shared key that are compared in one task; more are split into blocks.
BLOCK_FINGERPRINTS = 2048


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; zero if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(count, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > count
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, fp`` of every row of ``docs``."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fp"))


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have bits i and j both set."""

    def together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(fps, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": both.ravel()})

    sums = distinct.select("fp").mapInPandas(together, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in sums.collect():  # 4,096 rows at most
        both[row["pair"]] = row["n"]
    return distinct.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Bit numbers in groups of about equal size; correlated bits go together."""
    share = both / max(n, 1)
    set_share = np.diag(share)
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-12))
    correlation = np.abs(share - np.outer(set_share, set_share)) / np.outer(spread, spread)
    left = set(range(BITS))
    groups = []
    for k in range(partitions, 0, -1):
        group = [max(left, key=lambda b: (correlation[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < math.ceil((len(left) + len(group)) / k):
            nearest = max(left, key=lambda b: (correlation[b, group].mean(), -b))
            group.append(nearest)
            left.remove(nearest)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[dict[int, float]], total: int) -> list[int]:
    """One threshold per partition, adding up to ``total``, with the least sum of ``costs``."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for threshold, more in cost.items():
                option = (spent + more, [*chosen, threshold])
                if option < reached.get(used + threshold, (math.inf, [])):
                    reached[used + threshold] = option
        best = reached
    return best[total][1]


def _mask(bits: list[int]) -> int:
    """A signed 64-bit number with the given bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def probe_masks(distinct: DataFrame, max_bits: int, partitions: int) -> list[int]:
    """Masks such that fingerprints within ``max_bits`` are equal under at least one of them."""
    n, both = bit_statistics(distinct)
    groups = group_bits(n, both, partitions)
    masked = [F.col("fp").bitwiseAND(F.lit(_mask(group))) for group in groups]
    values = distinct.select(F.explode(F.array(*[F.struct(F.lit(i).alias("part"), m.alias("v")) for i, m in enumerate(masked)])))
    pairs = values.groupBy("col").agg(F.count(F.lit(1)).cast("double").alias("n")).groupBy("col.part").agg(F.sum(F.col("n") * F.col("n")).alias("pairs"))
    equal = {row["part"]: row["pairs"] for row in pairs.collect()}  # a row for each partition
    share = np.diag(both) / max(n, 1)
    odds = 2 * share * (1 - share) / np.maximum(share**2 + (1 - share) ** 2, 1e-12)  # of a bit differing
    costs = []
    for i, group in enumerate(groups):
        cost = {-1: 0.0}
        for t in range(max_bits + 1):
            # With t bits masked, pairs also meet that differ in these bits alone.
            keys = math.comb(len(group), t)
            meeting = sum(math.prod(1 + odds[b] for b in out) for out in combinations(group, t))
            cost[t] = keys * n + equal.get(i, 0.0) * meeting
        costs.append(cost)
    thresholds = allocate(costs, max_bits - partitions + 1)
    return [
        _mask([b for b in group if b not in out])
        for group, t in zip(groups, thresholds, strict=True)
        if t >= 0
        for out in combinations(group, t)
    ]


def link_runs(run: np.ndarray, fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within runs of equal ``run``: positions whose fingerprints differ in ``max_bits`` or fewer.

    All pairs of a run are compared; links between items already connected are left out.
    """
    parent = np.arange(len(run))

    def root(x: int) -> int:
        while parent[x] != x:
            x = int(parent[x])
        return x

    links, first, step = [], np.arange(len(run)), 1
    while True:
        first = first[first + step < len(run)]
        first = first[run[first] == run[first + step]]
        if not len(first):
            return links
        near = first[np.bitwise_count(fps[first] ^ fps[first + step]) <= max_bits]
        fresh = near[parent[near] != parent[near + step]]
        for a in fresh.tolist():
            x, y = root(a), root(a + step)
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, a + step))
        while len(fresh) and (parent[parent] != parent).any():
            parent = parent[parent]
        step += 1


def near_links(distinct: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """``a, b``: enough links to connect all ``node`` whose ``fp`` differ in ``max_bits`` or fewer."""

    def rest(mask: int, i: int) -> Column:
        return F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(mask)).alias("rest"))

    keys = distinct.select("node", "fp", F.explode(F.array(*[rest(mask, i) for i, mask in enumerate(masks)])).alias("key"))
    keys = keys.select("node", "fp", "key.*")
    sizes = keys.groupBy("mask", "rest").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK_FINGERPRINTS)
    own = F.pmod(F.xxhash64("fp"), F.col("blocks"))
    cells = (
        keys.join(sizes, ["mask", "rest"])
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", "fp", F.xxhash64("mask", "rest", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame) -> pd.DataFrame:
            found = link_runs(rows["cell"].to_numpy(), rows["fp"].to_numpy().view(np.uint64), max_bits)
            ends = np.array(found, dtype=np.int64).reshape(-1, 2)
            nodes = rows["node"].to_numpy()
            return pd.DataFrame({"a": nodes[ends[:, 0]], "b": nodes[ends[:, 1]]})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            whole = held["cell"] != held["cell"].iloc[-1]  # the last run may go on
            yield links(held[whole])
            held = held[~whole]
        if held is not None:
            yield links(held)

    return cells.repartition("cell").sortWithinPartitions("cell", "fp").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, partitions: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts link if their fingerprints differ in ``max_bits`` or fewer of 64 bits, and
    ``component_id`` is the least ``doc_id`` reached over links.  A text with fewer than
    ``shingle_words`` words is one shingle; null, empty and blank texts have fingerprint zero and link
    like any other.  Rows with a null ``doc_id`` take part but never name a component.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").cast("long").alias("node")), "distinct_fingerprints")
    named = distinct.where(F.col("node").isNotNull())
    links = stored(near_links(named, probe_masks(named, max_bits, partitions), max_bits), "near_links")
    linked = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    components = connected_components(linked, links)
    labels = distinct.join(components, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select("doc_id", "fp", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near copies it is in."""
    found = near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
