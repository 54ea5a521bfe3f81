"""Near-copies of titles: an exact word-set similarity join and its connected components.

Two sets with Jaccard similarity at least ``t`` share a number of words that follows from their
sizes.  Each set is keyed by every choice of as many of its words, so similar sets meet at a key
and no others do, however few different words are in use.  Sets with too many choices meet at
their rarest words instead and are compared there, in groups of bounded size.

Clusters need no list of all pairs, which can grow with the square of the titles: of the sets
that meet at a key, each is linked to the smallest, to which it is similar if it is to any.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb, floor

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import title_word_set
from tidewire.operators import native_pairs
from tidewire.operators.native_pairs import ceil_times
from tidewire.workspace import new_run_dir, written_once

# Keys of one set for each number of words that it may share with another.
MOST_KEYS = 1000
# Sets with a rare word in common that one task compares with as many others.
GROUP_SETS = 2000

_log = logging.getLogger(__name__)


def word_sets(titles: DataFrame, text: str = "title") -> DataFrame:
    """Distinct non-null texts with their non-empty word sets: ``text, words, n, set_key``.

    ``words`` is sorted and ``set_key`` joins it with spaces (words hold no spaces), so texts
    with the same set of words share one key.  The result is persisted because every later
    step reads it; a lost block is recomputed from its lineage.
    """
    words = F.array_sort(title_word_set(F.col(text)))
    return (
        titles.select(text)
        .where(F.col(text).isNotNull())
        .distinct()
        .select(text, words.alias("words"))
        .withColumn("n", F.size("words"))
        .where(F.col("n") > 0)
        .withColumn("set_key", F.array_join("words", " "))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )


def numbered_sets(sets: DataFrame) -> DataFrame:
    """The distinct word sets with a number each: ``id, set_key, words, n``.

    They are written once, so that the numbers stay.  Pairs of sets are passed on as numbers, which take
    little room however long the texts are.
    """
    distinct = sets.groupBy("set_key").agg(F.first("words").alias("words"), F.first("n").alias("n"))
    return written_once(distinct.select(F.monotonically_increasing_id().alias("id"), "set_key", "words", "n"), "word_sets")


def set_pairs(numbered: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct word sets with Jaccard >= ``threshold``: ``ia, ib, similarity``, ``ia < ib``.

    ``numbered`` is the output of ``numbered_sets``.  ``threshold`` is above 0 and below 1.
    """
    known = numbered.select("id", "words")
    with_words = _meeting_at_choices(numbered, threshold).join(known.toDF("ia", "wa"), "ia").join(known.toDF("ib", "wb"), "ib")
    sim = F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))
    short = with_words.select("ia", "ib", sim.alias("similarity")).where(F.col("similarity") >= F.lit(threshold) - F.lit(1e-12))
    return short.unionByName(_similar_long_sets(numbered, threshold, _similar_once))


def meeting_sets(numbered: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets that are passed on for being similar, among them all that are: ``ia, ib``, ``ia < ib``."""
    return _meeting_at_choices(numbered, threshold).unionByName(_similar_long_sets(numbered, threshold, _similar_once).select("ia", "ib"))


def linking_pairs(numbered: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of similar sets that connect all sets that chains of similar ones connect: ``ia, ib``.

    Their number grows with the sets and not with the pairs.  Sets that share enough words for their
    sizes are similar; the smallest set at a key needs the fewest, so it stands for the others.
    Choices of words are told apart by 64-bit hashes.
    """
    at_key = Window.partitionBy("shared", "key").orderBy("n", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = _choice_keys(numbered, threshold).withColumn("least", F.first(F.struct("n", "id")).over(at_key))
    enough = _shared_words(F.col("n") + F.col("least.n"), threshold) <= F.col("shared")
    short = met.where(enough & (F.col("id") != F.col("least.id"))).select(F.col("least.id").alias("ia"), F.col("id").alias("ib"))
    return short.unionByName(_similar_long_sets(numbered, threshold, _spanning).select("ia", "ib")).distinct()


def _shared_words(together, threshold: float):
    """The least number of words that similar sets with ``together`` words share."""
    return ceil_times(together, threshold / (1 + threshold))


def _least_long(threshold: float) -> int:
    """The least number of shared words with more than ``MOST_KEYS`` choices in the largest sets that can share just these."""
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must be above 0 and below 1, not {threshold}")
    shared = 1
    while comb(floor(shared / threshold + 1e-9), shared) <= MOST_KEYS:
        shared += 1
    return shared


def _meeting_at_choices(numbered: DataFrame, threshold: float) -> DataFrame:
    """Pairs of sets that have a choice of words in common, as many as similar sets share: ``ia, ib``, ``ia < ib``."""
    keys = _choice_keys(numbered, threshold)
    left, right = keys.alias("l"), keys.alias("r")
    met = (F.col("l.key") == F.col("r.key")) & (F.col("l.shared") == F.col("r.shared")) & (F.col("l.id") < F.col("r.id"))
    needed = _shared_words(F.col("l.n") + F.col("r.n"), threshold)
    # Spark would take the keys for as small as the sets they come from, and send them whole to every task.
    found = left.join(right.hint("merge"), met & (F.col("l.shared") == needed))
    return found.select(F.col("l.id").alias("ia"), F.col("r.id").alias("ib")).distinct()


def _choice_keys(numbered: DataFrame, threshold: float) -> DataFrame:
    """Per set, a key for every choice of as many words as it may share with a similar one: ``id, n, shared, key``."""
    least_long = _least_long(threshold)
    # Different sets have a word more together than they share, so small ones cannot be similar enough.
    large = numbered.where(F.col("n") >= F.lit(threshold / (1 - threshold) - 1e-9))
    short = large.where(ceil_times(F.col("n"), threshold) < least_long)
    # Each set becomes many keys, so the sets are dealt to all tasks although they are small.
    tasks = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = short.select("id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes")).repartition(tasks, "id")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, sets in batch.groupby(batch["hashes"].str.len()):
                for shared in range(int(np.ceil(n * threshold - 1e-9)), min(n, least_long - 1) + 1):
                    left_out = np.array(list(combinations(range(n), n - shared)), dtype=int)
                    for start in range(0, len(sets), 500):
                        some = sets.iloc[start : start + 500]
                        hashes = np.stack(some["hashes"].to_numpy())
                        whole = np.bitwise_xor.reduce(hashes, axis=1)[:, None]
                        keys = whole ^ np.bitwise_xor.reduce(hashes[:, left_out], axis=2)
                        yield pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), len(left_out)), "n": n, "shared": shared, "key": keys.ravel()})

    return hashed.mapInPandas(keyed, "id BIGINT, n INT, shared INT, key BIGINT")


def _rare_words_first(numbered: DataFrame) -> DataFrame:
    """Per set, the hashes of its words from rarest to most common: ``id, n, hashes``."""
    tokens = numbered.select("id", F.explode("words").alias("w")).select("id", F.xxhash64("w").alias("h"))
    freq = tokens.groupBy("h").agg(F.count(F.lit(1)).alias("df"))
    # Words per set are bounded by a title's length, so this collect stays small.
    ordered = tokens.join(freq, "h").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "h")))["h"].alias("hashes"))
    return ordered.select("id", F.size("hashes").alias("n"), "hashes")


def _similar_long_sets(numbered: DataFrame, threshold: float, chosen: Callable[[np.ndarray, Callable], tuple]) -> DataFrame:
    """Similar pairs of sets that share too many words for keys of choices: ``ia, ib, similarity``.

    A set of ``n`` words lacks few of those of a similar one, so one of its rarest is the rarest that they
    share.  Sets meet at these words.  Those at a common word are dealt to groups, and every two groups
    are compared in a task of their own.  ``chosen`` picks the pairs to pass on out of the similar ones.
    """
    least_long = _least_long(threshold)
    n = F.col("n")
    ordered = _rare_words_first(numbered.where(n >= least_long))
    keys = ordered.select("id", "hashes", F.explode(F.slice("hashes", 1, n - ceil_times(n, threshold) + 1)).alias("key"))
    sizes = keys.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).alias("groups"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    dealt = keys.join(sizes, "key").withColumn("own", F.pmod(F.xxhash64("id"), F.col("groups")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)))
    met = dealt.select("key", F.least("own", "other").alias("g"), F.greatest("own", "other").alias("h"), "id", "own", "hashes")

    def compared(sets: pd.DataFrame) -> pd.DataFrame:
        ids, own, sizes = sets["id"].to_numpy(), sets["own"].to_numpy(), sets["hashes"].str.len().to_numpy()
        row, word = np.repeat(np.arange(len(ids)), sizes), np.concatenate(sets["hashes"].to_numpy())
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rarer = place < np.repeat(place[word == sets["key"].iloc[0]], sizes)
        common = _common_words(row, word, len(ids))
        together = sizes[:, None] + sizes[None, :]
        similarity = common / (together - common)
        similar = (similarity >= threshold - 1e-12) & (np.ceil(together * (threshold / (1 + threshold)) - 1e-9) >= least_long)
        if sets["g"].iloc[0] != sets["h"].iloc[0]:
            similar &= own[:, None] != own[None, :]
        np.fill_diagonal(similar, False)
        a, b = chosen(similar, lambda: _common_words(row[rarer], word[rarer], len(ids)))
        return pd.DataFrame({"ia": np.minimum(ids[a], ids[b]), "ib": np.maximum(ids[a], ids[b]), "similarity": similarity[a, b]})

    return met.groupBy("key", "g", "h").applyInPandas(compared, "ia BIGINT, ib BIGINT, similarity DOUBLE")


def _common_words(row: np.ndarray, word: np.ndarray, sets: int) -> np.ndarray:
    """How many words every two of the ``sets`` rows have in common."""
    common = np.zeros((sets, sets), dtype=np.float32)
    _, column, uses = np.unique(word, return_inverse=True, return_counts=True)
    shared = uses > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    for start in range(0, int(shared.sum()), 1000):
        here = (column >= start) & (column < start + 1000)
        has = np.zeros((sets, 1000), dtype=np.float32)
        has[row[here], column[here] - start] = 1
        common += has @ has.T
    return common


def _similar_once(similar: np.ndarray, rarer_common: Callable[[], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every similar pair, but only at the rarest word that it shares."""
    return np.nonzero(np.triu(similar & (rarer_common() == 0)))


def _spanning(similar: np.ndarray, _: Callable[[], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Just enough similar pairs to connect all that they connect."""
    left, links = np.ones(len(similar), dtype=bool), [np.empty((2, 0), dtype=int)]
    for start in range(len(similar)):
        reached = np.array([start] if left[start] else [], dtype=int)
        left[reached] = False
        while len(reached):
            near = similar[reached] & left
            found = np.flatnonzero(near.any(axis=0))
            links.append(np.stack([reached[near[:, found].argmax(axis=0)], found]))
            left[found] = False
            reached = found
    a, b = np.concatenate(links, axis=1)
    return a, b


def similar_pairs(titled: DataFrame, threshold: float = 0.8, text: str = "title") -> DataFrame:
    """All pairs of texts with word-set Jaccard >= ``threshold``: ``a, b, similarity``, ``a < b``.

    ``titled`` is the output of ``word_sets``.  Texts sharing one word set pair with each other
    at similarity 1; texts of two similar sets pair through their sets.
    """
    sets = numbered_sets(titled)
    pairs = native_pairs.set_pairs(sets, threshold)
    t = titled.select(F.col(text).alias("_t"), "set_key")
    same = (
        t.alias("x")
        .join(t.alias("y"), (F.col("x.set_key") == F.col("y.set_key")) & (F.col("x._t") < F.col("y._t")))
        .select(F.col("x._t").alias("a"), F.col("y._t").alias("b"), F.lit(1.0).alias("similarity"))
    )
    by_number = t.join(sets.select("set_key", "id"), "set_key").select("_t", "id")
    across = (
        pairs.join(by_number.toDF("ta", "ia"), "ia")
        .join(by_number.toDF("tb", "ib"), "ib")
        .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"), "similarity")
    )
    return same.unionByName(across)


def text_clusters(titled: DataFrame, threshold: float = 0.8, text: str = "title") -> DataFrame:
    """Connected components of texts linked by chains of similar word sets: ``text, component``.

    Components are found over numbered word sets, so texts that share a set are never paired.
    ``component`` is a number as text.
    """
    sets = numbered_sets(titled)
    edges = linking_pairs(sets, threshold).select(F.col("ia").alias("a"), F.col("ib").alias("b"))
    comp = connected_components(sets.select(F.col("id").alias("node")), edges)
    by_key = sets.select("set_key", F.col("id").alias("node")).join(comp, "node")
    return titled.select(text, "set_key").join(by_key, "set_key").select(text, F.col("component").cast("string").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "node") -> DataFrame:
    """Label every node with the least node of its component: ``node, component``.

    Min-label propagation over undirected ``edges`` (``a, b``) until no label changes.  The
    edges and each round's labels are written as tables in a run folder under the shared
    checkpoint folder, which cuts the lineage and computes every round once.  With pointer
    jumping the rounds grow with the logarithm of the longest chain of near-copies, not with
    the data size.
    """
    spark = nodes.sparkSession
    root = new_run_dir(spark, "components")
    edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    ).write.parquet(f"{root}/edges")
    both = spark.read.parquet(f"{root}/edges")
    nodes.select(F.col(node).alias("v"), F.col(node).alias("label")).write.parquet(f"{root}/round=0")
    labels = spark.read.parquet(f"{root}/round=0")
    rounds = 0
    while True:
        incoming = both.join(labels.withColumnRenamed("v", "src"), "src").groupBy(F.col("dst").alias("v")).agg(
            F.min("label").alias("_in")
        )
        stepped = labels.join(incoming, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_in"), F.col("label"))).alias("label"), F.col("label").alias("_old")
        )
        # Pointer jumping: a node also takes its label's label, which lies in the same component,
        # so long chains shorten by half each round instead of by one edge.
        hops = stepped.select(F.col("v").alias("label"), F.col("label").alias("_hop"))
        updated = stepped.join(hops, "label", "left").select(
            "v",
            F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"),
            (F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))) < F.col("_old")).alias("_changed"),
        )
        rounds += 1
        path = f"{root}/round={rounds}"
        updated.write.parquet(path)
        written = spark.read.parquet(path)
        labels = written.drop("_changed")
        if written.where(F.col("_changed")).limit(1).count() == 0:
            break
    _log.info("connected components converged after %d rounds", rounds)
    return labels.select(F.col("v").alias(node), F.col("label").alias("component"))
