"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Every score that counts is exact, but most pairs are ruled out before they are scored.  A vector is
cut into segments, of which only the mean and the standard deviation are looked at.  The inner
product of two segments is their length times the product of the means, plus or minus at most their
length times the product of the deviations, and sums of these bound the score.  Pairs that may still
matter are looked at again in shorter segments, and scored at last.

Anchors and rows are dealt to cells, each of which compares a block of anchors with a group of rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.llm.blocks import apart, best_of, by_cell, dealt, every_part, matrix, same_width, usable
from tidewire.llm.tables import stored

#: Anchors and rows of one cell.
CELL_ANCHORS = 4096
CELL_ROWS = 16384
#: Rows compared at once, after which the scores still of interest are known better.
STEP_ROWS = 1024
#: Numbers of segments in which vectors are looked at, one after the other.
SEGMENTS = (4, 16, 32)
#: Relative rounding error allowed for in bounds.
ROUNDING = 1e-9


class Summaries:
    """Vectors with the mean and deviation of their segments, from long segments to short ones."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.length = float(np.sqrt((vectors**2).sum(axis=1)).max(initial=0))
        self.levels = []
        for segments in SEGMENTS:
            size = math.ceil(vectors.shape[1] / segments)
            if size > 1:
                padded = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1])))
                cut = padded.reshape(len(vectors), segments, size)
                self.levels.append((math.sqrt(size) * cut.mean(axis=2), math.sqrt(size) * cut.std(axis=2)))


def scores_between(anchors: Summaries, rows: Summaries, wanted: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Scores (anchors x rows) of the ``wanted`` pairs that may lie from ``least`` to ``most``; else NaN."""
    slack = ROUNDING * anchors.length * rows.length
    left = np.flatnonzero(wanted.any(axis=0))
    maybe = wanted[:, left]
    for (means, spreads), (row_means, row_spreads) in zip(anchors.levels, rows.levels, strict=True):
        middle, reach = means @ row_means[left].T, spreads @ row_spreads[left].T + slack
        maybe &= (middle + reach >= least[:, None]) & (middle - reach <= most[:, None])
        some = maybe.any(axis=0)
        left, maybe = left[some], maybe[:, some]
    scores = np.full(wanted.shape, np.nan)
    scores[:, left] = np.where(maybe, anchors.vectors @ rows.vectors[left].T, np.nan)
    return scores


def best_in_ranges(anchors: pa.Table, rows: pa.Table, same_label: bool, count: int) -> pa.Table:
    """Per anchor and range of scores, the ``count`` highest scores in it over rows of the same or of other labels.

    ``least`` and ``most`` of ``anchors`` hold the ends of the ranges.
    """
    a, r = same_width(matrix(anchors["vector"]), matrix(rows["vector"]))
    ids, row_ids = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    labels, row_labels = anchors["label"].to_numpy(), rows["label"].to_numpy()
    ranges = anchors["least"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    missing = np.arange(ranges.max(initial=0)) >= ranges[:, None]
    least = np.where(missing, np.inf, matrix(anchors["least"]))
    most = np.where(missing, -np.inf, matrix(anchors["most"]))
    summed, at_least = Summaries(a), least.copy()
    # Owners are numbered by anchor, then range.
    owner, score, row = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    for start in range(0, len(r) if least.size else 0, STEP_ROWS):
        step = slice(start, start + STEP_ROWS)
        wanted = ((labels[:, None] == row_labels[step]) == same_label) & (ids[:, None] != row_ids[step])
        scores = scores_between(summed, Summaries(r[step]), wanted, at_least.min(axis=1), most.max(axis=1))
        owners, found, places = [owner], [score], [row]
        for i in range(least.shape[1]):
            at, place = np.nonzero((scores >= at_least[:, i, None]) & (scores <= most[:, i, None]))
            owners.append(at * least.shape[1] + i)
            found.append(scores[at, place])
            places.append(place + start)
        owner, score, row = (np.concatenate(parts) for parts in (owners, found, places))
        best = best_of(owner, score, row_ids[row], count)
        owner, score, row = owner[best], score[best], row[best]
        # Once a range has enough rows, only scores as high as its last one can matter.
        last = np.flatnonzero(np.bincount(owner, minlength=least.size) == count)
        at_least.ravel()[last] = score[np.searchsorted(owner, last, side="right") - 1]
    anchor, place = owner // max(least.shape[1], 1), owner % max(least.shape[1], 1)
    return pa.table(
        {"anchor_id": ids[anchor], "most": most[anchor, place], "vec_id": row_ids[row], "score": score.astype(np.int64)}
    )


def search_in_ranges(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int) -> DataFrame:
    """``anchor_id, most, vec_id, score, rank``: what ``best_in_ranges`` finds over all ``rows``."""
    spark = rows.sparkSession
    n_anchors, n_rows = anchors.count(), rows.count()
    blocks = max(1, math.ceil(n_anchors / CELL_ANCHORS))
    groups = max(1, math.ceil(n_rows / CELL_ROWS), min(2 * spark.sparkContext.defaultParallelism, n_rows // STEP_ROWS))
    columns = ("vec_id", "label", "vector")
    row_cells = rows.select(*columns, dealt("vec_id", groups).alias("group"), every_part(blocks).alias("block"))
    anchor_cells = anchors.select(*columns, "least", "most", dealt("vec_id", blocks).alias("block"), every_part(groups).alias("group"))

    def compare(some_anchors: pa.Table, some_rows: pa.Table) -> pa.Table:
        return best_in_ranges(some_anchors, some_rows, same_label, count)

    found = (
        by_cell(apart(anchor_cells), blocks * groups, "block", "group")
        .cogroup(by_cell(row_cells, blocks * groups, "block", "group"))
        .applyInArrow(compare, "anchor_id long, most double, vec_id long, score long")
    )
    order = Window.partitionBy("anchor_id", "most").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    highest_percent: int = 100,
) -> DataFrame:
    """Hard negatives of every anchor and each of its positives, from ``vectors`` (``vec_id, embedding, label``).

    Scores are inner products of the components times ``scale``, rounded down to whole numbers; higher
    ones come first, ties by ``vec_id``.  An anchor's positives are its first ``positives`` other rows of
    the same label.  Its negatives for one of them are the first ``negatives`` rows of other labels that
    score from ``lowest_percent`` to ``highest_percent`` of it.  Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; where nothing qualifies, there is no row.

    Rows with a null ``vec_id``, label or vector, or with a component that is null or not finite, take no
    part.  Of rows with one ``vec_id`` the least (by label, then vector) counts.  Shorter vectors end in
    zeros.  Scores are exact below 2^53 in size.  An empty table gives no rows; further columns are ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    valid = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable("embedding")
    rows = (
        vectors.where(valid)
        .select("vec_id", F.struct("label", whole.alias("vector")).alias("row"), is_anchor.alias("is_anchor"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("row.label").cast("long").alias("label"), "row.vector", "is_anchor")
    )
    rows = stored(rows, "scaled_vectors")
    anchors = rows.where("is_anchor")

    def ends(*values: float) -> list[Column]:
        return [F.array(F.lit(value)).alias(name) for name, value in zip(("least", "most"), values, strict=True)]

    any_score = anchors.select("*", *ends(-math.inf, math.inf))
    near = search_in_ranges(any_score, rows, True, positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    near = stored(near, "nearest_positives")

    # Positives with one score have the same negatives.
    low, high = (F.col("positive_score") * percent / 100 for percent in (lowest_percent, highest_percent))
    wanted = near.select("anchor_id", F.struct(F.ceil(low).cast("double").alias("least"), F.floor(high).cast("double").alias("most")).alias("range"))
    wanted = wanted.groupBy("anchor_id").agg(F.collect_set("range").alias("ranges"))
    ranged = anchors.join(wanted.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "vector", F.col("ranges.least").alias("least"), F.col("ranges.most").alias("most")
    )
    found = search_in_ranges(ranged, rows, False, negatives)
    return (
        near.withColumn("most", F.floor(high).cast("double"))
        .join(found, ["anchor_id", "most"])
        .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
    )
