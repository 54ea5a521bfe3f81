"""Vectors as numpy matrices inside tasks, and sides of a search dealt to cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F


def matrix(lists: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A row for each list; shorter lists end in zeros, which leaves inner products as they are.

    The rows may fill much of a task's memory, so little is held besides them.
    """
    lengths = [chunk.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) for chunk in lists.chunks]
    width = max((int(some.max(initial=0)) for some in lengths), default=0)
    rows, start = np.zeros((len(lists), width), dtype), 0
    for chunk, some in zip(lists.chunks, lengths, strict=True):
        rows[start : start + len(some)][np.arange(width) < some[:, None]] = chunk.flatten().to_numpy(zero_copy_only=False)
        start += len(some)
    return rows


def same_width(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices cut to the narrower one; what the wider has beyond would meet zeros."""
    width = min(one.shape[1], other.shape[1])
    return one[:, :width], other[:, :width]


def best_of(owner: np.ndarray, score: np.ndarray, item: np.ndarray, most: int) -> np.ndarray:
    """Positions of the ``most`` greatest scores of each owner, in order, ties to the smaller item."""
    order = np.lexsort((item, -score, owner))
    sorted_owner = owner[order]
    starts = np.flatnonzero(np.r_[True, sorted_owner[1:] != sorted_owner[:-1]]) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < most]


def dealt(key: str, parts: int) -> Column:
    """The part, from 0, that a row goes to by its key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def every_part(parts: int) -> Column:
    """A row for each part."""
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def usable(vector: str, also_zero: bool = True) -> Column:
    """Whether a vector is there and all its components are numbers; ``also_zero``: zero vectors are too."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    other = F.lit(True) if also_zero else F.exists(vector, lambda x: x != 0)
    return F.coalesce(finite & other, F.lit(False))


def by_cell(df: DataFrame, cells: int, *keys: str) -> GroupedData:
    """``df`` grouped by cell, with several partitions for each so that few cells share a task.

    Left alone, Spark would put small cells together, though each may take long.
    """
    return df.repartition(4 * cells, *keys).groupBy(*keys)


def apart(df: DataFrame) -> DataFrame:
    """``df`` with columns of its own, so that it can be grouped together with a table it comes from."""
    return df.select(*[F.col(name).alias(name) for name in df.columns])
