"""Small-memory summaries: frequent items, distinct counts and quantiles.

Frequent items use the Misra-Gries summary.  Each task keeps at most ``k`` counters per group:
after adding a batch it subtracts the (k+1)-th largest counter from all and keeps the ``k``
largest, zeros included, so equally common items don't all vanish.  Such summaries merge by adding counters, and each estimate undercounts the true
count by at most ``N / (k + 1)`` where ``N`` is the group's total, so ``k`` sets the error.
Only the summaries (at most ``k`` rows per group and task) are shuffled, not the raw items.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Task code of this module is shipped by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _prune(counts: pd.DataFrame, group_cols: list[str], k: int) -> pd.DataFrame:
    """Misra-Gries reduction: each group's ``k`` largest counts, less its (k+1)-th largest."""
    if counts.empty:
        return counts
    ordered = counts.sort_values(group_cols + ["_c"], ascending=[True] * len(group_cols) + [False], kind="stable")
    rank = ordered.groupby(group_cols, sort=False, dropna=False).cumcount() if group_cols else pd.Series(range(len(ordered)), index=ordered.index)
    cut_rows = ordered[rank == k]
    if group_cols:
        cut = cut_rows.set_index(group_cols)["_c"]
        keys = pd.MultiIndex.from_frame(ordered[group_cols]) if len(group_cols) > 1 else pd.Index(ordered[group_cols[0]])
        threshold = pd.Series(cut.reindex(keys).fillna(0).to_numpy(), index=ordered.index)
    else:
        value = cut_rows["_c"].iloc[0] if len(cut_rows) else 0
        threshold = pd.Series(value, index=ordered.index)
    ordered = ordered.assign(_c=ordered["_c"] - threshold)
    return ordered[rank < k]


def frequent_items(df: DataFrame, group_cols: list[str], item: str, k: int) -> DataFrame:
    """Misra-Gries estimates per group: ``group_cols, item, est`` (lower bounds of true counts).

    Null items are not counted.
    """
    cols = [*group_cols, item]
    src = df.select(*cols).where(F.col(item).isNotNull())
    schema = StructType([*[src.schema[c] for c in cols], StructField("_c", LongType())])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = pd.DataFrame({**{c: pd.Series(dtype=object) for c in cols}, "_c": pd.Series(dtype="int64")})
        for pdf in batches:
            if pdf.empty:
                continue
            batch = pdf.groupby(cols, sort=False, dropna=False).size().rename("_c").reset_index()
            merged = pd.concat([state, batch], ignore_index=True)
            merged = merged.groupby(cols, sort=False, dropna=False)["_c"].sum().reset_index()
            state = _prune(merged, group_cols, k)
        yield state.astype({"_c": "int64"})

    summaries = src.mapInPandas(summarize, schema)
    return summaries.groupBy(*cols).agg(F.sum("_c").alias("est"))


def top_frequent(df: DataFrame, group_cols: list[str], item: str, n: int, k: int) -> DataFrame:
    """The ``n`` items with the largest estimates per group (ties by item): ``group_cols, item, est``."""
    est = frequent_items(df, group_cols, item, k)
    if not group_cols:
        return est.orderBy(F.col("est").desc(), F.col(item).asc()).limit(n)
    w = Window.partitionBy(*group_cols).orderBy(F.col("est").desc(), F.col(item).asc())
    return est.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")


def distinct_estimate(df: DataFrame, group_cols: list[str], item: str, lg_k: int = 14) -> DataFrame:
    """HyperLogLog distinct-count estimate per group: ``group_cols, est``.

    The per-group sketches are mergeable, so daily sketches can be kept and combined later.
    """
    return df.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_k)).alias("est")
    )


def quantile_estimates(
    df: DataFrame, group_cols: list[str], value: str, quantiles: list[float], accuracy: int = 10_000
) -> DataFrame:
    """Per group: exact ``n`` and approximate quantiles (rank error at most ``n / accuracy``)."""
    return df.groupBy(*group_cols).agg(
        F.count(F.col(value)).alias("n"), F.percentile_approx(value, quantiles, accuracy).alias("_q")
    )
