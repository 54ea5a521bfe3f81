"""Exact order statistics per group without sorting a whole group in one task.

An approximate quantile sketch (``percentile_approx``, whose rank error is bounded by
``n / accuracy``) brackets the target rank.  Only rows inside the bracket are counted by value,
and a running sum over those few distinct values finds the exact value at the target rank.
Rows below the bracket are only counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


def lower_median(df: DataFrame, keys: list[str], value: str, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n`` (non-null values), ``median`` (value at rank ceil(n/2)), ``min``, ``max``.

    Columns: ``keys, n, median, min, max``.
    """
    return rank_quantile(df, keys, value, 0.5, accuracy).withColumnRenamed("quantile", "median")


def rank_quantile(df: DataFrame, keys: list[str], value: str, q: float, accuracy: int = ACCURACY) -> DataFrame:
    """Per group: ``n``, ``quantile`` (the value at rank ceil(q * n), exactly), ``min``, ``max``.

    Columns: ``keys, n, quantile, min, max``.
    """
    margin = 2.0 / accuracy
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
        F.percentile_approx("_v", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy).alias("_br"),
    )
    bracket = stats.select(*keys, F.col("_br")[0].alias("_lo"), F.col("_br")[1].alias("_hi"))
    counted = (
        vals.join(bracket, keys)
        .where(F.col("_v") <= F.col("_hi"))
        .select(*keys, F.when(F.col("_v") >= F.col("_lo"), F.col("_v")).alias("_v"))
        .groupBy(*keys, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    running = Window.partitionBy(*keys).orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.withColumn("_cum", F.sum("_c").over(running)).join(
        stats.select(*keys, F.greatest(F.ceil(F.col("n") * F.lit(q) - F.lit(1e-9)), F.lit(1)).alias("_r")), keys
    )
    picked = ranked.where(F.col("_v").isNotNull() & (F.col("_cum") >= F.col("_r"))).groupBy(*keys).agg(
        F.min("_v").alias("quantile")
    )
    return stats.drop("_br").join(picked, keys, "left").select(*keys, "n", "quantile", "min", "max")
