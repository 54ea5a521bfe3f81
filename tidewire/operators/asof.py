"""As-of joins: what was known at a moment, through running maxima instead of pairs of moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greatest_until(asked: DataFrame, events: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """``asked`` with the greatest of each of ``values`` over events of its key up to and including its ``time``.

    Null keys match each other, null values don't count, and a value is null where no event gave one.
    Both sides have ``key`` and ``time``; ``events`` has ``values`` and is best summed up per key and time
    first, as each key is ordered in one task.
    """
    both = asked.withColumn("_asked", F.lit(True)).unionByName(
        events.select(key, time, *values).withColumn("_asked", F.lit(False)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key).orderBy(time, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = both.select(*asked.columns, "_asked", *[F.max(value).over(so_far).alias(value) for value in values])
    return known.where(F.col("_asked")).drop("_asked")
