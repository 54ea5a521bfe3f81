"""Order-dependent operators that stay parallel when one key holds a large share of rows.

A per-key window would sort a whole hot key (one publisher, one topic partition, one url) in a
single task.  These operators cut each key's range into fixed-width buckets (offset ranges or
time ranges), do the row-level work inside a bucket, and stitch buckets together through a
small per-bucket summary.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.timestamps import utc_micros

OFFSET_BUCKET = 1 << 20


def _bucket(value: Column, width: int) -> Column:
    return F.floor(value / F.lit(width)).cast("bigint")


def offset_gaps(records: DataFrame, keys: list[str], pos: str = "offset", bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Maximal runs of missing positions between the least and greatest present one.

    Columns: ``keys, gap_start, gap_end``.
    """
    b = records.select(*keys, F.col(pos).alias("_p")).distinct().withColumn("_b", _bucket(F.col("_p"), bucket))
    inside = (
        b.withColumn("_next", F.lead("_p").over(Window.partitionBy(*keys, "_b").orderBy("_p")))
        .where(F.col("_next") > F.col("_p") + 1)
        .select(*keys, (F.col("_p") + 1).alias("gap_start"), (F.col("_next") - 1).alias("gap_end"))
    )
    summary = b.groupBy(*keys, "_b").agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi"))
    between = (
        summary.withColumn("_next_lo", F.lead("_lo").over(Window.partitionBy(*keys).orderBy("_b")))
        .where(F.col("_next_lo") > F.col("_hi") + 1)
        .select(*keys, (F.col("_hi") + 1).alias("gap_start"), (F.col("_next_lo") - 1).alias("gap_end"))
    )
    return inside.unionByName(between)


def behind_running_max(
    records: DataFrame, keys: list[str], pos: str, ts: str, bucket: int = OFFSET_BUCKET
) -> DataFrame:
    """Records whose time is earlier than the greatest time at any lower position of their key.

    Columns: ``keys, pos, behind_us`` where ``behind_us`` is that greatest time minus the
    record's own, in microseconds.
    """
    b = records.select(*keys, pos, utc_micros(F.col(ts)).alias("_t")).withColumn("_b", _bucket(F.col(pos), bucket))
    before_in_bucket = Window.partitionBy(*keys, "_b").orderBy(pos).rowsBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_prior_in", F.max("_t").over(before_in_bucket))
    summary = b.groupBy(*keys, "_b").agg(F.max("_t").alias("_bmax"))
    earlier_buckets = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*keys, "_b", F.max("_bmax").over(earlier_buckets).alias("_prior_out"))
    prior = F.greatest(F.col("_prior_in"), F.col("_prior_out"))
    return (
        local.join(prefix, [*keys, "_b"])
        .where(F.col("_t") < prior)
        .select(*keys, pos, (prior - F.col("_t")).alias("behind_us"))
    )


def bucket_summary(events: DataFrame, keys: list[str], ts: str, width_us: int) -> DataFrame:
    """Per key and ``width_us``-wide time bucket: first and last time and the event count.

    Columns: ``keys, _b, _lo, _hi, _n``.  Works on batch and streaming DataFrames; in a stream
    the summaries are kept in state, so late events still land in their bucket.
    """
    b = events.select(*keys, F.col(ts).alias("_ts")).withColumn("_b", _bucket(utc_micros(F.col("_ts")), width_us))
    return b.groupBy(*keys, "_b").agg(F.min("_ts").alias("_lo"), F.max("_ts").alias("_hi"), F.count(F.lit(1)).alias("_n"))


def silences_from_summary(summary: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Gaps of more than ``gap_us`` between consecutive event times, from ``bucket_summary`` rows
    built with a width of at most ``gap_us``.  Columns: ``keys, silent_from, silent_to``."""
    w = Window.partitionBy(*keys).orderBy("_b")
    return (
        summary.withColumn("silent_from", F.lag("_hi").over(w))
        .where(utc_micros(F.col("_lo")) - utc_micros(F.col("silent_from")) > gap_us)
        .select(*keys, "silent_from", F.col("_lo").alias("silent_to"))
    )


def silences(events: DataFrame, keys: list[str], ts: str, gap_us: int) -> DataFrame:
    """Pairs of consecutive event times of a key more than ``gap_us`` apart.

    Two consecutive times inside one ``gap_us``-wide bucket are less than ``gap_us`` apart, so
    a long gap can only lie between the last time of one non-empty bucket and the first time
    of the next.  Columns: ``keys, silent_from, silent_to``.
    """
    return silences_from_summary(bucket_summary(events, keys, ts, gap_us), keys, gap_us)


def sessions_from_summary(summary: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """Sessions from ``bucket_summary`` rows built with a width of at most ``gap_us``.

    Columns: ``keys, session_start, session_end, records``.
    """
    w = Window.partitionBy(*keys).orderBy("_b")
    starts = summary.withColumn(
        "_new",
        F.coalesce((utc_micros(F.col("_lo")) - utc_micros(F.lag("_hi").over(w)) > gap_us).cast("int"), F.lit(1)),
    ).withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy(*keys, "_sid").agg(
        F.min("_lo").alias("session_start"),
        F.timestamp_micros(utc_micros(F.max("_hi")) + F.lit(gap_us)).alias("session_end"),
        F.sum("_n").alias("records"),
    ).drop("_sid")


def sessions(events: DataFrame, keys: list[str], ts: str, gap_us: int) -> DataFrame:
    """Bursts of a key's events, each at most ``gap_us`` after the previous one.

    Columns: ``keys, session_start, session_end, records``; ``session_end`` is the last time
    plus the gap.  Events inside one ``gap_us``-wide bucket always share a session, so the
    chaining runs over per-bucket summaries.
    """
    return sessions_from_summary(bucket_summary(events, keys, ts, gap_us), keys, gap_us)


def value_changes(
    events: DataFrame, key: str, order: list[str], value: str, ts: str, bucket_us: int = 60_000_000
) -> DataFrame:
    """The events of each key where ``value`` differs from the previous event's, plus the first.

    Events are ordered per key by ``order`` (whose first column is the time ``ts``).  Each key's
    events are split into one-minute buckets, so the per-row window of one task holds at most a
    minute of one key; the previous event of a bucket's first event is the last event of the
    key's previous non-empty bucket.  Columns: ``key, order..., value``.
    """
    b = events.select(key, *order, value).withColumn("_b", _bucket(utc_micros(F.col(ts)), bucket_us))
    w = Window.partitionBy(key, "_b").orderBy(*order)
    local = b.withColumn("_prev", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    summary = b.groupBy(key, "_b").agg(F.max(F.struct(*order, value)).alias("_last"))
    prev_bucket = summary.select(
        key, "_b", F.lag(F.col("_last")[value]).over(Window.partitionBy(key).orderBy("_b")).alias("_prev_b")
    )
    firsts = local.where(F.col("_rn") == 1).join(prev_bucket, [key, "_b"]).withColumn("_prev", F.col("_prev_b")).drop("_prev_b")
    rest = local.where(F.col("_rn") > 1)
    both = firsts.unionByName(rest)
    changed = F.col("_prev").isNull() | (F.col("_prev") != F.col(value))
    return both.where(changed).select(key, *order, value)


def consecutive_gaps(events: DataFrame, key: str, ts: str, bucket_us: int = 60_000_000) -> DataFrame:
    """The time from each event to the previous event of its key, in microseconds.

    Every event but a key's first gives one row: ``key, gap_us``.  Events are cut into
    one-minute buckets per key; a bucket's first event takes the last time of the key's previous
    non-empty bucket.
    """
    b = events.select(key, utc_micros(F.col(ts)).alias("_t")).withColumn("_b", _bucket(F.col("_t"), bucket_us))
    w = Window.partitionBy(key, "_b").orderBy("_t")
    local = b.withColumn("_prev", F.lag("_t").over(w)).withColumn("_rn", F.row_number().over(w))
    summary = b.groupBy(key, "_b").agg(F.max("_t").alias("_hi"))
    prev_bucket = summary.select(key, "_b", F.lag("_hi").over(Window.partitionBy(key).orderBy("_b")).alias("_prev_b"))
    firsts = local.where(F.col("_rn") == 1).join(prev_bucket, [key, "_b"]).withColumn("_prev", F.col("_prev_b")).drop("_prev_b")
    both = firsts.unionByName(local.where(F.col("_rn") > 1))
    return both.where(F.col("_prev").isNotNull()).select(key, (F.col("_t") - F.col("_prev")).alias("gap_us"))
