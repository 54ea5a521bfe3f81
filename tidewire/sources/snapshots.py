"""JSON-lines snapshots: one JSON object per line, key case varying between files.

Key names are lower-cased per line, so ``URL``, ``Url`` and ``url`` all give ``url``; two keys
that collide after lower-casing fail the job, as does a line that is not a JSON object.
Fields keep only string values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.workspace import written_once

SNAPSHOT_FIELDS = ("title", "source", "publishedat", "url")


def variant_string(v: Column) -> Column:
    """The text of a variant holding a JSON string; null for any other JSON value."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def parse_snapshot_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file", "line_no")) -> DataFrame:
    """Parse snapshot lines into ``keep`` columns plus lower-cased article fields."""
    v = F.parse_json(F.col(line_col))
    obj = F.when(
        F.schema_of_variant(v).startswith("OBJECT"), F.variant_get(v, "$", "map<string,variant>")
    ).otherwise(F.raise_error(F.concat(F.lit("snapshot line is not a JSON object: "), F.col(line_col))))
    lowered = F.transform_keys(obj, lambda k, _: F.lower(k))
    return lines.select(*keep, lowered.alias("_m")).select(
        *keep, *[variant_string(F.col("_m")[name]).alias(name) for name in SNAPSHOT_FIELDS]
    )


def require_key(lines: DataFrame, key: str = "url", line_col: str = "line") -> None:
    """Raise unless some snapshot line has ``key`` (any case), as a join on it needs."""
    keys = F.transform(F.json_object_keys(F.col(line_col)), lambda k: F.lower(k))
    if lines.where(F.array_contains(keys, key)).limit(1).count() == 0:
        raise ValueError(f"the snapshot has no {key!r} column")


def read_jsonl(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON-lines files as ``file, line_no, line`` rows; large files are split among tasks.

    Line numbers count the physical lines of each file; blank lines are skipped.  A split's lines
    follow each other in one task, so a line's number is its place there plus the lines of the
    splits before it.  The lines are written once first, as splits may differ from read to read.
    """
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = written_once(
        text.select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r$", "").alias("line"),
        ),
        "snapshot_file_lines",
    )
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # A file has few splits, so this window is small however long the file is.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = lines.where(F.col("line").rlike(r"\S")).join(starts, ["file", "block"])
    return numbered.select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")
