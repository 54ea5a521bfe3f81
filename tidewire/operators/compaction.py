"""Stage compaction: many small CSV files rewritten as fewer large ones with the same rows.

The new files are written into a fresh folder; only after that write has committed is the
folder named in the stage's ``CURRENT`` marker, so a reader never sees half a compaction.
Every value is quoted, so the load dialect reads back exactly the values written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidewire.functions.messages import ARTICLE_FIELDS
from tidewire.operators.csv_io import CSV_WRITE_OPTIONS
from tidewire.sources.stage import is_header, list_stage, read_stage_rows
from tidewire.workspace import has_data

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_stage(
    spark: SparkSession, rows: DataFrame, out_root: str, input_bytes: int, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write ``rows`` as CSV files of about ``target_bytes`` each and return them read back."""
    n_files = max(1, -(-input_bytes // target_bytes))
    folder = f"{out_root}/compacted-{uuid.uuid4().hex}"
    options = dict(CSV_WRITE_OPTIONS, quoteAll="true")
    rows.repartition(n_files).write.options(**options).csv(folder)
    if not has_data(spark, folder):
        raise RuntimeError(f"compaction output {folder} did not commit")
    spark.createDataFrame([(folder,)], "current STRING").coalesce(1).write.mode("overwrite").text(f"{out_root}/CURRENT")
    back = read_stage_rows(list_stage(spark, folder))
    return back.where(~is_header()).select(*ARTICLE_FIELDS)


def current_stage_folder(spark: SparkSession, out_root: str) -> str | None:
    """The compacted folder that the ``CURRENT`` marker names, or None before any compaction."""
    marker = f"{out_root}/CURRENT"
    if not has_data(spark, marker):
        return None
    rows = spark.read.text(marker).collect()
    return rows[0]["value"] if rows else None
