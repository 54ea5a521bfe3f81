"""A view that a stream keeps current, as a log of updates that is compacted while it grows.

Each micro-batch writes the rows it changed to a folder of its own.  Every so many batches the
current rows are written whole, and readers start from the latest such copy, so what they read
depends on the size of the view and not on how long the stream has run.

    <folder>/batch_id=<n>/      rows that batch n changed
    <folder>/_whole/upto=<n>/   all rows as of batch n

Folders that two whole copies have made needless are removed if this run of the stream made
them; those of earlier runs stay unread, for the storage's own retention rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.streaming.sinks import batch_folder, latest_per_key, write_batch
from tidewire.workspace import fs_and_path, has_data, list_children, path_exists

COMPACT_EVERY = 50


class UpdateLog:
    """The log under ``folder`` of a view with one row for each value of ``keys``."""

    def __init__(self, folder: str, keys: list[str], compact_every: int = COMPACT_EVERY) -> None:
        self._folder = folder.rstrip("/")
        self._keys = keys
        self._compact_every = compact_every
        self._made: dict[str, int] = {}

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Write what a micro-batch changed; a batch that runs again replaces its own output."""
        spark = batch.sparkSession
        self._note_if_new(spark, batch_folder(self._folder, batch_id), batch_id)
        write_batch(batch, self._folder, batch_id)
        whole = self._complete(spark, "_whole", "upto=")
        since = max(whole, default=-1)
        if batch_id - since >= self._compact_every:
            path = f"{self._folder}/_whole/upto={batch_id}"
            self._note_if_new(spark, path, batch_id)
            self._newest(spark).write.mode("overwrite").parquet(path)
            self._remove_made_before(spark, since)

    def current(self, spark: SparkSession) -> DataFrame:
        """The view's rows as of the last batch."""
        return self._newest(spark).drop("batch_id")

    def _newest(self, spark: SparkSession) -> DataFrame:
        since = max(self._complete(spark, "_whole", "upto="), default=None)
        later = [n for n in self._complete(spark, "", "batch_id=") if since is None or n > since]
        parts = [spark.read.parquet(f"{self._folder}/_whole/upto={since}")] if since is not None else []
        if later:
            # One read for all batches; their numbers come from the names of their folders.
            updates = spark.read.option("basePath", self._folder).parquet(*[batch_folder(self._folder, n) for n in later])
            parts.append(updates.withColumn("batch_id", F.col("batch_id").cast("bigint")))
        if not parts:
            raise ValueError(f"no batch has been written to {self._folder}")
        return latest_per_key(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), self._keys)

    def _complete(self, spark: SparkSession, below: str, prefix: str) -> list[int]:
        """Numbers of the finished folders named ``prefix<n>``."""
        root = f"{self._folder}/{below}".rstrip("/")
        names = [name for name in list_children(spark, root) if name.startswith(prefix)]
        return [int(name[len(prefix) :]) for name in names if has_data(spark, f"{root}/{name}")]

    def _note_if_new(self, spark: SparkSession, path: str, batch_id: int) -> None:
        if not path_exists(spark, path):
            self._made[path] = batch_id

    def _remove_made_before(self, spark: SparkSession, whole: int) -> None:
        """Remove own folders that the copy before the latest one covers; readers of that one may still run."""
        for path in [p for p, n in self._made.items() if n < whole or (n == whole and "/_whole/" not in p)]:
            fs, hpath = fs_and_path(spark, path)
            fs.delete(hpath, True)
            del self._made[path]
