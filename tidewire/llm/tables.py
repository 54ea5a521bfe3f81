"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.workspace import new_run_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Stored:
    """A DataFrame written to a new folder of the shared root, to be read from there.

    Later steps then read it instead of computing it again, also after an executor is lost.
    """

    def __init__(self, df: DataFrame, job: str) -> None:
        self._spark = df.sparkSession
        self._folder = new_run_dir(self._spark, job)
        df.write.option("compression", "zstd").parquet(f"{self._folder}/{job}")
        self.rows = self._spark.read.schema(df.schema).parquet(f"{self._folder}/{job}")

    def discard(self) -> None:
        """Delete the folder, once nothing reads the rows any more."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared root and read back."""
    return Stored(df, job).rows
