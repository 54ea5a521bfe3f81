"""Loading stage files once per table, with rejected rows counted and kept.

Layout under a table root (a folder in the shared workspace)::

    loads/table_name=<t>/load_id=<n>/outcome=loaded|rejected/   one write per load
    ledger/                                                      one row per loaded file

A load finds the matching stage files that the table's ledger does not name with the same
path, length and modification time, parses them once and writes every parsed row into its own
``load_id`` partition, split into loaded and rejected rows.  The ledger is appended only after
that write has committed.  A retry of a failed load gets the same ``load_id`` and overwrites
its own partial output, so each file is loaded once even without transactions.  This assumes
one loader per table at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidewire.functions.timestamps import load_timestamp
from tidewire.sources.stage import matching_files, read_stage_rows
from tidewire.workspace import has_data, path_exists

NEWS_TABLE = "news_tables"
REPORT_TABLE = "news_report_table"
LOADED, REJECTED = "loaded", "rejected"

ARTICLE_TABLE_SCHEMA = StructType(
    [
        StructField("title", StringType()),
        StructField("source", StringType()),
        StructField("publishedAt", TimestampNTZType()),
        StructField("url", StringType()),
    ]
)
REPORT_TABLE_SCHEMA = StructType(
    ARTICLE_TABLE_SCHEMA.fields
    + [StructField("source_description", StringType()), StructField("report_generated_at", TimestampNTZType())]
)
LEDGER_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("path", StringType()),
        StructField("length", LongType()),
        StructField("modificationTime", TimestampType()),
        StructField("loaded_at", TimestampType()),
        StructField("load_id", LongType()),
    ]
)
FILE_KEY = ["path", "length", "modificationTime"]


@dataclass(frozen=True)
class TableStore:
    """The folders of one workspace's tables, loads and ledger."""

    root: str

    @property
    def loads(self) -> str:
        return f"{self.root}/loads"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"


def create_tables(spark: SparkSession, store: TableStore) -> None:
    """Create (or reset) the load and ledger datasets as empty typed tables."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("overwrite").parquet(store.ledger)
    (
        spark.createDataFrame([], BATCH_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("table_name", "load_id", "outcome")
        .parquet(store.loads)
    )


def read_ledger(spark: SparkSession, store: TableStore, seed: DataFrame | None = None) -> DataFrame:
    """The ledger: rows this store appended, plus ``seed`` rows from earlier loads (load_id 0)."""
    own = spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger) if has_data(spark, store.ledger) else spark.createDataFrame([], LEDGER_SCHEMA)
    if seed is None:
        return own
    seeded = seed.select(
        "table_name", "path", "length", "modificationTime", "loaded_at", F.lit(0).cast("bigint").alias("load_id")
    )
    return seeded.unionByName(own)


def new_files(files: DataFrame, ledger: DataFrame, table_name: str) -> DataFrame:
    """Matching stage files that the ledger does not name for ``table_name`` as they are now."""
    known = ledger.where(F.col("table_name") == table_name).select(*FILE_KEY).distinct()
    return matching_files(files).join(known, FILE_KEY, "left_anti")


def convert_rows(rows: DataFrame) -> DataFrame:
    """Add the typed time and the outcome: a row is rejected when its time does not convert."""
    published = load_timestamp(F.col("publishedAt"))
    ok = F.col("publishedAt").isNull() | published.isNotNull()
    return rows.withColumn("published_at", published).withColumn(
        "outcome", F.when(ok, F.lit(LOADED)).otherwise(F.lit(REJECTED))
    )


def next_load_id(ledger: DataFrame) -> int:
    """One more than the greatest load id in the ledger (a single aggregated value)."""
    top = ledger.agg(F.max("load_id").alias("m")).collect()[0]["m"]
    return int(top or 0) + 1


@dataclass
class LoadOutcome:
    """What one load did: its id, the new files and where its rows were written."""

    spark: SparkSession
    store: TableStore
    table_name: str
    load_id: int
    files: DataFrame

    def batch(self) -> DataFrame:
        """Every parsed row of this load with its outcome (read back from storage)."""
        return load_batches(self.spark, self.store).where(
            (F.col("table_name") == self.table_name) & (F.col("load_id") == self.load_id)
        )

    def appended(self) -> DataFrame:
        """The rows this load appended to its table."""
        rows = self.batch().where(F.col("outcome") == LOADED)
        if self.table_name == REPORT_TABLE:
            return rows.select(*_article_cols(), "source_description", "report_generated_at")
        return rows.select(*_article_cols())

    def rejected(self) -> DataFrame:
        """Rejected rows: ``file, record_no`` and the four fields as text."""
        return self.batch().where(F.col("outcome") == REJECTED).select(
            "file", "record_no", "title", "source", "publishedAt", "url"
        )

    def results(self) -> DataFrame:
        """Per new file: rows parsed, loaded and rejected (files without rows give zeros)."""
        counts = self.batch().groupBy("file").agg(
            F.count(F.lit(1)).alias("rows_parsed"),
            F.sum(F.when(F.col("outcome") == LOADED, 1).otherwise(0)).cast("bigint").alias("rows_loaded"),
            F.sum(F.when(F.col("outcome") == REJECTED, 1).otherwise(0)).cast("bigint").alias("errors"),
        )
        listed = self.files.select(F.col("path").alias("file"))
        return listed.join(counts, "file", "left").select(
            "file", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_parsed", "rows_loaded", "errors")]
        )

    def summary(self) -> DataFrame:
        return summarize_results(self.results())


def summarize_results(results: DataFrame) -> DataFrame:
    """One row: files processed, rows loaded and rows rejected (zeros when there are none)."""
    return results.agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
    )


def _article_cols() -> list[Column]:
    return [F.col("title"), F.col("source"), F.col("published_at").alias("publishedAt"), F.col("url")]


BATCH_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("record_no", LongType()),
        StructField("title", StringType()),
        StructField("source", StringType()),
        StructField("publishedAt", StringType()),
        StructField("url", StringType()),
        StructField("published_at", TimestampNTZType()),
        StructField("source_description", StringType()),
        StructField("report_generated_at", TimestampNTZType()),
        StructField("table_name", StringType()),
        StructField("load_id", LongType()),
        StructField("outcome", StringType()),
    ]
)


def load_batches(spark: SparkSession, store: TableStore) -> DataFrame:
    """All load outputs of the store; partition columns let readers prune by table and load."""
    if not path_exists(spark, store.loads):
        return spark.createDataFrame([], BATCH_SCHEMA)
    return spark.read.schema(BATCH_SCHEMA).parquet(store.loads)


def load_stage(
    spark: SparkSession,
    files: DataFrame,
    store: TableStore,
    table_name: str = NEWS_TABLE,
    ledger_seed: DataFrame | None = None,
    enrich=None,
    read=read_stage_rows,
) -> LoadOutcome:
    """Load every new matching stage file once into ``table_name``.

    ``files`` is a stage listing.  Raises when the stage lists no files.
    ``enrich`` may fill ``source_description`` (a function of the converted rows).
    ``read`` gives the raw rows of the files to load; by default these are cut from their content.
    """
    if files.select("path").limit(1).count() == 0:
        raise ValueError("the stage lists no files")
    ledger = read_ledger(spark, store, ledger_seed)
    load_id = next_load_id(ledger)
    todo = new_files(files, ledger, table_name)
    rows = convert_rows(read(todo))
    rows = rows.withColumn("source_description", F.lit(None).cast("string"))
    if enrich is not None:
        rows = enrich(rows)
    batch = rows.select(
        "file",
        "record_no",
        "title",
        "source",
        "publishedAt",
        "url",
        "published_at",
        "source_description",
        F.localtimestamp().alias("report_generated_at"),
        F.lit(table_name).alias("table_name"),
        F.lit(load_id).cast("bigint").alias("load_id"),
        "outcome",
    )
    (
        batch.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "load_id", "outcome")
        .parquet(store.loads)
    )
    # Only file metadata is kept; the content was read once by the write above.
    loaded_files = todo.select(*FILE_KEY)
    entries = loaded_files.select(
        F.lit(table_name).alias("table_name"),
        *FILE_KEY,
        F.current_timestamp().alias("loaded_at"),
        F.lit(load_id).cast("bigint").alias("load_id"),
    )
    entries.write.mode("append").parquet(store.ledger)
    recorded = spark.read.schema(LEDGER_SCHEMA).parquet(store.ledger).where(
        (F.col("table_name") == table_name) & (F.col("load_id") == load_id)
    )
    return LoadOutcome(spark, store, table_name, load_id, recorded.select(*FILE_KEY))


def table_rows(
    spark: SparkSession, store: TableStore, base: DataFrame | None, table_name: str = NEWS_TABLE, after_load: int = 0
) -> DataFrame:
    """The table as it stands: ``base`` rows from before this store, plus every finished load's rows.

    A load is finished once the ledger names it.  ``after_load`` leaves out loads up to that id.
    """
    finished = read_ledger(spark, store).select("table_name", "load_id").distinct()
    loads = (
        load_batches(spark, store)
        .where((F.col("table_name") == table_name) & (F.col("outcome") == LOADED) & (F.col("load_id") > after_load))
        .join(finished, ["table_name", "load_id"], "left_semi")
    )
    if table_name == REPORT_TABLE:
        appended = loads.select(*_article_cols(), "source_description", "report_generated_at")
    else:
        appended = loads.select(*_article_cols())
    return appended if base is None else base.unionByName(appended)
