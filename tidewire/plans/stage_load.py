"""Jobs over the CSV stage: listing, parsing, once-only loads, their accounting and upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.messages import ARTICLE_FIELDS
from tidewire.operators.loading import (
    FILE_KEY,
    NEWS_TABLE,
    REPORT_TABLE,
    LoadOutcome,
    TableStore,
    create_tables,
    load_stage,
)
from tidewire.operators.compacted_stage import compact, load_compacted
from tidewire.operators.merge import upsert_latest
from tidewire.operators.compaction import compact_stage
from tidewire.sources.catalog import read_table, table_path
from tidewire.sources.stage import is_header, load_pattern_matches, matching_files, read_stage_rows
from tidewire.workspace import new_run_dir, path_exists

TABLE_NAMES = (NEWS_TABLE, REPORT_TABLE)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stage_files")


def stage_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage file with size and time, flagged when the load pattern selects it."""
    return _files(spark, data_dir).select(
        "path", "length", "modificationTime", load_pattern_matches(F.col("path")).alias("matches")
    )


def stage_parse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text rows of every matching stage file, header lines included."""
    return read_stage_rows(_files(spark, data_dir))


def run_load(spark: SparkSession, data_dir: str, table_name: str = NEWS_TABLE, enrich=None, root: str | None = None) -> LoadOutcome:
    """One load of the stage into ``table_name``, after the loads that ``root`` and the given ledger name.

    ``root`` is a workspace to go on with; a new one is taken by default.

    Writes the appended rows, the ledger entries, the per-file results and the load summary.
    """
    if table_name == NEWS_TABLE and not path_exists(spark, table_path(data_dir, "loaded_articles")):
        raise ValueError("table news_tables does not exist")
    store = TableStore(root or new_run_dir(spark, f"load_{table_name}"))
    if not path_exists(spark, store.ledger):
        create_tables(spark, store)
    outcome = load_stage(
        spark, _files(spark, data_dir), store, table_name, ledger_seed=read_table(spark, data_dir, "load_ledger"), enrich=enrich
    )
    outcome.results().write.mode("overwrite").parquet(f"{store.root}/results/load_id={outcome.load_id}")
    outcome.summary().write.mode("overwrite").parquet(f"{store.root}/summary/load_id={outcome.load_id}")
    return outcome


def stage_load_news_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows appended to news_tables by loading the stage's new files."""
    return run_load(spark, data_dir, NEWS_TABLE, root=root).appended()


def stage_load_report_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows appended to news_report_table; description null, generation time the load time."""
    return run_load(spark, data_dir, REPORT_TABLE, root=root).appended()


def report_table_enriched(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows appended to news_report_table with descriptions from the source directory."""
    directory = read_table(spark, data_dir, "news_sources").select("source", F.col("source_description").alias("_desc"))

    def enrich(rows: DataFrame) -> DataFrame:
        return rows.drop("source_description").join(directory, ["source"], "left").withColumnRenamed(
            "_desc", "source_description"
        )

    return run_load(spark, data_dir, REPORT_TABLE, enrich=enrich, root=root).appended()


def load_results_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per new file of one news_tables load: rows parsed, loaded and rejected."""
    return run_load(spark, data_dir, NEWS_TABLE).results()


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of one news_tables load."""
    return run_load(spark, data_dir, NEWS_TABLE).summary()


def load_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of one news_tables load, also written to the workspace's quarantine table."""
    outcome = run_load(spark, data_dir, NEWS_TABLE)
    path = f"{outcome.store.root}/quarantine"
    outcome.rejected().write.mode("append").parquet(path)
    return spark.read.parquet(path)


def file_changes(files: DataFrame, ledger: DataFrame, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Classify matching stage files per table as new, changed or loaded; ledger paths gone.

    Columns: ``table_name, path, state``.
    """
    listed = matching_files(files).select(*FILE_KEY)
    led = ledger.where(F.col("table_name").isin(*tables)).select("table_name", *FILE_KEY).distinct()
    per_table = listed.select(*FILE_KEY, F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    seen = led.select(
        "table_name", "path", F.col("length").alias("_l"), F.col("modificationTime").alias("_m")
    )
    matched = per_table.join(seen, ["table_name", "path"], "left").groupBy("table_name", "path").agg(
        F.max((F.col("_l") == F.col("length")) & (F.col("_m") == F.col("modificationTime"))).alias("_equal"),
        F.max(F.col("_l").isNotNull()).alias("_named"),
    )
    states = matched.select(
        "table_name",
        "path",
        F.when(F.coalesce(F.col("_equal"), F.lit(False)), F.lit("loaded"))
        .when(F.col("_named"), F.lit("changed"))
        .otherwise(F.lit("new"))
        .alias("state"),
    )
    all_paths = files.select("path")
    gone = (
        led.select("table_name", "path")
        .distinct()
        .join(all_paths, "path", "left_anti")
        .select("table_name", "path", F.lit("gone").alias("state"))
    )
    return states.unionByName(gone)


def stage_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, each matching stage file as new, changed or loaded, and ledger files gone."""
    return file_changes(_files(spark, data_dir), read_table(spark, data_dir, "load_ledger"))


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the matching stage files waiting to load (new or changed) and their bytes.

    Columns: ``table_name, files_waiting, bytes_waiting``.
    """
    files = _files(spark, data_dir)
    changes = file_changes(files, read_table(spark, data_dir, "load_ledger")).where(F.col("state").isin("new", "changed"))
    sized = changes.join(files.select("path", "length"), "path")
    return sized.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("files_waiting"), F.sum("length").cast("bigint").alias("bytes_waiting")
    )


def stage_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stage's matching files as fewer large ones; returns the rows read back."""
    rows = read_stage_rows(_files(spark, data_dir)).where(~is_header()).select(*ARTICLE_FIELDS)
    total_bytes = matching_files(_files(spark, data_dir)).agg(F.sum("length")).collect()[0][0] or 0
    return compact_stage(spark, rows, new_run_dir(spark, "stage_compaction"), int(total_bytes))


def compacted_stage_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compact the stage, then load both article tables from the large files; returns the rows appended to each.

    ``root`` is a workspace to go on with; a new one is taken by default.
    """
    store = TableStore(root or new_run_dir(spark, "compacted_stage_load"))
    if not path_exists(spark, store.ledger):
        create_tables(spark, store)
    seed = read_table(spark, data_dir, "load_ledger")
    compact(spark, _files(spark, data_dir), store, seed)
    news, report = (
        load_compacted(spark, store, table, seed).appended().select(F.lit(table).alias("table_name"), *ARTICLE_FIELDS) for table in TABLE_NAMES
    )
    return news.unionByName(report)


def article_upsert_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge the stage's new rows into the article table keyed on url; latest version wins.

    ``root`` is a workspace to go on with; a new one is taken by default.
    """
    store = TableStore(root or new_run_dir(spark, "article_upsert_merge"))
    if not path_exists(spark, store.ledger):
        create_tables(spark, store)
    return upsert_latest(
        spark,
        _files(spark, data_dir),
        store,
        base=read_table(spark, data_dir, "loaded_articles"),
        ledger_seed=read_table(spark, data_dir, "load_ledger"),
    )


# Reference SQL (DuckDB) for the jobs that need no CSV parsing, over views named after the tables.

STAGE_LISTING_SQL = """
SELECT path, length, "modificationTime", regexp_full_match(path, '.*\\.csv') AS matches FROM stage_files"""
STAGE_FILE_CHANGES_SQL = """
WITH f AS (SELECT path, length, "modificationTime" FROM stage_files WHERE regexp_full_match(path, '.*\\.csv')),
t AS (SELECT unnest(['news_tables', 'news_report_table']) AS table_name),
l AS (SELECT DISTINCT table_name, path, length, "modificationTime" FROM load_ledger
      WHERE table_name IN ('news_tables', 'news_report_table'))
SELECT t.table_name, f.path, CASE
  WHEN EXISTS (SELECT 1 FROM l WHERE l.table_name = t.table_name AND l.path = f.path AND l.length = f.length
               AND l."modificationTime" = f."modificationTime") THEN 'loaded'
  WHEN EXISTS (SELECT 1 FROM l WHERE l.table_name = t.table_name AND l.path = f.path) THEN 'changed'
  ELSE 'new' END AS state
FROM f, t
UNION ALL
SELECT DISTINCT table_name, path, 'gone' AS state FROM l WHERE path NOT IN (SELECT path FROM stage_files)"""


def ledger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: ledger entries, entries written more than once, entries for an older version
    of a file still in the stage, and entries whose file is gone.

    Columns: ``table_name, entries, repeated, stale, gone``.
    """
    ledger = read_table(spark, data_dir, "load_ledger")
    files = _files(spark, data_dir).select("path", F.col("length").alias("_len"), F.col("modificationTime").alias("_mt"))
    copies = ledger.groupBy("table_name", *FILE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    judged = copies.join(files, "path", "left").select(
        "table_name",
        "_n",
        F.col("_len").isNull().alias("_gone"),
        (F.col("_len").isNotNull() & ((F.col("_len") != F.col("length")) | (F.col("_mt") != F.col("modificationTime")))).alias("_stale"),
    )
    return judged.groupBy("table_name").agg(
        F.sum("_n").alias("entries"),
        F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1).otherwise(0)).cast("bigint").alias("repeated"),
        F.sum(F.when(F.col("_stale"), F.col("_n")).otherwise(0)).cast("bigint").alias("stale"),
        F.sum(F.when(F.col("_gone"), F.col("_n")).otherwise(0)).cast("bigint").alias("gone"),
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matching stage files whose first record is not the standard header.

    Columns: ``file, records, first_title, first_source, first_publishedAt, first_url``; files
    with no records are listed with zero records.
    """
    rows = read_stage_rows(_files(spark, data_dir))
    first = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("record_no", *ARTICLE_FIELDS)).alias("_f"),
    )
    listed = matching_files(_files(spark, data_dir)).select(F.col("path").alias("file"))
    joined = listed.join(first, "file", "left")
    header_ok = F.coalesce(
        (F.col("_f.title") == "title") & (F.col("_f.source") == "source") & (F.col("_f.publishedAt") == "publishedAt") & (F.col("_f.url") == "url"),
        F.lit(False),
    )
    return joined.where(~header_ok).select(
        "file",
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.col("_f.title").alias("first_title"),
        F.col("_f.source").alias("first_source"),
        F.col("_f.publishedAt").alias("first_publishedAt"),
        F.col("_f.url").alias("first_url"),
    )


LEDGER_HEALTH_SQL = """
SELECT c.table_name, sum(c.n) AS entries, sum(CASE WHEN c.n > 1 THEN c.n - 1 ELSE 0 END) AS repeated,
  sum(CASE WHEN f.path IS NOT NULL AND (f.length <> c.length OR f."modificationTime" <> c."modificationTime") THEN c.n ELSE 0 END) AS stale,
  sum(CASE WHEN f.path IS NULL THEN c.n ELSE 0 END) AS gone
FROM (SELECT table_name, path, length, "modificationTime", count(*) AS n FROM load_ledger GROUP BY ALL) c
LEFT JOIN stage_files f USING (path) GROUP BY c.table_name"""
STAGE_LOAD_BACKLOG_SQL = f"""
SELECT c.table_name, count(*) AS files_waiting, sum(f.length) AS bytes_waiting
FROM ({STAGE_FILE_CHANGES_SQL}) c JOIN stage_files f USING (path)
WHERE c.state IN ('new', 'changed') GROUP BY c.table_name"""
