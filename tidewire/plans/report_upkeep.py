"""Reports built from files by their path, and how current finished reports were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.messages import is_json
from tidewire.operators.articles import last_of_repeated_keys
from tidewire.operators.asof import greatest_until
from tidewire.operators.csv_io import CSV_WRITE_OPTIONS
from tidewire.operators.joins import lowercase_columns, report_join
from tidewire.operators.loading import FILE_KEY, LOADED, NEWS_TABLE, convert_rows
from tidewire.sources.catalog import read_table
from tidewire.sources.snapshots import parse_snapshot_lines
from tidewire.sources.stage import matching_files, read_stage_rows
from tidewire.workspace import written_once

UNREADABLE, NO_URL, WRITTEN = "unreadable", "no_url", "written"


def snapshot_file_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """``file, line`` of JSON-lines files; large ones are split among tasks.

    ``file`` is the path of the file, or the value of ``file=`` in it where folders are named so.
    """
    text = spark.read.text(paths)
    name = F.col("file").cast("string") if "file" in text.columns else F.col("_metadata.file_path")
    return text.select(name.alias("file"), F.col("value").alias("line"))


def snapshot_outcomes(lines: DataFrame) -> DataFrame:
    """``file, lines, outcome``: whether a report can be built from each file.

    Blank lines don't count.  A file is unreadable if a line is not a JSON object, or if two key names in
    it differ only in case; it has no url if no line has that key.
    """
    filled = F.col("line").rlike(r"\S")
    keys = F.when(is_json(F.col("line")), F.json_object_keys("line"))
    parsed = lines.select("file", filled.alias("filled"), F.when(filled, keys).alias("keys"))
    counted = parsed.groupBy("file").agg(
        F.count_if("filled").alias("lines"), F.count_if(F.col("filled") & F.col("keys").isNull()).alias("broken")
    )
    names = parsed.select("file", F.explode("keys").alias("name")).distinct().groupBy("file").agg(
        (F.count(F.lit(1)) > F.countDistinct(F.lower("name"))).alias("mixed_case"), F.bool_or(F.lower("name") == "url").alias("has_url")
    )
    outcome = F.when((F.col("broken") > 0) | F.col("mixed_case"), UNREADABLE).when(F.col("has_url"), WRITTEN).otherwise(NO_URL)
    return counted.join(names, "file", "left").select("file", "lines", outcome.alias("outcome"))


def write_reports(lines: DataFrame, table: DataFrame, out_dir: str) -> DataFrame:
    """Join each snapshot file to ``table`` and write a report for it as CSV under ``out_dir/file=<name>``.

    ``lines`` has ``file, line``.  Files that no report can be built from are named in the result and stop
    no others; a report without rows has no folder.  One join serves all files.

    Columns: ``file, outcome, lines, matched_lines, report_rows``.
    """
    outcomes = written_once(snapshot_outcomes(lines), "snapshot_outcomes")
    good = outcomes.where(F.col("outcome") == WRITTEN).select("file")
    filled = lines.where(F.col("line").rlike(r"\S")).join(good, "file", "left_semi").withColumn("line_id", F.monotonically_increasing_id())
    with last_of_repeated_keys(lines.sparkSession):
        snapshot = parse_snapshot_lines(filled, keep=("file", "line_id"))
    report = written_once(report_join(snapshot, lowercase_columns(table), "url"), "snapshot_reports")
    report.drop("line_id").write.partitionBy("file").options(**CSV_WRITE_OPTIONS).csv(out_dir)
    matched = report.groupBy("file").agg(F.countDistinct("line_id").alias("matched_lines"), F.count(F.lit(1)).alias("report_rows"))
    return outcomes.join(matched, "file", "left").select(
        "file", "outcome", "lines", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("matched_lines", "report_rows")]
    )


def arrivals_by_url(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per url and load time, the newest publication and file time of the rows then loaded into the news table.

    A file counts as the ledger has it: with equal path, length and modification time, from its first load on.

    Columns: ``url, at, newest_published, newest_arrival``.
    """
    loads = ledger.where(F.col("table_name") == NEWS_TABLE).groupBy(*FILE_KEY).agg(F.min("loaded_at").alias("at"))
    loaded = matching_files(files).join(loads, FILE_KEY)
    times = loaded.select(F.col("path").alias("file"), "at", "modificationTime")
    rows = convert_rows(read_stage_rows(loaded)).where(F.col("outcome") == LOADED).select("file", "url", "published_at")
    return rows.join(times, "file").groupBy("url", "at").agg(
        F.max("published_at").alias("newest_published"), F.max("modificationTime").alias("newest_arrival")
    )


def freshness(runs: DataFrame, snapshot: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per finished run, the newest publication and arrival among the table rows that its report joined.

    ``snapshot`` has ``file, url``.  A report joins the rows loaded by its start, null urls too.

    Columns: ``run_id, started_at, newest_published, newest_arrival``.
    """
    finished = runs.where(F.col("finished_at").isNotNull()).select("run_id", "started_at", "snapshot_file")
    urls = snapshot.select(F.col("file").alias("snapshot_file"), "url").distinct()
    asked = finished.join(urls, "snapshot_file").select("run_id", "url", F.col("started_at").alias("at"))
    newest = ["newest_published", "newest_arrival"]
    known = greatest_until(asked, arrivals, "url", "at", newest).groupBy("run_id").agg(*[F.max(c).alias(c) for c in newest])
    return finished.join(known, "run_id", "left").select("run_id", "started_at", *newest)


def report_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How current the data behind each finished report run was."""
    runs, lines, files, ledger = (
        read_table(spark, data_dir, name) for name in ("report_runs", "snapshot_lines", "stage_files", "load_ledger")
    )
    return freshness(runs, parse_snapshot_lines(lines), arrivals_by_url(files, ledger))
