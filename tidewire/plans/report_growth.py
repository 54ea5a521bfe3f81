"""A stored report that grows by the rows that new articles and new snapshots bring.

    <root>/report/increment=<n>/    CSV with a header; increment 0 is the report as first built
    <root>/covered/increment=<n>/   the snapshot files and the last load that increment took in

An increment counts once its ``covered`` folder is complete.  A run that stops before that is
made good by the next one, which writes the same increment anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.csv_io import write_csv
from tidewire.operators.loading import NEWS_TABLE, TableStore, read_ledger, table_rows
from tidewire.plans.snapshot_report import build_report, snapshot_parse
from tidewire.plans.stage_load import run_load
from tidewire.sources.catalog import read_table
from tidewire.workspace import has_data, list_children, new_run_dir, written_once

COVERED_SCHEMA = "file STRING, load_id BIGINT"


def _increments(spark: SparkSession, root: str) -> list[int]:
    names = [n for n in list_children(spark, f"{root}/covered") if has_data(spark, f"{root}/covered/{n}")]
    return [int(n.removeprefix("increment=")) for n in names]


def _add_increment(rows: DataFrame, files: DataFrame, load_id: int, root: str, n: int) -> None:
    """Write the report rows of an increment, then what it covers (a row without a file keeps the load)."""
    spark = rows.sparkSession
    write_csv(rows, f"{root}/report/increment={n}")
    loads = spark.createDataFrame([(None, load_id)], COVERED_SCHEMA)
    covered = files.select("file", F.lit(load_id).cast("bigint").alias("load_id")).unionByName(loads)
    covered.write.mode("overwrite").parquet(f"{root}/covered/increment={n}")


def extend_report(snapshot: DataFrame, reported: DataFrame, base: DataFrame, store: TableStore, root: str) -> DataFrame:
    """Add to the report under ``root`` what it lacks, and return the added rows.

    ``snapshot`` has parsed lines with their ``file``; the first report holds the files of ``reported``
    (``file``), joined to ``base``, the article table before the loads of ``store``.  If there is no report
    yet, that one is built first.  Later files are joined to the whole table and earlier ones only to the
    rows loaded since, so no pair is joined twice.
    """
    spark = snapshot.sparkSession
    done = _increments(spark, root)
    if not done:
        first = snapshot.join(reported, "file", "left_semi")
        _add_increment(build_report(first, base), reported.distinct(), 0, root, 0)
        done = [0]
    covered = spark.read.schema(COVERED_SCHEMA).parquet(*[f"{root}/covered/increment={n}" for n in done])
    last_load = covered.agg(F.max("load_id")).first()[0]
    known = covered.where(F.col("file").isNotNull()).select("file")
    new_lines = snapshot.join(known, "file", "left_anti")
    old_lines = snapshot.join(known, "file", "left_semi")
    added = build_report(new_lines, table_rows(spark, store, base)).unionByName(
        build_report(old_lines, table_rows(spark, store, None, after_load=last_load))
    )
    added = written_once(added, "report_additions")
    newest = read_ledger(spark, store).where(F.col("table_name") == NEWS_TABLE).agg(F.max("load_id")).first()[0]
    _add_increment(added, new_lines.select("file").distinct(), max(newest or 0, last_load), root, max(done) + 1)
    return added


def report_append_new(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the stage's new files, then extend the stored report by what they and new snapshots bring."""
    root = root or new_run_dir(spark, "report_append_new")
    store = run_load(spark, data_dir, NEWS_TABLE, root=root).store
    finished = read_table(spark, data_dir, "report_runs").where(F.col("finished_at").isNotNull())
    reported = finished.select(F.col("snapshot_file").alias("file")).distinct()
    return extend_report(snapshot_parse(spark, data_dir), reported, read_table(spark, data_dir, "loaded_articles"), store, root)
