"""The CSV stage: listing its files and reading them in the load dialect.

A stage listing has the columns of Spark's ``binaryFile`` source: ``path``, ``modificationTime``,
``length`` and ``content``.  ``path`` is relative to the stage root.

The load dialect is comma-separated with optional ``"`` enclosure and ``""`` for a quote inside
quotes; a quoted field may span lines.  Unquoted fields lose outer white space, a field that is
empty, ``NULL`` or ``\\N`` is null, missing fields are null and fields past the fourth are dropped.

Parsing stays in the JVM: each file's text is cut into records by a regular expression that
treats quoted sections as opaque, ``posexplode`` numbers the records, and ``from_csv`` splits
each record with Spark's own CSV parser.  A file is the unit of parallelism, as it is for a
multi-line CSV read; stage files are micro-batch outputs of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.messages import ARTICLE_FIELDS
from tidewire.functions.text import null_if_token

# The load selects paths that match this regular expression as a whole, case-sensitively.
LOAD_PATTERN = r".*\.csv"

# One CSV field.  Only a quote at its start encloses it, and then it may hold commas, doubled quotes
# and line breaks; an unclosed one runs to the end of the file.  A quote further on is an ordinary
# character.  Possessive quantifiers consume each run in one step, so long records do not deepen
# the regex stack.
_FIELD_PATTERN = r'(?:[ \t]*+"(?:[^"]++|"")*+(?:"|\z)[^,\r\n]*+|[^,\r\n]*+)'
# One CSV record: fields up to a line break, with at least one character.
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

CSV_FIELD_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
}

_FIELDS_DDL = ", ".join(f"{name} STRING" for name in ARTICLE_FIELDS)

# The header line the stream writes at the top of each file.
HEADER = dict(zip(ARTICLE_FIELDS, ARTICLE_FIELDS))


def list_stage(spark: SparkSession, stage_root: str) -> DataFrame:
    """List every file under ``stage_root`` with its content, paths relative to the root.

    Like any Spark listing, names starting with ``_`` or ``.`` (such as a sink's metadata log)
    are not listed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(stage_root)
    return files.select(
        _relative_path(F.col("path"), stage_root).alias("path"), "modificationTime", "length", "content"
    )


def _relative_path(uri: Column, root: str) -> Column:
    """The part of a listed file URI after the stage root."""
    bare_root = root.split("://", 1)[-1] if "://" in root else root
    bare_root = bare_root.removeprefix("file:").rstrip("/") + "/"
    start = F.instr(uri, bare_root)
    return F.when(start > 0, uri.substr(start + F.lit(len(bare_root)), F.lit(1 << 30))).otherwise(uri)


def load_pattern_matches(path: Column, pattern: str = LOAD_PATTERN) -> Column:
    """True when the whole path matches ``pattern`` (case-sensitive)."""
    return path.rlike("^(?:" + pattern + r")\z")


def matching_files(files: DataFrame, pattern: str = LOAD_PATTERN) -> DataFrame:
    """The listed files whose whole path matches the load pattern."""
    return files.where(load_pattern_matches(F.col("path"), pattern))


def parse_records(files: DataFrame) -> DataFrame:
    """Cut each file into CSV records: ``file, record_no, record``.  Empty files give none."""
    text = F.col("content").cast("string")
    return files.select(
        F.col("path").alias("file"),
        F.posexplode(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)).alias("pos", "record"),
    ).select("file", (F.col("pos") + 1).cast("bigint").alias("record_no"), "record")


def split_fields(records: DataFrame) -> DataFrame:
    """Split records into the four positional fields, trimmed and with null tokens applied."""
    parsed = F.from_csv(F.col("record"), F.lit(_FIELDS_DDL), CSV_FIELD_OPTIONS)
    return records.select(
        "file",
        "record_no",
        *[null_if_token(parsed[name]).alias(name) for name in ARTICLE_FIELDS],
    )


def read_stage_rows(files: DataFrame, pattern: str = LOAD_PATTERN) -> DataFrame:
    """Raw text rows of every matching file: ``file, record_no, title, source, publishedAt, url``.

    Header lines are included; nothing is converted yet.
    """
    return split_fields(parse_records(matching_files(files, pattern)))


def is_header() -> Column:
    """True for a record whose four fields are exactly the header names."""
    cond = None
    for name in ARTICLE_FIELDS:
        c = F.col(name) == F.lit(HEADER[name])
        cond = c if cond is None else (cond & c)
    return F.coalesce(cond, F.lit(False))


def read_stage_folder(spark: SparkSession, stage_root: str, pattern: str = LOAD_PATTERN) -> DataFrame:
    """Raw text rows of the matching files of a stage folder, read by Spark's CSV reader.

    Gives the same rows as ``read_stage_rows`` over ``list_stage``, without holding a whole file
    in one row: each file streams through one task (a multi-line CSV file cannot be split), and
    record numbers follow the reader's order within the file.  A folder without CSV files gives none.
    """
    raw = (
        spark.read.options(**CSV_FIELD_OPTIONS, multiLine="true", header="false", encoding="UTF-8")
        .options(recursiveFileLookup="true", pathGlobFilter="*.csv")
        .schema(_FIELDS_DDL)
        .csv(stage_root)
        .select(_relative_path(F.col("_metadata.file_path"), stage_root).alias("file"), *ARTICLE_FIELDS)
        .where(load_pattern_matches(F.col("file"), pattern))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    order = Window.partitionBy("file").orderBy("_seq")
    return raw.select(
        "file",
        F.row_number().over(order).cast("bigint").alias("record_no"),
        *[null_if_token(F.col(name)).alias(name) for name in ARTICLE_FIELDS],
    )
