"""Quality rules for documents: counts within a text, and lines that a host repeats everywhere.

Lines that many documents of a host carry (menus, notices) are boilerplate.  Each document's
normalised lines are hashed, the documents of every line are counted per host, and lines above
the limit are removed.  A document that is mostly such lines is depleted and rejected.

Copies of one document share all their lines, which does not make these boilerplate.  So
every group of copies counts as one document.  Copies are told by what they hold besides lines that
many documents carry: pages under one notice differ there, and copies and near copies do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import stored, table

SPACE = "[\\x20\\x09-\\x0D]+"
NOT_SPACE = "[^\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def _repeated_words(windows: str, ordered: str, starts: str, docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words that lie in windows whose hash occurs twice or more.

    Sorting the hashes with their positions brings equal windows together.  Each repeated window
    then covers the words up to the next one's start, eight at most.  Texts without
    repeats skip the sort.
    """
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    neighbour = lambda i: F.get(ordered, i)["hash"]
    step = lambda start, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)))
    return (
        docs.withColumn(
            ordered,
            F.when(repeats, F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))),
        )
        .withColumn(
            starts,
            F.array_sort(
                F.transform(
                    F.filter(
                        ordered,
                        lambda w, i: F.coalesce(w["hash"] == neighbour(i + 1), F.lit(False))
                        | ((i > 0) & (w["hash"] == neighbour(F.greatest(i - 1, F.lit(0))))),
                    ),
                    lambda w: w["at"],
                )
            ),
        )
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(F.transform(starts, step), F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
        )
    )


def _line_spans(text: Column, n: str, ends: str, spans: str, docs: DataFrame) -> DataFrame:
    """Add ``spans``: the first word (``start``) and the number of words (``size``) of each line with words."""
    marked = F.split(F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n "))), "[\\x20\\x09\\x0B-\\x0D]+")
    breaks = F.filter(F.transform(marked, lambda word, i: F.when(word == "\n", i)), lambda i: i.isNotNull())
    # Before a line break stand the empty string that the first space cuts off, and the earlier breaks.
    before = F.transform(breaks, lambda i, k: i - 1 - k)
    start = lambda k: F.when(k > 0, F.get(ends, k - 1)).otherwise(0)
    span = lambda end, k: F.struct(start(k).alias("start"), (end - start(k)).alias("size"))
    return docs.withColumn(ends, F.concat(before, F.array(F.size(n)))).withColumn(
        spans, F.filter(F.transform(ends, span), lambda s: s["size"] > 0)
    )


def text_measures(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts for each row of ``docs`` (``doc_id``, ``text``, ``host``), with its hashed lines.

    A null text has no words.  Returns ``doc_id, host, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed`` and ``lines`` (``hash``, ``chars`` and ``marks``: the least and
    greatest window hash in either half of the line, of which an edited line keeps some).
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    normal_lines = F.split(F.lower(F.regexp_replace("text", "[0-9]+", "0")), "\n")
    n = F.size("words")
    measured = (
        docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), text.alias("text"))
        .withColumn("words", words(F.col("text")))
        .withColumn("text_lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(NOT_SPACE)))
        .withColumn(
            "windows",
            F.when(
                n >= WINDOW_WORDS,
                F.transform(F.sequence(F.lit(1), n - WINDOW_WORDS + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))),
            ).otherwise(F.array().cast("array<long>")),
        )
    )
    counted = _line_spans(F.col("text"), "words", "line_ends", "spans", _repeated_words("windows", "ordered", "starts", measured))

    def hashed_line(line: Column, i: Column) -> Column:
        start, n_windows = F.get("spans", i)["start"] + 1, F.greatest(F.get("spans", i)["size"] - WINDOW_WORDS + 1, F.lit(0))
        half = F.floor(n_windows / 2).cast("int")
        halves = F.slice("windows", start, half), F.slice("windows", start + half, n_windows - half)
        marks = F.array_compact(F.array(*[pick(part) for part in halves for pick in (F.array_min, F.array_max)]))
        return F.struct(F.xxhash64(F.trim(line)).alias("hash"), F.length(line).alias("chars"), marks.alias("marks"))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return counted.select(
        "doc_id",
        "host",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("text_lines") - F.size(F.array_distinct("text_lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.transform(F.filter(normal_lines, lambda line: line.rlike(NOT_SPACE)), hashed_line).alias("lines"),
    ).withColumn("base_failed", failed)


def boilerplate_lines(measured: DataFrame, max_documents: int) -> DataFrame:
    """``host, hash`` of the lines that more than ``max_documents`` documents of a host carry, copies counted once.

    Common lines are those of more than ``max_documents`` documents, copies or not.  What a document holds
    besides them and edited versions of them is its own.  Documents are copies if the least window hash
    of their own lines is the same, or if they have no own lines and the same first common line.
    """
    whole = measured.select("host", "lines", F.xxhash64(F.array_sort(F.array_distinct("lines.hash"))).alias("content"))
    carried = whole.select("host", F.explode(F.array_distinct("lines.hash")).alias("hash"))
    counts = carried.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
    common = stored(counts.where(F.col("n") > max_documents).select("host", "hash", F.lit(True).alias("common")), "common_lines")
    lines = whole.select("host", "content", F.explode("lines").alias("line")).select("host", "content", "line.hash", "line.marks")
    versions = lines.join(common, ["host", "hash"]).select("host", F.explode("marks").alias("mark"), F.lit(True).alias("edited")).distinct()
    documents = (
        lines.join(common, ["host", "hash"], "left")
        .select("host", "content", "hash", "common", F.explode_outer("marks").alias("mark"))
        .join(stored(versions, "common_marks"), ["host", "mark"], "left")
        .groupBy("host", "content", "hash")
        .agg(F.max("common").alias("common"), F.max("edited").alias("edited"), F.coalesce(F.min("mark"), "hash").alias("least"))
        .groupBy("host", "content")
        .agg(
            F.min(F.when(F.col("common").isNull() & F.col("edited").isNull(), F.col("least"))).alias("own"),
            F.collect_set(F.when(F.col("common"), F.col("hash"))).alias("common"),
        )
    )
    copies = F.coalesce("own", F.array_min("common")).alias("copies")
    groups = documents.select("host", F.explode("common").alias("hash"), copies).distinct()
    return groups.groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).select("host", "hash")


def judge_quality(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 100,
    max_removed_share: float = 0.8,
) -> DataFrame:
    """A verdict on every row of ``docs`` (``doc_id``, ``text`` and the column named ``host``).

    A document is rejected for fewer than 20 words, for over 30 % of its words in repeated
    windows of eight, or if boilerplate lines hold over ``max_removed_share`` of its
    characters.  Null hosts form one host.  Rows that share a ``doc_id`` get a row each and count
    as one document where lines are removed.  Returns the measures, ``boilerplate_chars`` and ``kept``.
    """
    measured = stored(text_measures(docs, host), "text_measures")
    frequent = boilerplate_lines(measured, max_documents)
    lines = measured.select("doc_id", "host", F.explode("lines").alias("line")).select("doc_id", "host", "line.*")
    removed = lines.join(frequent, ["host", "hash"]).groupBy("doc_id").agg(F.sum("chars").alias("boilerplate_chars"))
    line_chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    verdicts = measured.withColumn("line_chars", line_chars).drop("lines", "host").alias("d")
    judged = verdicts.join(removed.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")), "left").select(
        "d.*", F.coalesce("r.boilerplate_chars", F.lit(0)).cast("long").alias("boilerplate_chars")
    )
    depleted = F.col("boilerplate_chars") > max_removed_share * F.col("line_chars")
    return judged.withColumn("kept", ~F.col("base_failed") & ~depleted).drop("line_chars")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict on every document, with the counts that it rests on."""
    return judge_quality(table(spark, folder, "documents"))
