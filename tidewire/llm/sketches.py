"""Document fingerprints that keep every word-shingle hash below a fixed fraction of all values.

The same hashes are kept in every document, so sketches of very unequal documents compare fairly,
and the sketch of several documents together is the union of theirs.  The share of the smaller
sketch found in the larger one estimates how much of one text the other contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewire.llm.quality import words
from tidewire.llm.tables import table

SHINGLE_WORDS = 5
#: One in so many hashes is kept.
SCALE = 4
_OUTER_STEP = 64


def sketch(text_words: str, scale: int = SCALE) -> Column:
    """The sorted distinct shingle hashes of a column of words that lie in the lowest ``scale``-th.

    A text too short for one shingle is a single shingle.  If no hash is low enough, the least one
    is kept, so only a text without words has an empty sketch.
    """
    n = F.size(text_words)
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(n - SHINGLE_WORDS + 1, F.lit(1))),
        lambda i: F.xxhash64(F.slice(text_words, i, SHINGLE_WORDS)),
    )
    bound = -(1 << 63) + (1 << 64) // scale
    low = F.array_sort(F.array_distinct(F.filter(hashes, lambda h: h < bound)))
    return F.when(n == 0, F.array().cast("array<long>")).when(F.size(low) > 0, low).otherwise(F.array(F.array_min(hashes)))


def containment(a: str, b: str) -> Column:
    """The share, 0 to 1, of the smaller sketch that the larger one holds; two empty ones are alike."""
    smaller = F.least(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b)) / F.greatest(smaller, F.lit(1))
    return F.when(smaller > 0, shared).otherwise((F.size(a) == F.size(b)).cast("double"))


def with_sketch(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the sketch of column ``text`` (null: empty) as an array of longs ``name``."""
    split = f"_{name}_words"
    return docs.withColumn(split, words(F.coalesce(text, F.lit("")))).withColumn(name, sketch(split)).drop(split)


def sketch_text(hashes: str) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def in_id_ranges(docs: DataFrame, ranges: int) -> DataFrame:
    """``docs`` by ranges of ``doc_id`` of about equal size, each with the first row of the next.

    Adds ``range`` and ``guest``.  A row that starts a range also appears as a guest, to be read but
    not returned, at the end of the range before; the very first row ends the last range.
    """
    shares = [i / ranges for i in range(ranges)]
    found = docs.agg(F.percentile_approx("doc_id", F.array(*map(F.lit, shares)), 100 * ranges).alias("s"), F.min("doc_id").alias("least")).first()
    starts = sorted({found["least"], *(found["s"] or [])} - {None})
    if not starts:
        return docs.withColumns({"range": F.lit(0), "guest": F.lit(0)})
    # The last start at or before an id: first among every 64th start, then among those after it.
    at_or_before = lambda start: start <= F.col("doc_id")
    outer = F.size(F.filter(F.array(*map(F.lit, starts[::_OUTER_STEP])), at_or_before))
    first = F.greatest(outer - 1, F.lit(0)) * _OUTER_STEP
    inner = F.size(F.filter(F.slice(F.array(*map(F.lit, starts)), first + 1, _OUTER_STEP), at_or_before))
    placed = docs.withColumn("range", F.coalesce(first + inner - 1, F.lit(len(starts) - 1)))
    is_start = F.coalesce(F.col("doc_id").isin(starts), F.lit(False))
    before = F.when(F.col("range") > 0, F.col("range") - 1).otherwise(len(starts) - 1)
    own = F.struct(F.col("range").alias("range"), F.lit(0).alias("guest"))
    visit = F.struct(before.alias("range"), F.when(F.col("range") > 0, 1).otherwise(2).alias("guest"))
    places = F.when(is_start, F.array(own, visit)).otherwise(F.array(own))
    return placed.withColumn("_place", F.explode(places)).select(*docs.columns, "_place.range", "_place.guest")


def compare_with_edits(docs: DataFrame, ranges: int) -> DataFrame:
    """How alike the sketches of each text, an edited version of it and the next text are.

    The edit replaces the last half of the code points (rounded down) by the first as many of the next
    document by ``doc_id``; the last document is followed by the first.  Null texts are empty.
    Rows with a null ``doc_id`` come last.  Other columns are ignored.
    """
    texts = with_sketch(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "hashes")
    following = Window.partitionBy("range").orderBy(F.col("guest") == 2, F.col("doc_id").asc_nulls_last(), "guest", F.xxhash64("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    paired = (
        in_id_ranges(texts, ranges)
        .withColumns({"next_text": F.lead("text").over(following), "next_hashes": F.lead("hashes").over(following)})
        .where("guest = 0")
        .select("doc_id", n.cast("long").alias("n_chars"), "hashes", "next_hashes", edited.alias("edited"))
    )
    return with_sketch(paired, "edited", "edited_hashes").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketch_text("hashes").alias("fingerprint"),
        sketch_text("edited_hashes").alias("edited_fingerprint"),
        containment("hashes", "edited_hashes").alias("near_edited"),
        F.coalesce(containment("hashes", "next_hashes"), F.lit(0.0)).alias("near_next"),
    )


def document_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and what half a text exchanged for the next one's does to them."""
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return compare_with_edits(table(spark, folder, "documents"), ranges)
