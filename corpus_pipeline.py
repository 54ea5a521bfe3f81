"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the one before it left and writes what it keeps as Parquet in
the session's shared folder.  All stages but the last return the columns of ``documents``.

    run(spark, folder)      the packed sequences of the ``documents`` table in ``folder``
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from tidewire.llm.packing import pack_documents
from tidewire.llm.quality import judge_quality
from tidewire.llm.repeated_bytes import remove_repeats
from tidewire.llm.simhash import near_duplicates
from tidewire.llm.tables import stored, table

#: Documents whose likeliest language is less likely than this are in none of those learned.
MIN_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose ``doc_id`` is in ``rejected`` (``doc_id``)."""
    ids = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(ids, F.col("doc_id").eqNullSafe(F.col("_rejected")), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language of the labelled ones; texts without letters and unlike all of them go."""
    whole = docs.select("text", F.struct("*").alias("document"))
    judged = identify_languages(whole, learn_languages(docs))
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    return _without(docs, judge_quality(docs).where(~F.col("kept")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near copies."""
    return _without(docs, near_duplicates(docs).where("doc_id > component_id"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts less the passages of earlier documents; a document with nothing left goes.

    A character that a cut divides is removed as a whole, and ``n_chars`` follows the new text.
    """
    # The text comes back as what is kept of it, so only whether there was one is carried along.
    given = docs.withColumn("_has_text", F.col("text").isNotNull())
    result = remove_repeats(given, carry=tuple(c for c in given.columns if c != "text")).where("n_removed = 0 or n_removed < n_bytes")
    whole = F.when(F.col("carried._has_text"), F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")).otherwise(whole)
    cut = result.withColumn("text", text)
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("carried.n_chars"))}
    return cut.select(*[changed.get(c, F.col("carried")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of every document in sequences of 1,024 tokens, with their token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder`` and return what the last one gives."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
