"""Language identification by a bidirectional recurrent network over the bytes of a text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewire.llm.byte_gru import Weights, document_probabilities, train
from tidewire.llm.tables import table

UNDETERMINED = "und"
#: Bounds on what the network is fitted on: documents of each language, and characters of each.
TRAINING_DOCUMENTS = 400
TRAINING_CHARS = 2000
#: Texts scored at a time in a task.
_TEXTS_AT_ONCE = 512


@dataclass(frozen=True)
class LanguageModel:
    """The languages learned, and the network that tells them apart."""

    languages: list[str]
    weights: Weights


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 3, from the checksum of its id; fold 2 is held out of training."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4))


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit a model on a sample of ``labelled`` (``doc_id``, ``text``, ``lang``).

    The sample holds at most ``TRAINING_DOCUMENTS`` rows of each language, picked by a hash
    of their ids, and up to ``TRAINING_CHARS`` characters of each from a place that the hash picks.
    Rows with a null text or language are left out.
    """
    pick = F.xxhash64("doc_id")
    order = Window.partitionBy("lang").orderBy("pick", "doc_id")
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    chosen = (
        usable.select("doc_id", "lang", pick.alias("pick"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= TRAINING_DOCUMENTS)
        .select("doc_id")
        .distinct()
    )
    start = F.pmod(pick, F.greatest(F.length("text") - TRAINING_CHARS, F.lit(1))).cast("int") + 1
    # The chosen ids are few: TRAINING_DOCUMENTS for each language.
    sample = (
        usable.join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("doc_id", "lang", F.substring("text", start, F.lit(TRAINING_CHARS)).alias("text"))
        .toPandas()
        .sort_values(["lang", "doc_id", "text"])
    )
    languages = sorted(sample["lang"].unique())
    labels = [languages.index(lang) for lang in sample["lang"]]
    return LanguageModel(languages, train([text.encode() for text in sample["text"]], labels, len(languages)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that language over all bytes.

    Only ``text`` is looked at.  Null texts and texts without a letter are ``und`` with score 0,
    as is everything if the model has learned no language.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            encoded = [(text or "").encode() for text in texts[at : at + _TEXTS_AT_ONCE]]
            parts.append(document_probabilities(model.weights, encoded))
        shares = np.concatenate(parts)
        return pd.DataFrame({"lang": np.array(model.languages, object)[shares.argmax(axis=1)], "score": shares.max(axis=1)})

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    has_letter = F.coalesce(F.col("text").rlike("\\p{L}"), F.lit(False))
    return (
        docs.withColumn("_language", predict("text"))
        .withColumn("lang_pred", F.when(has_letter, F.col("_language.lang")).otherwise(UNDETERMINED))
        .withColumn("score", F.when(has_letter, F.least("_language.score", F.lit(1.0))).otherwise(0.0))
        .drop("_language")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fold."""
    docs = table(spark, folder, "documents")
    held_out = fold(F.col("doc_id")) == 2
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
