"""Token counts of whole texts, with a cache keyed by content and tokenizer digests.

Each text's digest is joined to the counts stored by earlier runs.  Only texts without a stored
count are encoded, once for each distinct content, and their counts are appended to the cache.
White space is normalised before the digest is taken, for tokenizers that drop it.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm.tables import stored, table
from tidewire.workspace import has_data, new_run_dir

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
#: Words remembered by one Python worker before it starts afresh, and the longest one kept.
MAX_WORDS = 1_000_000
MAX_WORD_CHARS = 60
_SEPARATORS_ONLY_PYTHON_SPLITS_AT = re.compile("[\x1c-\x1f]")


class TokenCounter(dict):
    """Counts the tokens of texts; maps words to their counts if white space only separates them."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.drops_space = self._encode(" a \n b ") == self._encode("a") + self._encode("b")
        self._folds_case = self._encode("A") == self._encode("a")

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: str) -> int:
        letters = word.rstrip(",.;:!?")
        # Other letters may end in a mark once they are lower-cased, and the tokenizer joins it to the punctuation.
        if letters != word and letters.isascii() and letters.isalpha():
            return self[letters] + self._remember(word[len(letters) :])
        return self._remember(word)

    def _remember(self, word: str) -> int:
        if word in self:
            return self[word]
        if self._folds_case and word.isascii() and word.isalpha():
            # Plain letters pass the tokenizer's other steps unchanged.
            n = len(self._tokenizer.model.tokenize(word.lower()))
        else:
            n = len(self._encode(word))
        if len(word) <= MAX_WORD_CHARS:
            self[word] = n
        return n

    def count(self, text: str) -> int:
        """The number of tokens of the whole text, without added special tokens."""
        if not self.drops_space or _SEPARATORS_ONLY_PYTHON_SPLITS_AT.search(text):
            return len(self._encode(text))
        if len(self) > MAX_WORDS:
            self.clear()
        return sum(map(self.__getitem__, text.split()))


@functools.lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The counter of a tokenizer file, loaded once per Python worker."""
    return TokenCounter(path)


def tokenizer_digest(path: str) -> str:
    """SHA-256 of the tokenizer file: another version never reuses this one's counts."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def content_digest(text: Column, drops_space: bool) -> Column:
    """SHA-256 of the text, with runs of plain white space as one space if the tokenizer drops it."""
    normal = F.regexp_replace(text, "[ \\t\\r\\n]{2,}|[\\t\\r\\n]", " ") if drops_space else text
    return F.unhex(F.sha2(normal, 256))


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a ``tokenizers`` JSON file on every machine and ``cache`` a folder
    that Spark can write to; it need not exist.  A null text counts as empty: 0 bytes, 0 tokens.
    Rows that share a ``doc_id`` keep a row each, with the count of their own text.  Other columns
    are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer)
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = content_digest(text, counter(tokenizer).drops_space)
    keyed = stored(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("content")), "digests")

    known = spark.createDataFrame([], CACHE_SCHEMA)
    if has_data(spark, cache):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # One document stands for all with the same content, so only its text has to be moved.
    misses = keyed.groupBy("content").agg(F.min("doc_id").alias("_doc")).join(known, "content", "left_anti")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = counter(tokenizer)
        for batch in batches:
            yield pd.DataFrame({"content": batch["content"], "n_tokens": batch["text"].map(counts.count).astype("int64")})

    texts = docs.select("doc_id", text.alias("text"), digest.alias("content")).alias("t")
    chosen = misses.hint("shuffle_hash").alias("m")
    (
        texts.join(chosen, F.col("t.doc_id").eqNullSafe(F.col("m._doc")) & (F.col("t.content") == F.col("m.content")))
        .select("t.content", "t.text")
        .mapInPandas(count, "content binary, n_tokens long")
        .select(F.lit(version).alias("tokenizer"), "content", "n_tokens")
        .write.mode("append")
        .parquet(cache)
    )
    # Two runs at once may both append a content; its counts are equal.
    counts = (
        spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        .groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return keyed.join(counts, "content").select("doc_id", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession,
    folder: str,
    cache: str | None = None,
    tokenizer: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Token counts of all ``documents`` and whether each is over a model's context of ``limit`` tokens.

    Give the same ``cache`` folder to later runs to encode only new texts; the default is a new one.
    ``tokenizer`` defaults to the lower-casing word vocabulary in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cache = cache or f"{new_run_dir(spark, 'token_counts')}/cache"
    counts = token_counts(table(spark, folder, "documents"), tokenizer, cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
