"""Articles from topic records and from stored API answers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.messages import article_columns, value_kind
from tidewire.functions.timestamps import load_timestamp
from tidewire.sources.snapshots import variant_string

DEFAULT_PAGE_SIZE = 10


@contextmanager
def last_of_repeated_keys(spark: SparkSession) -> Iterator[None]:
    """Within it, expressions that parse JSON bodies take the last value of a repeated key.

    They would otherwise give null for the whole body.  Spark fixes this when an expression is put
    in a DataFrame, not when it runs.
    """
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)


def topic_articles(records: DataFrame) -> DataFrame:
    """Parse topic records into article fields with their position and time.

    Columns: ``topic, partition, offset, timestamp, title, source, publishedAt, url,
    published_at``; ``published_at`` is publishedAt converted by the load's rule.
    """
    parsed = records.select("topic", "partition", "offset", "timestamp", article_columns(F.col("value")))
    return parsed.withColumn("published_at", load_timestamp(F.col("publishedAt")))


def message_kinds(records: DataFrame) -> DataFrame:
    """Topic position plus the kind of JSON value each record holds."""
    return records.select("topic", "partition", "offset", value_kind(F.col("value")).alias("kind"))


def distinct_answers(responses: DataFrame) -> DataFrame:
    """One row per logged answer ``(request_id, attempt)``; repeated log lines are copies."""
    return responses.dropDuplicates(["request_id", "attempt"])


def page_limit(page_size: Column) -> Column:
    """Articles kept per answer: the page size, or 10 when it is null or below 1."""
    return F.when(page_size >= 1, page_size).otherwise(F.lit(DEFAULT_PAGE_SIZE)).cast("int")


def answer_articles(body: Column) -> Column:
    """The ``articles`` array of an answer body as ``array<variant>``; null unless an array."""
    return F.try_variant_get(F.try_parse_json(body), "$.articles", "array<variant>")


def flatten_answers(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Flatten successful answers into one row per article, in array order.

    ``answers`` are logged API answers and ``requests`` the planned calls (for page sizes).
    Only status 200 answers count; each keeps its first ``page_limit`` articles.  Per article,
    title, url and publishedAt are its string values and source is ``source.name`` when
    ``source`` is an object.  A null article gives a row of nulls.

    Columns: ``request_id, attempt, position, title, source, publishedAt, url``.
    """
    ok = distinct_answers(answers.where(F.col("status_code") == 200).select("request_id", "attempt", "body"))
    sized = ok.join(requests.select("request_id", "page_size"), "request_id", "left")
    with last_of_repeated_keys(answers.sparkSession):
        exploded = sized.select(
            "request_id",
            "attempt",
            F.posexplode(F.slice(answer_articles(F.col("body")), 1, page_limit(F.col("page_size")))).alias("pos", "e"),
        )
    e = F.col("e")
    source = F.variant_get(e, "$.source", "variant")
    return exploded.select(
        "request_id",
        "attempt",
        (F.col("pos") + 1).cast("int").alias("position"),
        variant_string(F.variant_get(e, "$.title", "variant")).alias("title"),
        F.when(F.schema_of_variant(source).startswith("OBJECT"), variant_string(F.variant_get(source, "$.name", "variant"))).alias("source"),
        variant_string(F.variant_get(e, "$.publishedAt", "variant")).alias("publishedAt"),
        variant_string(F.variant_get(e, "$.url", "variant")).alias("url"),
    )
