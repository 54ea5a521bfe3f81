"""Jobs over the topic's records: parsing, feed health, lags and publisher checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.messages import ARTICLE_FIELDS, KIND_OBJECT, value_kind, value_text
from tidewire.functions.text import canonical_url
from tidewire.functions.timestamps import ntz_micros, published_at_form, utc_micros
from tidewire.operators.articles import message_kinds, topic_articles
from tidewire.operators.order_stats import lower_median, rank_quantile
from tidewire.operators.sequences import behind_running_max, consecutive_gaps, offset_gaps, sessions, silences, value_changes
from tidewire.sources.catalog import read_table
from tidewire.sources.topic import HEADLINES_TOPIC

HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record parsed into article fields, with its position and time."""
    return topic_articles(_records(spark, data_dir))


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is not a usable JSON object, with the reason."""
    kinds = message_kinds(_records(spark, data_dir))
    return kinds.where(F.col("kind") != KIND_OBJECT).select("topic", "partition", "offset", F.col("kind").alias("reason"))


def key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many object messages carry each top-level key name, flagging unexpected names."""
    value = F.col("value")
    keys = F.when(value_kind(value) == KIND_OBJECT, F.array_distinct(F.json_object_keys(value_text(value))))
    return (
        _records(spark, data_dir)
        .select(F.explode(keys).alias("key_name"))
        .groupBy("key_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("expected", F.col("key_name").isin(*ARTICLE_FIELDS))
    )


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: record count, offset and time ranges, and offsets missing inside."""
    return (
        _records(spark, data_dir)
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("min_ts"),
            F.max("timestamp").alias("max_ts"),
        )
        .withColumn("missing", F.col("max_offset") - F.col("min_offset") + 1 - F.col("n"))
    )


def offset_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of offsets missing inside each partition."""
    return offset_gaps(_records(spark, data_dir), ["topic", "partition"], "offset")


def out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records produced earlier than some record at a lower offset of their partition."""
    return behind_running_max(_records(spark, data_dir), ["topic", "partition"], "offset", "timestamp")


def redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message values seen at two or more positions, with count and time span."""
    return (
        _records(spark, data_dir)
        .where(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        .where(F.col("copies") >= 2)
    )


def late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records arriving more than a day after their article's publication time."""
    a = articles(spark, data_dir).where(F.col("published_at").isNotNull())
    lag = utc_micros(F.col("timestamp")) - ntz_micros(F.col("published_at"))
    return a.select("topic", "partition", "offset", "source", "url", "published_at", lag.alias("lag_us")).where(
        F.col("lag_us") > DAY_US
    )


def lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per url: records, first and last arrival, and the span between them in seconds."""
    a = articles(spark, data_dir).where(F.col("url").isNotNull())
    return a.groupBy("url").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    ).withColumn("span_s", F.floor((utc_micros(F.col("last_ts")) - utc_micros(F.col("first_ts"))) / 1_000_000).cast("bigint"))


def time_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per text form of publishedAt."""
    a = articles(spark, data_dir)
    return a.groupBy(published_at_form(F.col("publishedAt")).alias("form")).agg(F.count(F.lit(1)).alias("n"))


def unlisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher names in messages that the source directory lacks, with record counts."""
    counts = articles(spark, data_dir).where(F.col("source").isNotNull()).groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    directory = read_table(spark, data_dir, "news_sources").select("source")
    return counts.join(directory, ["source"], "left_anti")


def directory_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers of the source directory that no topic message names, to prune the directory.

    Columns: ``source, source_id, country, category``.
    """
    seen = articles(spark, data_dir).where(F.col("source").isNotNull()).select("source").distinct()
    directory = read_table(spark, data_dir, "news_sources").select("source", "source_id", "country", "category")
    return directory.join(seen, "source", "left_anti")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: records lacking a title or url, or carrying an unusable or no time."""
    a = articles(spark, data_dir).where(F.col("source").isNotNull())

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return a.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(F.col("title").isNull()).alias("no_title"),
        count_if(F.col("url").isNull()).alias("no_url"),
        count_if(F.col("publishedAt").isNotNull() & F.col("published_at").isNull()).alias("bad_time"),
        count_if(F.col("publishedAt").isNull()).alias("no_time"),
    )


def canonical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Url spellings grouped under one canonical url, with spelling and record counts."""
    a = articles(spark, data_dir).where(F.col("url").isNotNull())
    return a.groupBy(canonical_url(F.col("url")).alias("canonical_url")).agg(
        F.countDistinct("url").alias("spellings"), F.count(F.lit(1)).alias("n")
    )


def _lag_seconds() -> F.Column:
    return (utc_micros(F.col("timestamp")) - ntz_micros(F.col("published_at"))) / F.lit(1_000_000.0)


def lag_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: lag from publication to the topic, counting each url's first record."""
    a = articles(spark, data_dir).where(F.col("source").isNotNull() & F.col("published_at").isNotNull())
    first = a.groupBy("url").agg(
        F.min(F.struct("timestamp", "topic", "partition", "offset", "source", "published_at")).alias("_f")
    ).select("_f.*")
    lags = first.select("source", _lag_seconds().alias("lag_s"))
    m = lower_median(lags, ["source"], "lag_s")
    return m.select("source", "n", F.col("min").alias("min_s"), F.col("median").alias("median_s"), F.col("max").alias("max_s"))


def source_silences(spark: SparkSession, data_dir: str, gap_hours: int = 6) -> DataFrame:
    """Headline gaps of more than ``gap_hours`` between consecutive records of a publisher."""
    a = articles(spark, data_dir).where((F.col("topic") == HEADLINES_TOPIC) & F.col("source").isNotNull())
    return silences(a, ["source"], "timestamp", gap_hours * HOUR_US)


def story_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 2) -> DataFrame:
    """Bursts of a url's headline records separated by quiet spells longer than ``gap_hours``."""
    a = articles(spark, data_dir).where((F.col("topic") == HEADLINES_TOPIC) & F.col("url").isNotNull())
    return sessions(a, ["url"], "timestamp", gap_hours * HOUR_US)


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions of each url's headline: one per change of title, with validity times."""
    a = articles(spark, data_dir).where(F.col("url").isNotNull() & F.col("title").isNotNull())
    order = ["timestamp", "partition", "offset", "topic"]
    starts = value_changes(a, "url", order, "title", "timestamp")
    wv = Window.partitionBy("url").orderBy(*order)
    return starts.select(
        "url",
        F.row_number().over(wv).cast("int").alias("version"),
        "title",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(wv).alias("valid_to"),
    )


def publish_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, how regularly its headlines arrive: gaps between consecutive records.

    Columns: ``source, gaps, p50_s, p90_s, max_s``; a percentile is the gap at rank
    ceil(q * gaps), exactly.  Publishers with a single record have no gaps and no row.
    """
    a = articles(spark, data_dir).where((F.col("topic") == HEADLINES_TOPIC) & F.col("source").isNotNull())
    gaps = consecutive_gaps(a, "source", "timestamp").select("source", (F.col("gap_us") / F.lit(1_000_000.0)).alias("gap_s"))
    p50 = rank_quantile(gaps, ["source"], "gap_s", 0.5)
    p90 = rank_quantile(gaps, ["source"], "gap_s", 0.9).select("source", F.col("quantile").alias("p90_s"))
    return p50.join(p90, "source").select(
        "source", F.col("n").alias("gaps"), F.col("quantile").alias("p50_s"), "p90_s", F.col("max").alias("max_s")
    )


# Reference SQL (DuckDB) for these jobs, over views named after the tables.  Each states the
# job's result independently of the Spark code, for tests.

_FIELD = (
    "CASE WHEN kind = 'object' THEN CASE json_type(txt, '$.{k}') WHEN 'VARCHAR' THEN json_extract_string(txt, '$.{k}') "
    "WHEN 'NULL' THEN NULL ELSE CAST(json_extract(txt, '$.{k}') AS VARCHAR) END END AS \"{k}\""
)
_LOAD_TIME = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?(Z|[+-]\\d{{2}}:\\d{{2}})?$') "
    "AND substr({c}, 12, 2) <= '23' "
    "THEN try_cast(substr({c}, 1, 10) || ' ' || regexp_extract({c}, '\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d+)?') AS TIMESTAMP) END"
)
TOPIC_KINDS_SQL = """
SELECT topic, "partition", "offset", "timestamp", value, txt,
  CASE WHEN value IS NULL THEN 'null' WHEN octet_length(value) = 0 THEN 'empty'
       WHEN txt IS NULL OR NOT json_valid(txt) THEN 'malformed'
       WHEN json_type(txt) <> 'OBJECT' THEN 'not_object' ELSE 'object' END AS kind
FROM (SELECT *, CASE WHEN octet_length(value) > 0 THEN try(decode(value)) END AS txt FROM topic_records) r
"""
TOPIC_ARTICLES_SQL = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", title, source, \"publishedAt\", url, "
    + _LOAD_TIME.format(c='"publishedAt"')
    + " AS published_at FROM (SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    + ", ".join(_FIELD.format(k=k) for k in ARTICLE_FIELDS)
    + f" FROM ({TOPIC_KINDS_SQL}) k) a"
)


def _with_articles(body: str) -> str:
    return f"WITH topic_articles AS ({TOPIC_ARTICLES_SQL}) {body}"


MESSAGE_PARSE_ERRORS_SQL = f"""SELECT topic, "partition", "offset", kind AS reason FROM ({TOPIC_KINDS_SQL}) k WHERE kind <> 'object'"""
MESSAGE_KEY_DRIFT_SQL = f"""
SELECT key_name, count(*) AS n, key_name IN ('title', 'source', 'publishedAt', 'url') AS expected
FROM (SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(txt)) AS key_name FROM ({TOPIC_KINDS_SQL}) k WHERE kind = 'object') s
GROUP BY key_name"""
TOPIC_PARTITION_STATS_SQL = """
SELECT topic, "partition", count(*) AS n, min("offset") AS min_offset, max("offset") AS max_offset,
  min("timestamp") AS min_ts, max("timestamp") AS max_ts, max("offset") - min("offset") + 1 - count(*) AS missing
FROM topic_records GROUP BY topic, "partition\""""
TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end FROM (
  SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_records) d) g WHERE nxt > "offset" + 1"""
OUT_OF_ORDER_RECORDS_SQL = """
SELECT topic, "partition", "offset", prior - epoch_us("timestamp") AS behind_us FROM (
  SELECT *, max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM topic_records) t
WHERE epoch_us("timestamp") < prior"""
REDELIVERED_MESSAGES_SQL = """
SELECT value, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""
LATE_RECORDS_SQL = _with_articles("""
SELECT topic, "partition", "offset", source, url, published_at,
  epoch_us("timestamp") - epoch_us(published_at) AS lag_us
FROM topic_articles WHERE published_at IS NOT NULL AND epoch_us("timestamp") - epoch_us(published_at) > 86400000000""")
STORY_LIFETIME_SQL = _with_articles("""
SELECT url, count(*) AS records, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  CAST(floor((epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1000000) AS BIGINT) AS span_s
FROM topic_articles WHERE url IS NOT NULL GROUP BY url""")
UNLISTED_SOURCES_SQL = _with_articles("""
SELECT source, count(*) AS n FROM topic_articles a
WHERE source IS NOT NULL AND source NOT IN (SELECT source FROM news_sources WHERE source IS NOT NULL)
GROUP BY source""")
SOURCE_QUALITY_SCORECARD_SQL = _with_articles("""
SELECT source, count(*) AS n, count(*) FILTER (WHERE title IS NULL) AS no_title,
  count(*) FILTER (WHERE url IS NULL) AS no_url,
  count(*) FILTER (WHERE "publishedAt" IS NOT NULL AND published_at IS NULL) AS bad_time,
  count(*) FILTER (WHERE "publishedAt" IS NULL) AS no_time
FROM topic_articles WHERE source IS NOT NULL GROUP BY source""")
PUBLISHED_AT_FORMS_SQL = _with_articles("""
SELECT form, count(*) AS n FROM (SELECT CASE
  WHEN p IS NULL THEN 'null' WHEN p = '' THEN 'empty'
  WHEN regexp_matches(p, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$') THEN CASE WHEN ok THEN 'utc' ELSE 'invalid_date' END
  WHEN regexp_matches(p, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d+Z$') THEN CASE WHEN ok THEN 'utc_fraction' ELSE 'invalid_date' END
  WHEN regexp_matches(p, '^\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?[+-]\\d{2}:\\d{2}$') THEN CASE WHEN ok THEN 'offset' ELSE 'invalid_date' END
  WHEN regexp_matches(p, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}$') THEN CASE WHEN ok THEN 'no_zone' ELSE 'invalid_date' END
  WHEN regexp_matches(p, '^\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}$') THEN CASE WHEN ok THEN 'space' ELSE 'invalid_date' END
  WHEN regexp_matches(p, '^\\d+$') THEN 'digits' ELSE 'other' END AS form
  FROM (SELECT "publishedAt" AS p, published_at IS NOT NULL AS ok FROM topic_articles) t) f GROUP BY form""")
URL_CANONICAL_GROUPS_SQL = _with_articles("""
SELECT canonical_url, count(DISTINCT url) AS spellings, count(*) AS n FROM (
  SELECT url, lower(regexp_extract(t, '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 1))
      || CASE WHEN ends_with(p, '/') THEN left(p, length(p) - 1) ELSE p END AS canonical_url
  FROM (SELECT url, t, regexp_extract(t, '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)?([^?#]*)', 2) AS p
        FROM (SELECT url, regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS t FROM topic_articles WHERE url IS NOT NULL) a) b) c
GROUP BY canonical_url""")
PUBLISH_LAG_BY_SOURCE_SQL = _with_articles("""
SELECT source, count(*) AS n, min(lag_s) AS min_s, list_sort(list(lag_s))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_s,
  max(lag_s) AS max_s FROM (
  SELECT source, (epoch_us("timestamp") - epoch_us(published_at)) / 1000000.0 AS lag_s FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY "timestamp", topic, "partition", "offset") AS rn
    FROM topic_articles WHERE source IS NOT NULL AND published_at IS NOT NULL) f WHERE rn = 1) l
GROUP BY source""")
STREAM_SOURCE_SILENCE_ALERTS_SQL = _with_articles("""
SELECT source, prev AS silent_from, "timestamp" AS silent_to FROM (
  SELECT source, "timestamp", lag("timestamp") OVER (PARTITION BY source ORDER BY "timestamp") AS prev
  FROM topic_articles WHERE topic = 'news.headlines' AND source IS NOT NULL) s
WHERE epoch_us("timestamp") - epoch_us(prev) > 6 * 3600000000""")
STREAM_STORY_SESSIONS_SQL = _with_articles("""
SELECT url, min("timestamp") AS session_start, max("timestamp") + INTERVAL 2 HOUR AS session_end, count(*) AS records FROM (
  SELECT *, sum(brk) OVER (PARTITION BY url ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM (
    SELECT url, "timestamp", CASE WHEN lag("timestamp") OVER (PARTITION BY url ORDER BY "timestamp") IS NULL
      OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY url ORDER BY "timestamp")) > 2 * 3600000000
      THEN 1 ELSE 0 END AS brk
    FROM topic_articles WHERE topic = 'news.headlines' AND url IS NOT NULL) b) s
GROUP BY url, sid""")
URL_TITLE_HISTORY_SQL = _with_articles("""
SELECT url, CAST(row_number() OVER w AS INTEGER) AS version, title, "timestamp" AS valid_from, lead("timestamp") OVER w AS valid_to
FROM (SELECT *, lag(title) OVER (PARTITION BY url ORDER BY "timestamp", "partition", "offset", topic) AS prev
      FROM topic_articles WHERE url IS NOT NULL AND title IS NOT NULL) t
WHERE prev IS NULL OR prev <> title
WINDOW w AS (PARTITION BY url ORDER BY "timestamp", "partition", "offset", topic)""")
SOURCE_PUBLISH_CADENCE_SQL = _with_articles("""
SELECT source, count(*) AS gaps, list_sort(list(g))[CAST(ceil(count(*) * 0.5) AS BIGINT)] AS p50_s,
  list_sort(list(g))[CAST(ceil(count(*) * 0.9) AS BIGINT)] AS p90_s, max(g) AS max_s FROM (
  SELECT source, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY source ORDER BY "timestamp"))) / 1000000.0 AS g
  FROM topic_articles WHERE topic = 'news.headlines' AND source IS NOT NULL) x
WHERE g IS NOT NULL GROUP BY source""")
DIRECTORY_SOURCES_UNSEEN_SQL = _with_articles("""
SELECT source, source_id, country, category FROM news_sources
WHERE source NOT IN (SELECT source FROM topic_articles WHERE source IS NOT NULL)""")
