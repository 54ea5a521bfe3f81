"""Jobs over the API's requests and logged answers: outcomes, delays, flattening, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.timestamps import ntz_micros
from tidewire.operators.articles import answer_articles, distinct_answers, flatten_answers, last_of_repeated_keys, page_limit
from tidewire.operators.order_stats import lower_median
from tidewire.operators.publishing import publish_files, publish_kafka
from tidewire.sources.catalog import read_table
from tidewire.sources.snapshots import variant_string
from tidewire.workspace import new_run_dir, written_once


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_responses")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests")


def answer_articles_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per article of each successful answer, cut to the request's page size."""
    return flatten_answers(_answers(spark, data_dir), _requests(spark, data_dir))


def summarize_publish(answers: DataFrame, flattened: DataFrame) -> DataFrame:
    """Per logged answer: its status, how many messages it published and any error message.

    Columns: ``request_id, attempt, status_code, articles_sent, message``.
    """
    sent = flattened.groupBy("request_id", "attempt").agg(F.count(F.lit(1)).alias("_sent"))
    body = F.try_parse_json(F.col("body"))
    is_object = F.schema_of_variant(body).startswith("OBJECT")
    body_message = F.when(is_object, variant_string(F.variant_get(body, "$.message", "variant")))
    with last_of_repeated_keys(answers.sparkSession):
        ans = distinct_answers(answers).withColumn("_message", F.coalesce(body_message, F.col("error")))
    return ans.join(sent, ["request_id", "attempt"], "left").select(
        "request_id",
        "attempt",
        "status_code",
        F.when(F.col("status_code") == 200, F.coalesce(F.col("_sent"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("articles_sent"),
        F.when(F.col("status_code") == 200, F.lit(None).cast("string")).otherwise(F.col("_message")).alias("message"),
    )


def responses_to_topic(
    spark: SparkSession, data_dir: str, run_dir: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Flatten stored answers and publish one message per article to the topic.

    Messages go to Kafka when ``kafka_servers`` is given, else to ``run_dir/topic`` (the file
    transport; a fresh run folder when not given).  The per-answer publish summary goes to
    ``run_dir/publish_summary``.  A failed write fails the job.  Returns the flattened articles.
    """
    answers, requests = _answers(spark, data_dir), _requests(spark, data_dir)
    flattened = written_once(flatten_answers(answers, requests), "flattened_answers")
    run = run_dir or new_run_dir(spark, "responses_to_topic")
    if kafka_servers:
        publish_kafka(flattened, kafka_servers)
    else:
        publish_files(flattened, f"{run}/topic")
    summarize_publish(answers, flattened).write.mode("overwrite").parquet(f"{run}/publish_summary")
    return flattened


def publish_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per logged answer: status, articles published and message."""
    answers = _answers(spark, data_dir)
    return summarize_publish(answers, flatten_answers(answers, _requests(spark, data_dir)))


def status_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers per day and status code; timeouts (null status) form their own group."""
    ans = distinct_answers(_answers(spark, data_dir).select("request_id", "attempt", "fetched_at", "status_code"))
    return ans.groupBy(F.to_date("fetched_at").alias("day"), "status_code").agg(F.count(F.lit(1)).alias("n"))


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: attempts logged, final status, whether any attempt succeeded, total wait."""
    ans = _answers(spark, data_dir).select("request_id", "attempt", "fetched_at", "status_code")
    per_request = ans.groupBy("request_id").agg(
        F.countDistinct("attempt").alias("_attempts"),
        F.max(F.struct("attempt", "fetched_at", "status_code")).alias("_last"),
        F.max((F.col("status_code") == 200).cast("int")).alias("_ok"),
    )
    req = _requests(spark, data_dir).select("request_id", "scheduled_at")
    return req.join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("_attempts"), F.lit(0)).cast("int").alias("attempts"),
        F.col("_last.status_code").alias("final_status"),
        (F.coalesce(F.col("_ok"), F.lit(0)) == 1).alias("succeeded"),
        (ntz_micros(F.col("_last.fetched_at")) - ntz_micros(F.col("scheduled_at"))).alias("wait_us"),
    )


def _ok_answers_with_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    ok = distinct_answers(
        _answers(spark, data_dir).where(F.col("status_code") == 200).select("request_id", "attempt", "body")
    )
    return ok.join(_requests(spark, data_dir).select("request_id", "page_size"), "request_id", "left")


def page_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful answers listing more articles than the request's page size."""
    with last_of_repeated_keys(spark):
        a = _ok_answers_with_limit(spark, data_dir).select(
            "request_id",
            "attempt",
            page_limit(F.col("page_size")).alias("limit"),
            F.size(answer_articles(F.col("body"))).cast("int").alias("listed"),
        )
    return a.where(F.col("listed") > F.col("limit")).withColumn("cut", F.col("listed") - F.col("limit"))


def empty_reasons(answers: DataFrame) -> DataFrame:
    """``request_id, attempt, reason`` of the answers (``request_id, attempt, body``) that hold no articles.

    The reason is ``missing``, ``null`` or ``empty``, after what the body has under ``articles``.  A body
    that is null, broken or no object is another kind of fault and gives no row.
    """
    body = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))
    arts = F.variant_get(body, "$.articles", "variant")
    reason = (
        F.when(~is_object, F.lit(None))
        .when(arts.isNull(), F.lit("missing"))
        .when(F.is_variant_null(arts), F.lit("null"))
        .when(F.schema_of_variant(arts).startswith("ARRAY") & (F.size(answer_articles(F.col("body"))) == 0), F.lit("empty"))
    )
    with last_of_repeated_keys(answers.sparkSession):
        return answers.select("request_id", "attempt", reason.alias("reason")).where(F.col("reason").isNotNull())


def empty_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful answers with no articles: the key is missing, null, or an empty array."""
    ok = _answers(spark, data_dir).where(F.col("status_code") == 200)
    return empty_reasons(distinct_answers(ok.select("request_id", "attempt", "body")))


def new_articles_by_answer(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """Per successful answer, its distinct urls and how many of them no earlier answer had.

    Answers are taken by ``fetched_at``, then request and attempt.  Each url is credited to the least
    answer that has it, an aggregate that needs no order over all answers.

    Columns: ``request_id, attempt, fetched_at, articles, new_articles``.
    """
    answer = ["request_id", "attempt"]
    ok = distinct_answers(answers.where(F.col("status_code") == 200).select(*answer, "fetched_at"))
    urls = flatten_answers(answers, requests).where(F.col("url").isNotNull()).select(*answer, "url").distinct()
    seen = urls.join(ok, answer)
    first = seen.groupBy("url").agg(F.min(F.struct("fetched_at", *answer)).alias("_first")).select("_first.request_id", "_first.attempt")
    listed = seen.groupBy(*answer).agg(F.count(F.lit(1)).alias("articles"))
    fresh = first.groupBy(*answer).agg(F.count(F.lit(1)).alias("new_articles"))
    return ok.join(listed, answer, "left").join(fresh, answer, "left").select(
        *answer, "fetched_at", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("articles", "new_articles")]
    )


def poll_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per successful answer, how many of its articles were new, to choose how often to poll."""
    return new_articles_by_answer(_answers(spark, data_dir), _requests(spark, data_dir))


def delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per schedule day: requests, lower median and worst delay to the first logged answer."""
    first = distinct_answers(_answers(spark, data_dir).where(F.col("attempt") == 1).select("request_id", "attempt", "fetched_at"))
    req = _requests(spark, data_dir).select("request_id", "scheduled_at")
    delays = req.join(first, "request_id").select(
        F.to_date("scheduled_at").alias("day"),
        ((ntz_micros(F.col("fetched_at")) - ntz_micros(F.col("scheduled_at"))) / F.lit(1_000_000.0)).alias("delay_s"),
    )
    m = lower_median(delays, ["day"], "delay_s")
    return m.select("day", "n", F.col("median").alias("median_s"), F.col("max").alias("max_s"))


def first_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per article url: first and last time the poller saw it, and in how many answers."""
    answers = _answers(spark, data_dir)
    flat = flatten_answers(answers, _requests(spark, data_dir)).where(F.col("url").isNotNull())
    times = distinct_answers(answers.select("request_id", "attempt", "fetched_at"))
    return flat.join(times, ["request_id", "attempt"]).groupBy("url").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.countDistinct("request_id", "attempt").alias("answers"),
    )


# Reference SQL (DuckDB) for these jobs, over views named after the tables.

_ANSWERS = "(SELECT DISTINCT ON (request_id, attempt) * FROM fetch_responses ORDER BY request_id, attempt)"
_STR = "CASE WHEN json_type({j}, '{p}') = 'VARCHAR' THEN json_extract_string({j}, '{p}') END"
RESPONSES_TO_TOPIC_SQL = f"""
SELECT request_id, attempt, CAST(pos AS INTEGER) AS position,
  {_STR.format(j='e', p='$.title')} AS title,
  CASE WHEN json_type(e, '$.source') = 'OBJECT' THEN {_STR.format(j='e', p='$.source.name')} END AS source,
  {_STR.format(j='e', p='$."publishedAt"')} AS "publishedAt",
  {_STR.format(j='e', p='$.url')} AS url
FROM (
  SELECT a.request_id, a.attempt, CASE WHEN q.page_size >= 1 THEN q.page_size ELSE 10 END AS lim,
    unnest(CAST(json_extract(a.body, '$.articles') AS JSON[])) AS e,
    generate_subscripts(CAST(json_extract(a.body, '$.articles') AS JSON[]), 1) AS pos
  FROM {_ANSWERS} a LEFT JOIN fetch_requests q USING (request_id)
  WHERE a.status_code = 200 AND json_valid(a.body) AND json_type(a.body, '$.articles') = 'ARRAY') x
WHERE pos <= lim"""
PUBLISH_SUMMARY_SQL = f"""
SELECT a.request_id, a.attempt, a.status_code,
  CASE WHEN a.status_code = 200 THEN coalesce(s.n, 0) ELSE 0 END AS articles_sent,
  CASE WHEN a.status_code = 200 THEN NULL
       ELSE coalesce(CASE WHEN json_valid(a.body) AND json_type(a.body) = 'OBJECT' THEN {_STR.format(j='a.body', p='$.message')} END, a.error) END AS message
FROM {_ANSWERS} a LEFT JOIN (SELECT request_id, attempt, count(*) AS n FROM ({RESPONSES_TO_TOPIC_SQL}) t GROUP BY 1, 2) s
  USING (request_id, attempt)"""
RESPONSE_STATUS_DAILY_SQL = f"""
SELECT CAST(fetched_at AS DATE) AS day, status_code, count(*) AS n FROM {_ANSWERS} a GROUP BY 1, 2"""
REQUEST_RETRY_OUTCOMES_SQL = """
SELECT q.request_id, CAST(coalesce(r.attempts, 0) AS INTEGER) AS attempts, r.final_status,
  coalesce(r.ok, false) AS succeeded, epoch_us(r.last_at) - epoch_us(q.scheduled_at) AS wait_us
FROM fetch_requests q LEFT JOIN (
  SELECT request_id, count(DISTINCT attempt) AS attempts, arg_max(status_code, attempt) AS final_status,
    arg_max(fetched_at, attempt) AS last_at, bool_or(coalesce(status_code = 200, false)) AS ok
  FROM fetch_responses GROUP BY request_id) r USING (request_id)"""
PAGE_OVERFLOW_RESPONSES_SQL = f"""
SELECT request_id, attempt, CAST("limit" AS INTEGER) AS "limit", CAST(listed AS INTEGER) AS listed,
  CAST(listed - "limit" AS INTEGER) AS cut FROM (
  SELECT a.request_id, a.attempt, CASE WHEN q.page_size >= 1 THEN q.page_size ELSE 10 END AS "limit",
    json_array_length(a.body, '$.articles') AS listed
  FROM {_ANSWERS} a LEFT JOIN fetch_requests q USING (request_id)
  WHERE a.status_code = 200 AND json_valid(a.body) AND json_type(a.body, '$.articles') = 'ARRAY') x
WHERE listed > "limit\""""
EMPTY_RESPONSES_SQL = f"""
SELECT request_id, attempt, reason FROM (
  SELECT request_id, attempt, CASE
    WHEN NOT list_contains(json_keys(body), 'articles') THEN 'missing'
    WHEN json_type(body, '$.articles') = 'NULL' THEN 'null'
    WHEN json_type(body, '$.articles') = 'ARRAY' AND json_array_length(body, '$.articles') = 0 THEN 'empty' END AS reason
  FROM {_ANSWERS} a WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT') r
WHERE reason IS NOT NULL"""
FETCH_DELAY_DAILY_SQL = f"""
SELECT day, count(*) AS n, list_sort(list(d))[CAST(ceil(count(*) / 2) AS BIGINT)] AS median_s, max(d) AS max_s FROM (
  SELECT CAST(q.scheduled_at AS DATE) AS day, (epoch_us(a.fetched_at) - epoch_us(q.scheduled_at)) / 1000000.0 AS d
  FROM fetch_requests q JOIN {_ANSWERS} a USING (request_id) WHERE a.attempt = 1) x GROUP BY day"""
ARTICLE_FIRST_FETCH_SQL = f"""
SELECT t.url, min(a.fetched_at) AS first_seen, max(a.fetched_at) AS last_seen,
  count(DISTINCT (t.request_id, t.attempt)) AS answers
FROM ({RESPONSES_TO_TOPIC_SQL}) t JOIN {_ANSWERS} a USING (request_id, attempt) WHERE t.url IS NOT NULL GROUP BY t.url"""
POLL_NEW_ARTICLES_SQL = f"""
WITH ok AS (SELECT request_id, attempt, fetched_at FROM {_ANSWERS} a WHERE status_code = 200),
u AS (SELECT DISTINCT ok.request_id, ok.attempt, ok.fetched_at, t.url
      FROM ({RESPONSES_TO_TOPIC_SQL}) t JOIN ok USING (request_id, attempt) WHERE t.url IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at, request_id, attempt) AS n FROM u)
SELECT ok.request_id, ok.attempt, ok.fetched_at, count(r.url) AS articles, count(r.url) FILTER (WHERE r.n = 1) AS new_articles
FROM ok LEFT JOIN r USING (request_id, attempt) GROUP BY ALL"""
