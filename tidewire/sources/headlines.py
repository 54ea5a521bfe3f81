"""Calling the headline API: one GET per request row, run on the executors.

Requests are spread over tasks and each task calls the API for its rows, so the partition
count bounds the number of concurrent calls.  The API key travels in a request header and
never appears in a stored url or error text.  A failed call becomes a row with its error.
Answers should be saved once (see ``save_answers``) before use, because a retried task or a
repeated action calls the API again.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
import sys
import time
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Task code of this module is shipped by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = (
    "request_id BIGINT, attempt INT, url STRING, fetched_at TIMESTAMP_NTZ, status_code INT, body STRING, error STRING"
)

# Answers worth another attempt: rate limiting and server errors (timeouts are retried too).
RETRY_STATUS = (429, 500, 502, 503, 504)

# Characters of answer bodies that a task holds before it passes them on.
FRAME_CHARS = 8_000_000

# The headline API's own request form: endpoint plus query parameters.
DEFAULT_URL_TEMPLATE = "https://newsapi.org/v2/{endpoint}?{query}"


def request_url(row: dict, url_template: str) -> str:
    """The call's url for one request row; ``{query}`` expands to its non-null parameters."""
    params = {"country": row.get("country"), "category": row.get("category"), "pageSize": row.get("page_size")}
    query = urllib.parse.urlencode({k: v for k, v in params.items() if v is not None and v == v})
    fields = {k: ("" if v is None else v) for k, v in row.items()}
    return url_template.format(query=query, **fields)


def _call(url: str, api_key: str | None, timeout_s: float) -> tuple[int | None, str | None, str | None, bool]:
    """One GET: status, body, error text, and whether the failure is worth retrying."""
    headers = {"X-Api-Key": api_key} if api_key else {}
    try:
        with urllib.request.urlopen(urllib.request.Request(url, headers=headers), timeout=timeout_s) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace"), None, False
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace"), None, int(err.code) in RETRY_STATUS
    except Exception as err:  # a timeout, refused connection or unreadable file
        message = f"{type(err).__name__}: {err}"
        if api_key:
            message = message.replace(api_key, "***")
        transient = isinstance(err, TimeoutError) or "timed out" in message
        return None, None, message, transient


def answer_frames(answers: Iterable[dict], most_chars: int = FRAME_CHARS) -> Iterator[pd.DataFrame]:
    """Answers as frames that are passed on as soon as their bodies have ``most_chars`` characters.

    A task so holds few bodies at once, however many requests it has.
    """
    names = ["request_id", "attempt", "url", "fetched_at", "status_code", "body", "error"]

    def frame(rows: list[dict]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names).astype({"status_code": "Int32", "attempt": "int32"})

    held, chars = [], 0
    for answer in answers:
        held.append(answer)
        chars += len(answer["body"] or "")
        if chars >= most_chars:
            yield frame(held)
            held, chars = [], 0
    if held:
        yield frame(held)


def fetch_headlines(
    requests: DataFrame,
    url_template: str = DEFAULT_URL_TEMPLATE,
    api_key: str | None = None,
    timeout_s: float = 30.0,
    parallelism: int | None = None,
    max_attempts: int = 3,
    backoff_s: float = 300.0,
) -> DataFrame:
    """Call the API for each request row, retrying rate limits, server errors and timeouts.

    One row per attempt, as the answer log keeps them: ``request_id, attempt, url, fetched_at,
    status_code, body, error``.  Attempt ``k`` waits ``backoff_s * 2 ** (k - 2)`` seconds first.
    """
    cols = requests.columns
    src = requests.repartition(parallelism) if parallelism else requests

    def attempts(row: dict) -> Iterator[dict]:
        url = request_url({c: row.get(c) for c in cols}, url_template)
        for attempt in range(1, max_attempts + 1):
            if attempt > 1:
                time.sleep(backoff_s * 2 ** (attempt - 2))
            status, body, error, transient = _call(url, api_key, timeout_s)
            yield {
                "request_id": row["request_id"],
                "attempt": attempt,
                "url": url,
                "fetched_at": pd.Timestamp.utcnow().tz_localize(None),
                "status_code": status,
                "body": body,
                "error": error,
            }
            if not transient:
                break

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield from answer_frames(answer for row in pdf.to_dict("records") for answer in attempts(row))

    return src.mapInPandas(call_all, FETCH_SCHEMA)


def fetch_in_passes(
    requests: DataFrame,
    folder: str,
    url_template: str = DEFAULT_URL_TEMPLATE,
    api_key: str | None = None,
    timeout_s: float = 30.0,
    parallelism: int | None = None,
    max_attempts: int = 3,
    backoff_s: float = 300.0,
) -> DataFrame:
    """Call the API for all requests, then again for those that failed for the moment.

    Each pass is written under ``folder`` before the next one, so no task waits and a lost executor
    repeats only calls of the running pass.  Pass ``k`` starts ``backoff_s * 2 ** (k - 2)`` seconds after
    the one before.  ``parallelism`` calls run at once, by default as many as the cluster has cores.
    Returns the written answers, one row per attempt, as ``fetch_headlines`` gives them.
    """
    spark = requests.sparkSession
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    todo, passes = requests, []
    for attempt in range(1, max_attempts + 1):
        if attempt > 1:
            time.sleep(backoff_s * 2 ** (attempt - 2))
        answers = fetch_headlines(todo, url_template, api_key, timeout_s, parallelism, max_attempts=1)
        passes.append(f"{folder}/pass-{attempt}")
        written = save_answers(answers.withColumn("attempt", F.lit(attempt)), passes[-1])
        timed_out = F.col("status_code").isNull() & F.col("error").rlike("TimeoutError|timed out")
        failed = written.where(F.col("status_code").isin(*RETRY_STATUS) | timed_out).select("request_id")
        if failed.isEmpty():
            break
        todo = requests.join(failed, "request_id", "left_semi").select(*requests.columns)
    return spark.read.parquet(*passes)


def save_answers(answers: DataFrame, path: str) -> DataFrame:
    """Write fetched answers once and return them read back, so later steps never refetch."""
    answers.write.mode("errorifexists").parquet(path)
    return answers.sparkSession.read.parquet(path)
