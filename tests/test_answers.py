"""Flattening API answers on made-up bodies covering missing, null and malformed parts."""

from __future__ import annotations

from tidewire.operators.articles import flatten_answers
from tidewire.plans.fetch_health import empty_reasons, summarize_publish

# Made-up answers: (request_id, attempt, status_code, body, error).
ANSWERS = [
    (1, 1, 200, '{"status":"error"}', None),
    (2, 1, 200, '{"articles":[]}', None),
    (3, 1, 200, '{"articles":[{"title":"b"}]}', None),
    (4, 1, 200, '{"articles":[{"title":"c","source":null}]}', None),
    (5, 1, 200, '{"articles":[{"title":"d","source":"flat"}]}', None),
    (6, 1, 200, '{"articles":[null]}', None),
    (7, 1, 200, '{"articles":null}', None),
    (8, 1, 200, '{"articles":[{"title":5,"source":{"id":null,"name":"N"},"url":"u","publishedAt":"t"}]}', None),
    (9, 1, 200, '{"articles":[' + ",".join('{"title":"t%d"}' % i for i in range(12)) + "]}", None),
    (9, 1, 200, '{"articles":[' + ",".join('{"title":"t%d"}' % i for i in range(12)) + "]}", None),
    (10, 1, 429, '{"status":"error","code":"rateLimited","message":"slow down"}', None),
    (10, 2, None, None, "timeout after 30 s"),
    (11, 1, 200, "{broken", None),
]
REQUESTS = [(i, "top-headlines", "us", None, 3 if i == 9 else None) for i in range(1, 12)]


def _frames(spark):
    answers = spark.createDataFrame(ANSWERS, "request_id BIGINT, attempt INT, status_code INT, body STRING, error STRING")
    requests = spark.createDataFrame(REQUESTS, "request_id BIGINT, endpoint STRING, country STRING, category STRING, page_size INT")
    return answers, requests


def test_flatten_edge_cases(spark):
    answers, requests = _frames(spark)
    rows = {(r["request_id"], r["position"]): r for r in flatten_answers(answers, requests).collect()}
    assert {k[0] for k in rows} == {3, 4, 5, 6, 8, 9}
    assert (rows[(3, 1)]["title"], rows[(3, 1)]["source"], rows[(3, 1)]["url"]) == ("b", None, None)
    assert rows[(4, 1)]["source"] is None and rows[(5, 1)]["source"] is None
    assert all(rows[(6, 1)][k] is None for k in ("title", "source", "publishedAt", "url"))
    assert (rows[(8, 1)]["title"], rows[(8, 1)]["source"], rows[(8, 1)]["url"]) == (None, "N", "u")
    assert sorted(p for r, p in rows if r == 9) == [1, 2, 3]
    assert [rows[(9, p)]["title"] for p in (1, 2, 3)] == ["t0", "t1", "t2"]


def test_publish_summary_reports_status_and_message(spark):
    answers, requests = _frames(spark)
    summary = {(r["request_id"], r["attempt"]): r for r in summarize_publish(answers, flatten_answers(answers, requests)).collect()}
    assert len(summary) == 13 - 1
    assert summary[(9, 1)]["articles_sent"] == 3
    assert summary[(2, 1)]["articles_sent"] == 0 and summary[(2, 1)]["message"] is None
    assert (summary[(10, 1)]["articles_sent"], summary[(10, 1)]["message"]) == (0, "slow down")
    assert (summary[(10, 2)]["status_code"], summary[(10, 2)]["message"]) == (None, "timeout after 30 s")


def test_fetch_retries_only_transient_failures(spark, monkeypatch):
    from tidewire.sources import headlines

    # Made-up call outcomes: a rate limit, then success; a missing page is not retried.
    script = {"u1": [(429, "{}", None, True), (200, '{"articles": []}', None, False)], "u2": [(None, None, "gone", False)]}
    calls = {}

    def fake_call(url, api_key, timeout_s):
        key = url.rsplit("/", 1)[1]
        calls[key] = calls.get(key, 0) + 1
        return script[key][calls[key] - 1]

    monkeypatch.setattr(headlines, "_call", fake_call)
    requests = spark.createDataFrame([(1, "u1"), (2, "u2")], "request_id BIGINT, name STRING")
    rows = headlines.fetch_headlines(requests, url_template="mem://x/{name}", backoff_s=0.0).collect()
    got = sorted((r["request_id"], r["attempt"], r["status_code"]) for r in rows)
    assert got == [(1, 1, 429), (1, 2, 200), (2, 1, None)]


def test_failed_calls_are_repeated_in_a_later_pass(spark, monkeypatch, tmp_path):
    from tidewire.sources import headlines

    # Made-up outcomes: the first request is limited once, the second missing, the third always times out.
    def fake_call(url, api_key, timeout_s):
        name = url.rsplit("/", 1)[1]
        seen = tmp_path / f"called-{name}"
        again = seen.exists()
        seen.touch()
        if name == "u1":
            return (200, "{}", None, False) if again else (429, "{}", None, True)
        return (None, None, "gone", False) if name == "u2" else (None, None, "TimeoutError: timed out", True)

    monkeypatch.setattr(headlines, "_call", fake_call)
    requests = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u3")], "request_id BIGINT, name STRING")
    rows = headlines.fetch_in_passes(requests, str(tmp_path / "answers"), url_template="mem://x/{name}", backoff_s=0.0).collect()
    got = sorted((r["request_id"], r["attempt"], r["status_code"]) for r in rows)
    assert got == [(1, 1, 429), (1, 2, 200), (2, 1, None), (3, 1, None), (3, 2, None), (3, 3, None)]


# Made-up answers that repeat a key, and some that are no objects.
REPEATED = [
    (1, 1, 200, '{"status":"ok","status":"ok","articles":[{"title":"a","title":"b"}]}', None),
    (2, 1, 200, '{"articles":[{"title":"a"}],"articles":[]}', None),
    (3, 1, 200, "{broken", None),
    (4, 1, 200, None, None),
    (5, 1, 200, "[]", None),
    (6, 1, 200, '{"x":1,"x":2}', None),
]


def test_last_of_repeated_keys_counts(spark):
    _, requests = _frames(spark)
    answers = spark.createDataFrame(REPEATED, "request_id BIGINT, attempt INT, status_code INT, body STRING, error STRING")
    assert [(r["request_id"], r["title"]) for r in flatten_answers(answers, requests).collect()] == [(1, "b")]
    assert {(r["request_id"], r["reason"]) for r in empty_reasons(answers).collect()} == {(2, "empty"), (6, "missing")}
