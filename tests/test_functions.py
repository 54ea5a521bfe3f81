"""Column helpers on small made-up values, including odd ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewire.functions.messages import article_struct, value_kind
from tidewire.functions.text import canonical_url, null_if_token, safe_int, title_words
from tidewire.functions.timestamps import load_timestamp, published_at_form


def _one(spark, col, values, ddl="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(col).collect()]


def test_safe_int_is_lenient(spark):
    assert _one(spark, safe_int(F.col("v")), ["12", " 7 ", "", None, "x", "3.5"]) == [12, 7, 0, 0, 0, 0]


def test_null_tokens(spark):
    assert _one(spark, null_if_token(F.col("v")), ["", "NULL", "\\N", "null", " a "]) == [None, None, None, "null", " a "]


def test_load_time_rule(spark):
    got = _one(spark, load_timestamp(F.col("v")).cast("string"), [
        "2025-06-17T10:00:00Z", "2025-06-17 10:00:00", "2025-06-17T10:00:00.123+05:30", "2025-02-30T00:00:00Z",
        "2025-06-17T24:00:00Z", "2025-6-7T1:2:3", "1750154400", "", None,
    ])
    assert got == ["2025-06-17 10:00:00", "2025-06-17 10:00:00", "2025-06-17 10:00:00.123", None, None, None, None, None, None]


def test_time_forms(spark):
    got = _one(spark, published_at_form(F.col("v")), [
        "2025-06-17T10:00:00Z", "2025-06-17T10:00:00.000Z", "2025-06-17T10:00:00+05:30", "2025-06-17T10:00:00",
        "2025-06-17 10:00:00", "1750154400", "2025-02-30T00:00:00Z", "not-a-date", "", None,
    ])
    assert got == ["utc", "utc_fraction", "offset", "no_zone", "space", "digits", "invalid_date", "other", "empty", "null"]


def test_canonical_url(spark):
    got = _one(spark, canonical_url(F.col("v")), [
        " https://WWW.X.example/a/B/?utm=1#top ", "https://www.x.example/a/B", "https://www.x.example/", "x/y/",
    ])
    assert got == ["https://www.x.example/a/B", "https://www.x.example/a/B", "https://www.x.example", "x/y"]


def test_title_words(spark):
    assert _one(spark, title_words(F.col("v")), ["Café: 3-2 vote — ÜBER_x 速報"]) == [["café", "3", "2", "vote", "über", "x", "速報"]]


def test_value_kinds(spark):
    # Made-up message values, some deliberately broken.
    values = [None, b"", b"\xff\xfe", b"{bad", b"[1]", b"null", b'"s"', b'{"title": 1}']
    got = _one(spark, value_kind(F.col("v")), values, "v BINARY")
    assert got == ["null", "empty", "malformed", "malformed", "not_object", "not_object", "not_object", "object"]


def test_numbers_in_messages_keep_their_digits(spark):
    # Made-up messages: numbers as fields, within texts, beside escaped quotes and within objects.
    values = [
        b'{"title": 1.50, "source": 1e3, "publishedAt": -0.10, "url": 12345678901234567890123.10}',
        b'{"title": "a \\" 1.50, : 2.0", "source": "\\\\", "publishedAt": 7, "url": null}',
        b'{"title": {"x": 2.5}, "source": [1, "b"], "publishedAt": true, "url": "u 1"}',
        b'{"title": "' + b"x" * 100_000 + b'", "source": 3.0}',
        b"1.50",
    ]
    got = _one(spark, article_struct(F.col("v")), values, "v BINARY")
    assert [tuple(row) if row else None for row in got] == [
        ("1.50", "1e3", "-0.10", "12345678901234567890123.10"),
        ('a " 1.50, : 2.0', "\\", "7", None),
        ('{"x":2.5}', '[1,"b"]', "true", "u 1"),
        ("x" * 100_000, "3.0", None, None),
        None,
    ]


def test_last_value_of_a_repeated_key_is_the_messages(spark):
    texts = ['{"title":"a","title":"b"}', '{"title":1.50,"url":"u","url":2}', '{"title":{"n":1.50}}', '{"title":"x\\": 5"}', "{'title':'a'}"]
    rows = _one(spark, article_struct(F.col("v")), [bytearray(t.encode()) for t in texts], "v BINARY")
    assert [r and (r["title"], r["url"]) for r in rows] == [("b", None), ("1.50", "2"), ('{"n":1.5}', None), ('x": 5', None), None]
