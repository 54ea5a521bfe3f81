"""Publication times: the load's conversion rule and the text forms it meets.

The load accepts ``YYYY-MM-DD``, then ``T`` or a space, then ``HH:MM:SS`` with an optional
fraction and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset.  The value becomes that wall
clock as ``TIMESTAMP_NTZ``; the offset is ignored, and a date or time that does not exist
gives null.  ``try_cast`` alone is too lenient (it takes single-digit fields), so the shape is
checked first with a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, T or space, time, optional fraction, optional Z or numeric offset.
LOAD_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}:\d{2})?\z"

# Text forms of publishedAt, each with the shape that defines it.
FORM_PATTERNS = (
    ("utc", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"),
    ("utc_fraction", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z\z"),
    ("offset", r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?[+-]\d{2}:\d{2}\z"),
    ("no_zone", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"),
    ("space", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
)
DIGITS_PATTERN = r"^\d+\z"


def load_timestamp(text: Column) -> Column:
    """Convert publishedAt text by the load's rule; null when it does not qualify."""
    wall_clock = F.concat_ws(
        " ",
        F.regexp_extract(text, LOAD_TIME_PATTERN, 1),
        F.regexp_extract(text, LOAD_TIME_PATTERN, 2),
    )
    return F.when(text.rlike(LOAD_TIME_PATTERN), wall_clock.try_cast("timestamp_ntz"))


def published_at_form(text: Column) -> Column:
    """Name the text form of a publishedAt value (see ``FORM_PATTERNS``)."""
    real = load_timestamp(text).isNotNull()
    expr = F.when(text.isNull(), F.lit("null")).when(text == "", F.lit("empty"))
    for name, pattern in FORM_PATTERNS:
        expr = expr.when(text.rlike(pattern) & real, F.lit(name))
    shaped = None
    for _, pattern in FORM_PATTERNS:
        shaped = text.rlike(pattern) if shaped is None else (shaped | text.rlike(pattern))
    return (
        expr.when(shaped, F.lit("invalid_date"))
        .when(text.rlike(DIGITS_PATTERN), F.lit("digits"))
        .otherwise(F.lit("other"))
    )


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall clock."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def utc_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant; its UTC wall clock)."""
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(utc_micros(ts) / F.lit(86_400_000_000)).cast("int"))
