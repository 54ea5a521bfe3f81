"""Text helpers: null tokens, lenient integers, title words and canonical urls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts the stage dialect reads as null.
NULL_TOKENS = ("", "NULL", "\\N")

# A word is a maximal run of Unicode letters and digits in the lower-cased title.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# scheme://authority, then the path; query and fragment follow the path.
_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"


def null_if_token(col: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null when the value is one of ``tokens``; the value otherwise."""
    return F.when(~col.isin(*tokens), col)


def safe_int(col: Column) -> Column:
    """A count taken leniently: null, blank or unparsable text gives 0."""
    return F.coalesce(F.trim(col.cast("string")).try_cast("bigint"), F.lit(0).cast("bigint"))


def title_words(title: Column) -> Column:
    """All words of a title, in order, with repeats."""
    return F.regexp_extract_all(F.lower(title), F.lit(WORD_PATTERN), 0)


def title_word_set(title: Column) -> Column:
    """The distinct words of a title."""
    return F.array_distinct(title_words(title))


def canonical_url(url: Column) -> Column:
    """Trim, lower-case scheme and host, drop query and fragment and one trailing ``/``."""
    trimmed = F.regexp_replace(url, r"^\s+|\s+$", "")
    authority = F.lower(F.regexp_extract(trimmed, _URL_PARTS, 1))
    path = F.regexp_extract(trimmed, _URL_PARTS, 2)
    path = F.when(path.endswith("/"), path.substr(F.lit(1), F.length(path) - 1)).otherwise(path)
    return F.concat(authority, path)
