"""Topic message values: what kind of JSON they hold and the four article fields.

A message value is UTF-8 JSON.  Only a JSON object carries an article; every other value
(null, empty, broken or any non-object JSON) yields four null fields.  All checks run as
JVM expressions so that they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The four article fields carried by every topic message, in message order.
ARTICLE_FIELDS = ("title", "source", "publishedAt", "url")

ARTICLE_SCHEMA = StructType([StructField(name, StringType(), True) for name in ARTICLE_FIELDS])

# Reasons a value is not a usable JSON object, in order of precedence.
KIND_NULL = "null"
KIND_EMPTY = "empty"
KIND_MALFORMED = "malformed"
KIND_NOT_OBJECT = "not_object"
KIND_OBJECT = "object"

# A key followed by a number, or text that looks like it.
NUMBER_VALUE_PATTERN = r'":\s*-?[0-9]'


def value_text(value: Column) -> Column:
    """Message bytes as text (the bytes are kept as they are)."""
    return value.cast("string")


def is_json(text: Column) -> Column:
    """True for exactly one JSON value, whatever keys its objects repeat.

    The text is parsed as the only element of an array, as parsers ignore what follows a value.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.coalesce(F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)) == 1, F.lit(False))


def value_kind(value: Column) -> Column:
    """Classify a binary message value.

    ``null`` for a null value, ``empty`` for zero bytes, ``malformed`` when the bytes are not
    valid UTF-8 JSON, ``not_object`` for valid JSON other than an object, else ``object``.
    """
    text = value_text(value)
    return (
        F.when(value.isNull(), F.lit(KIND_NULL))
        .when(F.length(value) == 0, F.lit(KIND_EMPTY))
        .when(~F.is_valid_utf8(text), F.lit(KIND_MALFORMED))
        .when(~is_json(text), F.lit(KIND_MALFORMED))
        .when(F.json_object_keys(text).isNotNull(), F.lit(KIND_OBJECT))
        .otherwise(F.lit(KIND_NOT_OBJECT))
    )


def _numbers_quoted(text: Column) -> Column:
    """JSON text with every number outside strings put in quotes, which keeps its digits."""
    before = r'\G((?:[^"0-9-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
    return F.regexp_replace(text, f"(?s){before}(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def article_struct(value: Column, kind: Column | None = None) -> Column:
    """The four article fields of a message value as a struct.

    Strings are kept untrimmed, numbers as their digits and objects as compact JSON text;
    a missing key or JSON null gives null, and of a repeated key the last value counts.  Values
    that are not JSON objects give nulls.
    """
    kind = value_kind(value) if kind is None else kind
    text = value_text(value)
    parsed = F.from_json(text, ARTICLE_SCHEMA)
    exact = F.from_json(_numbers_quoted(text), ARTICLE_SCHEMA)

    def field(name: str) -> Column:
        # Objects and arrays stay as they are: the numbers in them are not text.
        nested = parsed[name].startswith("{") | parsed[name].startswith("[")
        return F.when(nested, parsed[name]).otherwise(exact[name]).alias(name)

    # Few messages hold a number, and only those are parsed a second time.
    may_hold_number = text.rlike(NUMBER_VALUE_PATTERN)
    fields = F.when(may_hold_number, F.struct(*[field(name) for name in ARTICLE_FIELDS])).otherwise(parsed)
    return F.when(kind == KIND_OBJECT, fields)


def article_columns(value: Column) -> Column:
    """The four article fields of a message value as columns, for a select; every message is parsed once."""
    return F.inline_outer(F.array(article_struct(value)))


def article_json(cols: list[str] | tuple[str, ...] = ARTICLE_FIELDS) -> Column:
    """Encode article columns as one UTF-8 JSON message, keeping null fields."""
    return F.encode(
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), "UTF-8"
    )
