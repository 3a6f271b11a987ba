"""Strict JSON parsing.

Spark's parser accepts single quotes, NaN and trailing content after the first value. Feed payloads
may be truncated or concatenated, so these expressions add checks to reject such input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from trackfeed.functions.columns import as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_LEADING_WHITESPACE_PATTERN = r"\A[ \t\r\n]*+"


def is_null_or_whitespace(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only JSON whitespace."""
    text = as_column(text)
    return text.isNull() | text.rlike(rf"{_LEADING_WHITESPACE_PATTERN}\z")


def is_json(text: Column | str) -> Column:
    """Check whether ``text`` is exactly one complete JSON value."""
    text = as_column(text)
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":true}'))
    return F.from_json(wrapped, "end boolean", STRICT_JSON_OPTIONS)[
        "end"
    ].isNotNull() & _is_single_json_value(text)


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object using ``schema``; return null unless ``text`` is exactly one object.

    A field with a type mismatch becomes null without affecting the other fields.
    """
    text = as_column(text)
    is_object = text.rlike(_LEADING_WHITESPACE_PATTERN + r"\{") & is_json(text)
    return F.when(is_object, F.from_json(text, schema, STRICT_JSON_OPTIONS))


def parse_objects(text: Column | str, element_type: StructType | MapType) -> Column:
    """Parse a JSON array; return null unless ``text`` is a single array containing only objects."""
    text = as_column(text)
    parsed = F.from_json(text, ArrayType(element_type), STRICT_JSON_OPTIONS)
    # Filter a one-element array to validate the parsed value without parsing it twice.
    validated = F.filter(
        F.array(parsed), lambda objects: F.forall(objects, F.isnotnull)
    )
    return F.when(
        text.rlike(_LEADING_WHITESPACE_PATTERN + r"\[") & _is_single_json_value(text),
        F.get(validated, 0),
    )


def _is_single_json_value(text: Column) -> Column:
    """Check for a single JSON value: a sentinel appended in an array must be the second element."""
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.get_json_object(wrapped, "$[1]").eqNullSafe(sentinel)
