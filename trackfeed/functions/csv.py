"""Split RFC 4180 CSV text into records and fields.

Spark's CSV reader applies one column order to all files in a folder and cannot distinguish missing
fields from empty ones. Exports whose schema varies between files need both capabilities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfeed.functions.columns import as_column

# All quantifiers are possessive, so a field of any length is matched without backtracking.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
_RECORD_PATTERN = rf"(?!\A\uFEFF)(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(text: Column | str) -> Column:
    """Split CSV text into records, header first, skipping empty lines and any byte-order mark."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def csv_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields, preserving whitespace."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def csv_header(text: Column | str) -> Column:
    """Return a file's column names, or null if the file has no records."""
    return csv_fields(F.regexp_substr(text, F.lit(_RECORD_PATTERN)))


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)
