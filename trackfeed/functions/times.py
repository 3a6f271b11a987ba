"""Strict timestamp parsing and arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfeed.functions.columns import as_column
from trackfeed.schemas import TIMESTAMP_NTZ

_EPOCH = "1970-01-01"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DAY_FIRST_PATTERN = rf"\A\d\d/\d\d/{_YEAR_PATTERN} \d\d:\d\d\z"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d?[ T]\d\d?:\d\d(?::\d\d)?\z"
_ISO_UTC_PATTERN = (
    rf"\A({_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{{1,6}}+|(?=Z)))\d*Z\z"
)


def time_literal(value: date | str) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a date, a naive datetime or an ISO string."""
    return F.lit(str(value)).cast(TIMESTAMP_NTZ)


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    elapsed = F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
    return time_literal(_EPOCH) + elapsed


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to exact decimal seconds since the Unix epoch."""
    return seconds_between(time_literal(_EPOCH), timestamp)


def parse_report_time(text: Column | str) -> Column:
    """Parse a ``dd/MM/yyyy HH:mm`` timestamp; return null if invalid or in any other format."""
    text = as_column(text)
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return F.when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.concat(iso_date, text.substr(11, 6)).try_cast(TIMESTAMP_NTZ),
    )


def parse_loose_time(text: Column | str) -> Column:
    """Trim and parse a day-first or ISO date with a time; zero padding and seconds are optional."""
    year_first = F.regexp_replace(
        F.trim(text), r"\A(\d\d?)/(\d\d?)/(\d{4}) ", "$3-$2-$1 "
    )
    return F.when(
        year_first.rlike(_YEAR_FIRST_PATTERN), year_first.try_cast(TIMESTAMP_NTZ)
    )


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a UTC timestamp as the ISO 8601 string that :func:`parse_utc_time` accepts."""
    return F.concat(
        F.translate(as_column(timestamp).cast("string"), " ", "T"), F.lit("Z")
    )


def parse_utc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``, truncating to microseconds; null if invalid."""
    return F.nullif(F.regexp_extract(text, _ISO_UTC_PATTERN, 1), F.lit("")).try_cast(
        TIMESTAMP_NTZ
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` as exact decimal seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size ``width`` containing ``timestamp``."""
    seconds = F.floor(epoch_seconds(timestamp)).cast("long")
    return F.floor(seconds / width.total_seconds())
