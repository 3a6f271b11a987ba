"""Clean and parse status reports from the loaders' raw feed and the warehouse sync feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.columns import with_pushdown_barrier
from trackfeed.functions.text import (
    NULL_TOKENS,
    contains_ignore_case,
    is_blank,
    unquoted,
    whole_number,
)
from trackfeed.functions.times import parse_loose_time, parse_report_time
from trackfeed.operators.cleaning import (
    nullify_tokens,
    require_not_null,
    split_rejects,
    strip_quotes,
)
from trackfeed.operators.conform import conform_to_schema
from trackfeed.operators.narrowing import (
    is_much_smaller,
    prefilter_by_keys,
    prefix_filter,
)
from trackfeed.schemas import (
    LONG,
    STATUS_REPORT,
    TIMED_REPORT,
    TYPED_STATUS,
    build_schema,
)

# The two statuses stored in the warehouse, and the header values that leak into the time columns.
GOOD_SERVICE = "Good Service"
DELAY = "Delay"
FEED_HEADER_WORD = "timedetails"
SYNC_HEADER_WORD = "Timestamp"

REPORT_COLUMNS = tuple(STATUS_REPORT.names)
TIMED_COLUMNS = tuple(TIMED_REPORT.names)
DETAIL_COLUMNS = REPORT_COLUMNS[1:]
QUOTED_COLUMNS = tuple(name for name in REPORT_COLUMNS if name != "line")


def feed_rejection_rules() -> dict[str, Column]:
    """Return the rejection conditions for raw rows, keyed by rule name in order of precedence."""
    return {
        "route_null": F.isnull("route"),
        "time_null": F.isnull("timedetails"),
        "time_blank": is_blank(unquoted("timedetails")),
        "header_text": contains_ignore_case("timedetails", FEED_HEADER_WORD),
    }


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into valid rows and rejected rows tagged with the first failed ``rule``."""
    return split_rejects(feed, feed_rejection_rules())


def clean_feed(feed: DataFrame) -> DataFrame:
    """Return the valid raw feed rows with stray quotes stripped; ``feed`` may be a stream."""
    valid_df, _ = split_feed(require_not_null(feed, ["route", "timedetails"]))
    return strip_quotes(valid_df, QUOTED_COLUMNS)


def prune_to_report_times(existing: DataFrame, reports: DataFrame) -> DataFrame:
    """Prune ``existing`` to a superset of the rows whose ``timedetails`` appears in ``reports``.

    A date filter is pushed down regardless of the number of reports, so the scan skips files for
    other dates. If ``reports`` is much smaller than the table, rows are also filtered by minute.
    """
    date_filter = prefix_filter(reports.select("timedetails"), len("dd/MM/yyyy"))
    if is_much_smaller(reports, existing):
        existing = prefilter_by_keys(existing, reports, ["timedetails"])
    return existing.filter(date_filter)


def with_event_time(df: DataFrame, time_column: str = "timedetails") -> DataFrame:
    """Add ``event_time`` parsed from ``time_column``, or null if parsing fails."""
    return df.withColumn(
        "event_time", with_pushdown_barrier(parse_report_time(time_column))
    )


def with_event_date(reports: DataFrame) -> DataFrame:
    """Add ``event_date``, the partition column of report tables, from ``event_time``."""
    return reports.withColumn("event_date", F.to_date("event_time"))


def parse_timed_reports(feed: DataFrame) -> DataFrame:
    """Clean the feed and add ``event_time``, dropping rows whose timestamp cannot be parsed."""
    return require_not_null(with_event_time(clean_feed(feed)), ["event_time"])


def is_delayed() -> Column:
    """Check whether ``status`` differs from 'Good Service'; null if the status is null."""
    return F.col("status") != GOOD_SERVICE


def is_disrupted() -> Column:
    """Like :func:`is_delayed`, but ignore case and surrounding spaces."""
    return ~F.trim("status").rlike(rf"(?i)\A{GOOD_SERVICE}\z")


def binarize_status(reports: DataFrame) -> DataFrame:
    """Map every status other than 'Good Service' to 'Delay', preserving nulls."""
    return reports.withColumn(
        "status", F.when(is_delayed(), DELAY).otherwise(F.col("status"))
    )


def type_feed(feed: DataFrame) -> DataFrame:
    """Parse the timestamp and delay of every raw row, flagging values that fail to parse."""
    conformed = conform_to_schema(feed, build_schema(*STATUS_REPORT, id=LONG))
    typed = nullify_tokens(strip_quotes(conformed, QUOTED_COLUMNS)).withColumns(
        {
            "event_time": parse_report_time("timedetails"),
            "delay_minutes": whole_number("delay_time"),
        }
    )
    flagged = typed.selectExpr(
        "*",
        "timedetails IS NOT NULL AND event_time IS NULL AS bad_time",
        "delay_time IS NOT NULL AND delay_minutes IS NULL AS bad_delay",
    )
    return conform_to_schema(flagged, TYPED_STATUS)


def prepare_sync_feed(feed: DataFrame) -> DataFrame:
    """Convert every sync feed row to the database schema; unparseable timestamps become null."""
    return with_event_time(nullify_tokens(feed, DETAIL_COLUMNS), "time_text").select(
        *TIMED_COLUMNS
    )


def with_time_parse_outcome(feed: DataFrame) -> DataFrame:
    """Parse each sync feed timestamp and add an ``outcome``: 'parsed' or the failure reason."""
    time_text = F.col("time_text")
    outcome = (
        F.when(F.isnotnull("event_time"), "parsed")
        .when(time_text.isNull() | time_text.isin("", *NULL_TOKENS), "missing")
        .when(time_text == SYNC_HEADER_WORD, "header")
        .otherwise("malformed")
    )
    parsed = with_event_time(nullify_tokens(feed, DETAIL_COLUMNS), "time_text")
    return parsed.select(
        "time_text", "event_time", outcome.alias("outcome"), *DETAIL_COLUMNS
    )


def recover_times(feed: DataFrame) -> DataFrame:
    """Reparse and return sync feed rows that were rejected only for their timestamp format.

    Values are never imputed: dates without a time of day and invalid timestamps stay rejected.
    """
    malformed = (
        with_time_parse_outcome(feed).filter("outcome = 'malformed'").drop("outcome")
    )
    recovered = malformed.withColumn(
        "event_time", with_pushdown_barrier(parse_loose_time("time_text"))
    )
    return require_not_null(recovered, ["event_time"])
