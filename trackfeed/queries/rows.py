"""Standalone load steps: cleaning, type casting, comparison, ID assignment and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds import status
from trackfeed.operators import dedup, ids, joins, sets
from trackfeed.queries.sandbox import read_snapshot_table
from trackfeed.queries.sql_parts import (
    CLEAN_FEED,
    DETAIL_COLUMNS,
    DELAY_MINUTES_SQL,
    PREPARED_SYNC_FEED,
    REPORT,
    TIMED_REPORT_COLUMNS,
    TYPED_FEED,
    parse_report_time_sql,
    null_safe_equal_sql,
    nullify_tokens_sql,
)

CLEAN_ROWS_SQL = f"SELECT * FROM {CLEAN_FEED}"


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip outer quotes from the raw feed and drop headers and rows missing a route or time."""
    return status.clean_feed(read_snapshot_table(spark, data_dir, "status_feed"))


TIME_OUTCOMES_SQL = f"""
SELECT time_text, {parse_report_time_sql("time_text")} AS event_time,
    CASE WHEN event_time IS NOT NULL THEN 'parsed'
        WHEN coalesce(time_text, '') IN ('', 'N/A', 'NaN') THEN 'missing'
        WHEN time_text = 'Timestamp' THEN 'header'
        ELSE 'malformed'
    END AS outcome,
    {nullify_tokens_sql(DETAIL_COLUMNS)}
FROM sync_feed
"""


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sync feed's timestamps and label each row with its parse outcome."""
    return status.with_time_parse_outcome(
        read_snapshot_table(spark, data_dir, "sync_feed")
    )


RECOVERED_ROWS_SQL = rf"""
FROM (
    SELECT * EXCLUDE (outcome) REPLACE (
        try_strptime(
            replace(trim(time_text, ' '), 'T', ' '),
            ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']
        ) AS event_time
    )
    FROM ({TIME_OUTCOMES_SQL})
    WHERE outcome = 'malformed' AND regexp_full_match(
        time_text, ' *(\d+/\d+/\d{{4}} |\d{{4}}-\d+-\d+[ T])([01]?\d|2[0-3])(:[0-5]\d){{1,2}} *'
    )
) WHERE year(event_time) > 0
"""


def recover_report_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected sync feed rows by parsing their timestamps with fallback formats."""
    return status.recover_times(read_snapshot_table(spark, data_dir, "sync_feed"))


TYPED_ROWS_SQL = f"""
SELECT id, event_time, line, status, reason, {DELAY_MINUTES_SQL} AS delay_minutes, route,
    timedetails IS NOT NULL AND event_time IS NULL AS bad_time,
    delay_time IS NOT NULL AND delay_minutes IS NULL AS bad_delay
FROM {TYPED_FEED}
"""


def conform_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the feed's string columns to their target types and flag failed conversions."""
    return status.type_feed(read_snapshot_table(spark, data_dir, "status_feed"))


LATEST_VERSIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY id) AS group_rows FROM status_feed
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY landed_at DESC, {REPORT.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST
) = 1
"""


def dedup_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per source ID by landing time, with the row count for that ID."""
    feed_df = read_snapshot_table(spark, data_dir, "status_feed")
    return dedup.keep_last(
        feed_df, ["id"], ["landed_at", *status.REPORT_COLUMNS], "group_rows"
    )


DEDUPLICATED_REPORTS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {REPORT}) AS copies FROM {CLEAN_FEED}
QUALIFY row_number() OVER (PARTITION BY {REPORT} ORDER BY landed_at, id NULLS FIRST) = 1
"""


def dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned reports, keeping the earliest by landing time and counting copies."""
    feed_df = clean_feed(spark, data_dir)
    return dedup.keep_first(
        feed_df, status.REPORT_COLUMNS, ["landed_at", "id"], "copies"
    )


NEW_ROWS_BY_NULL_EQUALITY_SQL = f"""
SELECT id, {REPORT},
    NOT EXISTS (FROM status_history h WHERE {null_safe_equal_sql(REPORT, "f", "h")}) AS null_safe_new
FROM (FROM {CLEAN_FEED} ANTI JOIN status_history USING ({REPORT})) f
"""


def new_rows_null_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join the feed to the history and flag rows that remain new under null-safe equality."""
    feed_df = clean_feed(spark, data_dir).drop("landed_at")
    history_df = read_snapshot_table(spark, data_dir, "status_history")
    return sets.find_new_rows_with_null_safe_flag(
        feed_df, history_df, status.REPORT_COLUMNS
    )


UNSYNCED_ROWS_SQL = (
    f"FROM {PREPARED_SYNC_FEED} EXCEPT SELECT {TIMED_REPORT_COLUMNS} FROM db_status"
)


def set_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sync feed rows that are missing from the database."""
    feed_df = status.prepare_sync_feed(
        read_snapshot_table(spark, data_dir, "sync_feed")
    )
    return sets.except_distinct(
        feed_df, read_snapshot_table(spark, data_dir, "db_status")
    )


EXCESS_ROWS_SQL = f"""
SELECT *, NOT EXISTS (FROM db_status d WHERE {null_safe_equal_sql(TIMED_REPORT_COLUMNS, "f", "d")}) AS absent
FROM (FROM {PREPARED_SYNC_FEED} EXCEPT ALL SELECT {TIMED_REPORT_COLUMNS} FROM db_status) f
"""


def difference_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the database rows from the sync feed, preserving duplicates (``EXCEPT ALL``)."""
    feed_df = status.prepare_sync_feed(
        read_snapshot_table(spark, data_dir, "sync_feed")
    )
    return sets.except_all(feed_df, read_snapshot_table(spark, data_dir, "db_status"))


RENUMBERED_ROWS_SQL = f"""
SELECT row_number() OVER (
    ORDER BY ingestion_timestamp, record_id, {REPORT.replace(",", " NULLS FIRST,")} NULLS FIRST
) AS new_record_id, * FROM status_history
"""


def assign_ordered_ids(spark: SparkSession, data_dir: str, mark: int = 0) -> DataFrame:
    """Assign consecutive IDs to ``status_history`` in ingestion order, starting after ``mark``."""
    order_by = ["ingestion_timestamp", "record_id", *status.REPORT_COLUMNS]
    return ids.assign_ids(
        read_snapshot_table(spark, data_dir, "status_history"),
        "new_record_id",
        mark,
        order_by,
    )


ADJUSTED_WAITS_SQL = """
SELECT id, station_name, time_to_station,
    TRY_CAST(time_to_station::HUGEINT + coalesce(offset_seconds, 0) AS BIGINT) AS adjusted_seconds
FROM arrivals LEFT JOIN station_offsets USING (station_name)
"""


def lookup_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each station's offset and add it to the predicted wait time."""
    waits_df = read_snapshot_table(spark, data_dir, "arrivals").select(
        "id", "station_name", "time_to_station"
    )
    offsets_df = read_snapshot_table(spark, data_dir, "station_offsets")
    return joins.lookup_add(
        waits_df,
        offsets_df,
        "station_name",
        "time_to_station",
        "offset_seconds",
        "adjusted_seconds",
    )
