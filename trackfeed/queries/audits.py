"""Data quality checks on feeds and data stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.status import REPORT_COLUMNS, prepare_sync_feed
from trackfeed.plans import audits
from trackfeed.queries.sandbox import read_snapshot_table
from trackfeed.queries.sql_parts import (
    PREPARED_SYNC_FEED,
    RECODED_STATUS_SQL,
    REPORT,
    TIMED_REPORT_COLUMNS,
    UNQUOTED_COLUMNS_SQL,
    parse_report_time_sql,
    strip_quotes_sql,
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS nulls,
        count(*) FILTER (regexp_full_match({name}, ' *')) AS blanks,
        count(*) FILTER ({name} IN ('N/A', 'NaN')) AS tokens,
        count(*) FILTER (regexp_matches({name}, '^[''"]|[''"]$')) AS quoted,
        count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length
    FROM status_feed
    """ for name in REPORT_COLUMNS)


def profile_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed's text columns, counting each type of data quality issue."""
    return audits.profile_columns(
        read_snapshot_table(spark, data_dir, "status_feed"), REPORT_COLUMNS
    )


FEED_LATENESS_SQL = f"""
SELECT event_time::DATE AS event_date, count(*) AS row_count, count(*) FILTER (lag < 0) AS early,
    count(*) FILTER (lag BETWEEN 0 AND 3600) AS within_hour,
    count(*) FILTER (lag BETWEEN 3601 AND 86400) AS within_day,
    count(*) FILTER (lag > 86400) AS later, max(lag) AS max_lag_seconds
FROM (
    SELECT {parse_report_time_sql(strip_quotes_sql("timedetails"))} AS event_time,
        date_diff('second', event_time, date_trunc('second', landed_at)) AS lag
    FROM status_feed
) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag by report date."""
    return audits.feed_lateness(read_snapshot_table(spark, data_dir, "status_feed"))


UNMATCHED_KEYS_SQL = """
FROM (
    SELECT nullif(raw_line, '') AS line, count(*) FILTER (in_feed) AS feed_rows,
        count(*) FILTER (NOT in_feed) AS lookup_rows,
        CASE WHEN line IS NULL THEN 'no_key' WHEN lookup_rows = 0 THEN 'missing'
            WHEN feed_rows = 0 THEN 'unused' WHEN lookup_rows > 1 THEN 'repeated' END AS problem
    FROM (
        SELECT line AS raw_line, true AS in_feed FROM status_feed
        UNION ALL SELECT line, false FROM line_lookup
    ) GROUP BY 1
) WHERE problem IS NOT NULL
"""


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``line`` keys that drop or duplicate rows in the lookup join, and unused lookup keys."""
    feed, lookup = (
        read_snapshot_table(spark, data_dir, table)
        for table in ("status_feed", "line_lookup")
    )
    return audits.find_unmatched_keys(feed, lookup, "line")


ID_FINDINGS_SQL = """
SELECT 'reused' AS kind, record_id AS first_id, record_id AS last_id, count(*) AS row_count,
    count(DISTINCT h) AS distinct_rows
FROM status_history h GROUP BY record_id HAVING count(*) > 1
UNION ALL
SELECT 'gap', lag(record_id) OVER (ORDER BY record_id) + 1 AS unused, record_id - 1, 0, 0
FROM status_history QUALIFY unused < record_id
"""


def audit_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and duplicates in the record ids of ``status_history``."""
    return audits.audit_ids(
        read_snapshot_table(spark, data_dir, "status_history"), "record_id"
    )


LOAD_FINDINGS_SQL = f"""
WITH unquoted AS (
    SELECT * REPLACE ({UNQUOTED_COLUMNS_SQL}), status NOT IN ('Good Service', 'Delay') AS is_raw,
        [timedetails, status, reason, delay_time, route] AS as_stored
    FROM status_history
),
uniform AS (
    SELECT * REPLACE ({RECODED_STATUS_SQL}),
        as_stored IS DISTINCT FROM [timedetails, status, reason, delay_time, route] AS is_quoted
    FROM unquoted
)
SELECT ingestion_timestamp, count(*) AS row_count, min(record_id) AS first_id,
    max(record_id) AS last_id,
    count(*) FILTER (
        route IS NULL OR timedetails IS NULL OR regexp_matches(timedetails, '^ *$|(?i)timedetails')
    ) AS junk,
    count(*) FILTER (is_quoted) AS quoted, count(*) FILTER (is_raw) AS raw_statuses,
    count(*) FILTER (copy_no > 1) AS reloaded
FROM (
    SELECT *, row_number() OVER (PARTITION BY {REPORT} ORDER BY ingestion_timestamp) AS copy_no
    FROM uniform
) GROUP BY ALL
"""


def audit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, quoted rows, raw statuses and duplicates per ``status_history`` load."""
    return audits.audit_loads(read_snapshot_table(spark, data_dir, "status_history"))


_COMPARED_SETS = {
    "feed_rows": "FROM feed",
    "db_rows": "FROM db",
    "mirror_rows": "FROM mirror",
    "missing_in_db": "FROM feed EXCEPT FROM db",
    "only_in_db": "FROM db EXCEPT FROM feed",
    "missing_in_mirror": "FROM db EXCEPT FROM mirror",
    "only_in_mirror": "FROM mirror EXCEPT FROM db",
}
_SET_MEMBERS = " UNION ALL ".join(
    f"SELECT event_time, '{name}' AS member_of FROM ({query})"
    for name, query in _COMPARED_SETS.items()
)
_SET_SIZES = ", ".join(
    f"count(*) FILTER (member_of = '{name}') AS {name}" for name in _COMPARED_SETS
)
STORE_DIFFERENCES_SQL = f"""
WITH feed AS (SELECT DISTINCT * FROM {PREPARED_SYNC_FEED}),
db AS (SELECT DISTINCT {TIMED_REPORT_COLUMNS} FROM db_status),
mirror AS (SELECT DISTINCT {TIMED_REPORT_COLUMNS} FROM mirror_status)
SELECT event_time::DATE AS event_date, {_SET_SIZES},
    missing_in_db + only_in_db + missing_in_mirror + only_in_mirror = 0 AS in_sync
FROM ({_SET_MEMBERS}) GROUP BY 1
"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sync feed, the database and the mirror, reporting differences by day."""
    feed = prepare_sync_feed(read_snapshot_table(spark, data_dir, "sync_feed"))
    stores = (
        read_snapshot_table(spark, data_dir, table)
        for table in ("db_status", "mirror_status")
    )
    return audits.reconcile(feed, *stores)


def link_resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source id to its connected component of resent and corrected records."""
    return audits.link_resends(read_snapshot_table(spark, data_dir, "status_feed"))
