"""Reporting jobs for delay and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.plans import network, reports
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table
from trackfeed.queries.sql_parts import (
    DELAY_MINUTES_SQL,
    PREPARED_SYNC_FEED,
    TIMED_REPORT_COLUMNS,
    TIMED_FEED,
    TYPED_FEED,
)
from trackfeed.sources.tables import overwrite_table

DAILY_LINE_REPORT_SQL = f"""
SELECT event_time::DATE AS event_date, line, count(*) AS reports,
    count(*) FILTER (status <> 'Good Service') AS delayed, delayed / reports AS delayed_share,
    avg({DELAY_MINUTES_SQL}) FILTER (status <> 'Good Service') AS mean_delay_minutes
FROM (SELECT DISTINCT {TIMED_REPORT_COLUMNS} FROM {TIMED_FEED}) GROUP BY 1, 2
"""


def daily_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a daily table of delay frequency and mean delay per line."""
    sandbox = Sandbox(spark, data_dir)
    report_df = reports.daily_line_report(sandbox.read("status_feed"))
    return overwrite_table(report_df, sandbox.table("daily_line_report"))


DELAY_EPISODES_SQL = f"""
WITH marked AS (
    SELECT line, route, event_time, max({DELAY_MINUTES_SQL}) AS minutes,
        event_time > lag(event_time) OVER (PARTITION BY line, route ORDER BY event_time)
            + INTERVAL 60 MINUTE AS opens
    FROM {TIMED_FEED} WHERE status <> 'Good Service' GROUP BY 1, 2, 3
)
SELECT line, route, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS reports, max(minutes) AS worst_delay_minutes
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY line, route ORDER BY event_time) AS episode
    FROM marked
) GROUP BY line, route, episode
"""


def delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each route's delay reports into episodes with start, end and maximum delay."""
    return reports.delay_episodes(read_snapshot_table(spark, data_dir, "status_feed"))


VALIDITY_PERIODS_SQL = """
WITH points AS (
    SELECT line, route, event_time, max(status) AS status FROM db_status
    WHERE event_time IS NOT NULL AND line IS NOT NULL AND route IS NOT NULL AND status IS NOT NULL
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY line, route ORDER BY event_time)
        - row_number() OVER (PARTITION BY line, route, status ORDER BY event_time) AS run
    FROM points
)
SELECT line, route, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY line, route ORDER BY min(event_time)) AS valid_to,
    status, count(*) AS reports
FROM runs GROUP BY line, route, status, run
"""


def status_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table with one validity period per route status change."""
    sandbox = Sandbox(spark, data_dir)
    periods_df = reports.validity_periods(sandbox.read("db_status"))
    return overwrite_table(periods_df, sandbox.table("status_periods"))


UNIFIED_REPORTS_SQL = f"""
SELECT {TIMED_REPORT_COLUMNS}, count(*) FILTER (is_raw) AS feed_rows, count(*) FILTER (NOT is_raw) AS sync_rows
FROM (
    SELECT {TIMED_REPORT_COLUMNS}, true AS is_raw FROM {TYPED_FEED}
    UNION ALL SELECT *, false FROM {PREPARED_SYNC_FEED}
) WHERE event_time IS NOT NULL GROUP BY ALL
"""


def unify_status_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a typed, deduplicated table of reports from both status feeds."""
    sandbox = Sandbox(spark, data_dir)
    unified_df = reports.unify_sources(
        sandbox.read("status_feed"), sandbox.read("sync_feed")
    )
    return overwrite_table(unified_df, sandbox.table("unified_status"))


ARRIVALS_WITH_STATUS_SQL = f"""
WITH timeline AS (
    SELECT line, event_time AS status_time,
        if(bool_and(status = 'Good Service'), 'Good Service', 'Delay') AS line_status
    FROM {TIMED_FEED} WHERE status IS NOT NULL GROUP BY ALL
)
SELECT id, line_name, station_name, predicted_at, status_time, line_status
FROM arrivals ASOF LEFT JOIN timeline ON line_name = line AND predicted_at >= status_time
"""


def arrivals_with_line_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each arrival prediction to its line's latest status as of the prediction time."""
    arrivals_df = read_snapshot_table(spark, data_dir, "arrivals")
    return reports.with_line_status(
        arrivals_df.select("id", "line_name", "station_name", "predicted_at"),
        read_snapshot_table(spark, data_dir, "status_feed"),
    )


PLATFORM_HEADWAYS_SQL = """
WITH calls AS (
    SELECT line_name, station_name, platform_name, expected_arrival::DATE AS service_date,
        expected_arrival AS due
    FROM arrivals
    WHERE COLUMNS('^(id|line_name|station_name|platform_name|predicted_at|expected_arrival)$')
        IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, line_name, station_name, platform_name
        ORDER BY predicted_at DESC, expected_arrival DESC
    ) = 1
)
SELECT line_name, station_name, platform_name, service_date, count(*) AS calls,
    avg(gap) AS mean_gap_seconds, max(gap) AS max_gap_seconds
FROM (
    SELECT *, epoch(due - lag(due) OVER (
        PARTITION BY line_name, station_name, platform_name, service_date ORDER BY due
    )) AS gap FROM calls
) GROUP BY ALL
"""


def platform_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily headways (time between trains) for each platform."""
    return network.platform_headways(read_snapshot_table(spark, data_dir, "arrivals"))


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest in-vehicle time from the busiest station to each reachable station."""
    return network.travel_times(read_snapshot_table(spark, data_dir, "arrivals"))
