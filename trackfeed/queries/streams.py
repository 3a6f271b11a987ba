"""Streaming jobs. Each processes all available rows of a source table and returns the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed import schemas
from trackfeed.functions.times import epoch_seconds
from trackfeed.operators.ids import high_water_mark
from trackfeed.plans.topics import MESSAGE_COLUMNS
from trackfeed.queries.sandbox import Sandbox
from trackfeed.queries.sql_parts import (
    CLEAN_FEED,
    REPORT,
    TIMED_REPORT_COLUMNS,
    TIMED_FEED,
    null_safe_equal_sql,
)
from trackfeed.sources.batch_folder import BatchFolder
from trackfeed.sources.catalog import read_table
from trackfeed.sources.topics import FolderTopic
from trackfeed.streaming import arrivals, exports, messages, status


def stream_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load and return the reports appended to ``status_history``."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.target_table("status_history")
    max_record_id = high_water_mark(read_table(spark, target), "record_id")
    sandbox.stream(
        "status_feed",
        lambda feed, run: status.start_incremental_load(feed, target, run),
    )
    return read_table(spark, target).filter(F.col("record_id") > max_record_id)


UNSEEN_ROWS_SQL = f"FROM {CLEAN_FEED} f ANTI JOIN status_history h ON {null_safe_equal_sql(REPORT, 'f', 'h')}"


def stream_unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed rows that are not in ``status_history``."""
    sandbox = Sandbox(spark, data_dir)
    history_df = sandbox.read("status_history")
    output = BatchFolder(sandbox.path("unseen"))
    sandbox.stream(
        "status_feed",
        lambda feed, run: status.start_unseen_rows(feed, history_df, output, run),
    )
    return output.read(spark, schemas.STATUS_FEED)


TIMELY_REPORTS_SQL = f"""
SELECT {TIMED_REPORT_COLUMNS}, min(landed_at) AS first_landed_at FROM {TIMED_FEED}
WHERE landed_at <= event_time + INTERVAL 24 HOUR GROUP BY ALL
"""


def stream_dedup_bounded_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reports that landed within 24 hours of their event time."""
    sandbox = Sandbox(spark, data_dir)
    output = BatchFolder(sandbox.path("reports"))
    diverted = BatchFolder(sandbox.path("diverted"))
    state_table = sandbox.table("recent_reports")
    sandbox.stream_in_order(
        "status_feed",
        epoch_seconds("landed_at"),
        lambda feed, run: status.start_bounded_dedup(
            feed, output, diverted, state_table, run
        ),
    )
    return output.read(spark, schemas.FIRST_LANDINGS)


HOURLY_DELAYS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, line, count(*) AS reports,
    count(*) FILTER (status <> 'Good Service') AS delayed
FROM {TIMED_FEED} GROUP BY ALL
"""


def stream_hourly_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate report and delay counts by hour and line, and return the stored result."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.table("hourly_delays")
    sandbox.stream(
        "status_feed", lambda feed, run: status.start_hourly_delays(feed, table, run)
    )
    return read_table(spark, table).drop("event_date")


def stream_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV exports and return the log of duplicate files and loaded record counts."""
    sandbox = Sandbox(spark, data_dir)
    records = BatchFolder(sandbox.path("records"))
    file_log = BatchFolder(sandbox.path("file_log"))
    sandbox.stream_in_order(
        "csv_exports",
        epoch_seconds("landed_at"),
        lambda files, run: exports.start_csv_landing(files, records, file_log, run),
    )
    return file_log.read(spark, schemas.CSV_FILE_LOG).drop("digest")


def publish_arrival_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all polled snapshots as keyed JSON messages and return the messages."""
    sandbox = Sandbox(spark, data_dir)
    topic = FolderTopic(sandbox.path("topic"))
    sandbox.stream(
        "arrival_polls", lambda polls, run: arrivals.start_publishing(polls, topic, run)
    )
    return topic.read(spark, schemas.POLL_MESSAGES)


def stream_poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outage alerts for polling runs with no usable snapshot for over 30 seconds."""
    sandbox = Sandbox(spark, data_dir)
    alerts = BatchFolder(sandbox.path("alerts"))
    state_table = sandbox.table("last_usable_polls")
    sandbox.stream_in_order(
        "arrival_polls",
        epoch_seconds("polled_at"),
        lambda polls, run: arrivals.start_outage_alerts(
            polls, alerts, state_table, run
        ),
    )
    return alerts.read(spark, schemas.POLL_OUTAGES)


DISTINCT_ARRIVALS_SQL = "SELECT DISTINCT * FROM arrivals"


def stream_dedup_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed predictions without the duplicates caused by polling."""
    sandbox = Sandbox(spark, data_dir)
    output = BatchFolder(sandbox.path("distinct_arrivals"))
    sandbox.stream("arrivals", lambda df, run: arrivals.start_dedup(df, output, run))
    return output.read(spark, schemas.ARRIVALS)


ARRIVAL_BOARD_SQL = """
SELECT id, predicted_at, expected_arrival, time_to_station, line_name, station_name, platform_name
FROM arrivals WHERE id IS NOT NULL AND predicted_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY predicted_at DESC, expected_arrival DESC NULLS LAST,
        time_to_station DESC NULLS LAST, line_name DESC NULLS LAST, station_name DESC NULLS LAST,
        platform_name DESC NULLS LAST
) = 1
"""


def stream_arrival_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival board table, which holds the latest prediction for each ``id``."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.table("arrival_board")
    sandbox.stream("arrivals", lambda df, run: arrivals.start_board(df, table, run))
    return read_table(spark, table).drop("first_seen_on")


CHANGED_MESSAGES_SQL = """
SELECT shard_id, msg_offset, appended_at, msg_key, msg_value
FROM (SELECT DISTINCT * FROM arrival_topic)
WINDOW of_key AS (PARTITION BY shard_id, msg_key ORDER BY msg_offset)
QUALIFY msg_key IS NULL OR row_number() OVER of_key = 1
    OR msg_value IS DISTINCT FROM lag(msg_value) OVER of_key
"""


def stream_publish_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward messages whose value changed to a second topic and return them."""
    sandbox = Sandbox(spark, data_dir)
    topic = FolderTopic(sandbox.path("changes"))
    state_table = sandbox.table("last_messages")
    sandbox.stream_in_order(
        "arrival_topic",
        F.col("msg_offset"),
        lambda df, run: messages.start_change_feed(df, topic, state_table, run),
    )
    return topic.read(spark, schemas.TOPIC_MESSAGES).select(*MESSAGE_COLUMNS)


def stream_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the topic's decodable messages into a typed, deduplicated table and return it."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.table("arrival_messages")
    dead_letters = sandbox.table("dead_letters")
    sandbox.stream(
        "arrival_topic",
        lambda df, run: messages.start_table_load(df, table, dead_letters, run),
    )
    return read_table(spark, table).select(*messages.DECODED_COLUMNS)
