"""Commands that start streaming queries.

``landing`` is the folder of incoming Parquet files. ``interval`` is the trigger interval, or "once"
to process all available input and stop. ``memory`` is the table that holds the stream's state.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackfeed import schemas
from trackfeed.cli import endpoints
from trackfeed.sources.batch_folder import BatchFolder
from trackfeed.sources.catalog import read_table
from trackfeed.sources.csv_files import read_csv_stream
from trackfeed.sources.topics import KafkaTopic
from trackfeed.streaming import arrivals, exports, messages, polling, status
from trackfeed.streaming.runs import (
    PUBLISH_INTERVAL,
    StreamConfig,
    get_max_batch_bytes,
    read_folder_stream,
)


def incremental_load(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Run the incremental load on raw feed files as they land."""
    feed = read_folder_stream(spark, landing, schemas.STATUS_FEED)
    return status.start_incremental_load(
        feed, target, _build_stream_run(checkpoint, interval)
    )


def sync(
    spark: SparkSession,
    landing: str,
    table: str,
    mirror: str,
    quarantine: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Synchronize a database table and its mirror with sync feed files as they land."""
    feed = read_folder_stream(spark, landing, schemas.SYNC_FEED)
    config = _build_stream_run(checkpoint, interval)
    database = endpoints.database(spark)
    return status.start_sync(
        feed, database, table, mirror, BatchFolder(quarantine), config
    )


def unseen_rows(
    spark: SparkSession,
    landing: str,
    snapshot: str,
    output: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Write cleaned feed rows to a folder if they are absent from a static snapshot table."""
    feed = read_folder_stream(spark, landing, schemas.STATUS_FEED)
    config = _build_stream_run(checkpoint, interval)
    snapshot_df = read_table(spark, snapshot, schemas.STATUS_REPORT)
    return status.start_unseen_rows(feed, snapshot_df, BatchFolder(output), config)


def dedup_reports(
    spark: SparkSession,
    landing: str,
    output: str,
    diverted: str,
    memory: str,
    checkpoint: str,
    lateness_hours: float = 24,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Deduplicate status reports, routing rows that arrive too late to check to a side output."""
    feed = read_folder_stream(spark, landing, schemas.STATUS_FEED)
    config = _build_stream_run(checkpoint, interval)
    sinks = BatchFolder(output), BatchFolder(diverted)
    return status.start_bounded_dedup(
        feed, *sinks, memory, config, timedelta(hours=lateness_hours)
    )


def hourly_delays(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain a table of reports and delays aggregated by hour and line."""
    feed = read_folder_stream(spark, landing, schemas.STATUS_FEED)
    return status.start_hourly_delays(
        feed, target, _build_stream_run(checkpoint, interval)
    )


def load_exports(
    spark: SparkSession,
    input_folder: str,
    records: str,
    file_log: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append records from CSV exports to a folder as they land, skipping duplicate files."""
    files = read_csv_stream(
        spark, input_folder, maxBytesPerTrigger=str(get_max_batch_bytes(spark))
    )
    sinks = BatchFolder(records), BatchFolder(file_log)
    return exports.start_csv_landing(
        files, *sinks, _build_stream_run(checkpoint, interval)
    )


def poll_arrivals(
    spark: SparkSession,
    lines: str,
    landing: str,
    checkpoint: str,
    interval: str = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Poll the arrivals service for every value in the line column of a table."""
    lines_df = read_table(spark, lines).select("line")
    service = endpoints.create_arrivals_service(spark)
    return polling.start_polling(
        lines_df, service, landing, _build_stream_run(checkpoint, interval)
    )


def publish_polls(
    spark: SparkSession,
    landing: str,
    topic: str,
    checkpoint: str,
    interval: str = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Publish predictions from landed polls to kafka://<servers>/<topic> or a folder."""
    polls = read_folder_stream(spark, landing, schemas.ARRIVAL_POLLS)
    config = _build_stream_run(checkpoint, interval)
    return arrivals.start_publishing(
        polls, endpoints.resolve_topic(spark, topic), config
    )


def outage_alerts(
    spark: SparkSession,
    landing: str,
    alerts: str,
    memory: str,
    checkpoint: str,
    silence_seconds: float = 30,
    interval: str = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Append an alert to a folder when a polling run has no valid snapshot within the timeout."""
    polls = read_folder_stream(spark, landing, schemas.ARRIVAL_POLLS)
    config = _build_stream_run(checkpoint, interval)
    timeout = timedelta(seconds=silence_seconds)
    return arrivals.start_outage_alerts(
        polls, BatchFolder(alerts), memory, config, timeout
    )


def dedup_arrivals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Deduplicate arrival predictions and append them to a folder."""
    predictions = read_folder_stream(spark, landing, schemas.ARRIVALS)
    return arrivals.start_dedup(
        predictions, BatchFolder(output), _build_stream_run(checkpoint, interval)
    )


def arrival_board(
    spark: SparkSession,
    landing: str,
    target: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Maintain a table of the latest prediction for each stop a train makes."""
    predictions = read_folder_stream(spark, landing, schemas.ARRIVALS)
    return arrivals.start_board(
        predictions, target, _build_stream_run(checkpoint, interval)
    )


def topic_to_table(
    spark: SparkSession,
    topic: str,
    target: str,
    dead_letters: str,
    checkpoint: str,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Load messages from kafka://<servers>/<topic> or a folder of topic dumps into a typed table."""
    config = _build_stream_run(checkpoint, interval)
    return messages.start_table_load(
        _subscribe(spark, topic), target, dead_letters, config
    )


def publish_changes(
    spark: SparkSession,
    topic: str,
    to: str,
    memory: str,
    checkpoint: str,
    interval: str = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Forward messages to a second topic only when their value has changed."""
    source = _subscribe(spark, topic)
    config = _build_stream_run(checkpoint, interval)
    return messages.start_change_feed(
        source, endpoints.resolve_topic(spark, to), memory, config
    )


def _build_stream_run(checkpoint: str, interval: str) -> StreamConfig:
    return StreamConfig(checkpoint, None if interval == "once" else interval)


def _subscribe(spark: SparkSession, address: str) -> DataFrame:
    topic = endpoints.resolve_topic(spark, address)
    if isinstance(topic, KafkaTopic):
        return topic.subscribe(spark)
    return read_folder_stream(spark, address, schemas.TOPIC_MESSAGES)


STREAM_JOBS = {
    "stream-incremental-load": incremental_load,
    "stream-sync": sync,
    "stream-unseen-rows": unseen_rows,
    "stream-dedup-reports": dedup_reports,
    "stream-hourly-delays": hourly_delays,
    "stream-load-exports": load_exports,
    "stream-poll-arrivals": poll_arrivals,
    "stream-publish-polls": publish_polls,
    "stream-outage-alerts": outage_alerts,
    "stream-dedup-arrivals": dedup_arrivals,
    "stream-arrival-board": arrival_board,
    "stream-topic-to-table": topic_to_table,
    "stream-publish-changes": publish_changes,
}
