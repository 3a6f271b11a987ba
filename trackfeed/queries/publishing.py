"""Record stream and topic jobs, using a file-backed fake in place of the real service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.plans import publishing, topics
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table
from trackfeed.schemas import REPLAYED_MESSAGES
from trackfeed.sources.files import store_folder
from trackfeed.sources.record_stream import recorded_stream
from trackfeed.sources.topics import FolderTopic

STREAM_NAME = "status-records"
SHARDS = 16

_RECORD_COLUMNS = ("partition_key", "data", "timedetails", "line", "status", "reason")


def publish_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed CSV exports to the stream and return the published records."""
    sandbox = Sandbox(spark, data_dir)
    stream = recorded_stream(spark, STREAM_NAME, sandbox.path("stream"))
    receipts_df = publishing.publish_csv(
        spark,
        sandbox.csv_folder(),
        stream,
        sandbox.path("receipts"),
        sandbox.path("quarantine"),
    )
    file_id_expr = "bigint(substring_index(file_name, '.', 1)) AS file_id"
    return receipts_df.selectExpr(file_id_expr, *_RECORD_COLUMNS)


def load_and_publish_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new reports into ``status_history``, publish them and return the published records."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    target = sandbox.target_table("status_history")
    stream = recorded_stream(spark, STREAM_NAME, sandbox.path("stream"))
    receipts_df = publishing.load_and_publish(
        spark, source, target, stream, sandbox.path("receipts")
    )
    return receipts_df.select("record_id", *_RECORD_COLUMNS)


def publish_with_throttled_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``status_history`` and return each published record with its attempt count."""
    sandbox = Sandbox(spark, data_dir)
    stream = recorded_stream(spark, STREAM_NAME, sandbox.path("stream"))
    table = sandbox.source_table("status_history")
    receipts_df = publishing.publish_table(
        spark, table, stream, sandbox.path("receipts")
    )
    return receipts_df.select("record_id", "partition_key", "data", "attempts")


SHARD_DISTRIBUTION_SQL = """
SELECT shard::INT AS shard, coalesce(sum(n), 0)::BIGINT AS records, count(n) AS distinct_keys,
    coalesce(max(n), 0) AS largest_key_records
FROM range(16) shards(shard) LEFT JOIN (
    SELECT ('0x' || md5(record_id::VARCHAR)[1])::INT AS shard, count(*) AS n
    FROM status_history GROUP BY record_id
) USING (shard) GROUP BY ALL
"""


def route_records_to_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Compute the shard distribution of ``status_history`` when keyed by ``record_id``."""
    keys_df = read_snapshot_table(spark, data_dir, "status_history").select("record_id")
    return publishing.shard_distribution(keys_df, shards)


def replay_arrivals_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archived predictions to a topic and return its keyed JSON messages."""
    sandbox = Sandbox(spark, data_dir)
    topic = FolderTopic(sandbox.path("topic"))
    topics.replay_arrivals(sandbox.read("arrivals"), topic)
    return topic.read(spark, REPLAYED_MESSAGES)


COMPACTED_TOPIC_SQL = """
SELECT shard_id, msg_offset, appended_at, msg_key, msg_value FROM arrival_topic
WHERE msg_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY shard_id, msg_key ORDER BY msg_offset DESC) = 1
    AND msg_value IS NOT NULL
"""


def compact_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the topic to the latest message per key and return the stored result."""
    sandbox = Sandbox(spark, data_dir)
    return store_folder(
        topics.compact_messages(sandbox.read("arrival_topic")),
        sandbox.path("compacted"),
    )


TOPIC_DELIVERY_SQL = """
SELECT shard_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    count(DISTINCT msg_offset) AS messages, last_offset - first_offset + 1 - messages AS missing,
    count(*) - messages AS redelivered,
    messages - count(DISTINCT (msg_key, msg_value)) AS republished,
    count(DISTINCT msg_offset) FILTER (msg_value IS NULL) AS deletions
FROM arrival_topic GROUP BY shard_id
"""


def audit_topic_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per shard that were lost, redelivered or republished unchanged."""
    return topics.audit_delivery(read_snapshot_table(spark, data_dir, "arrival_topic"))
