"""Batch jobs that publish to the message topic or process a topic dump."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.feeds.predictions import encode_arrivals
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.dedup import keep_last
from trackfeed.sources.topics import Topic

MESSAGE_COLUMNS = ("shard_id", "msg_offset", "appended_at", "msg_key", "msg_value")


def replay_arrivals(arrivals: DataFrame, topic: Topic) -> None:
    """Deduplicate archived predictions and replay them to a topic, in time order per arrival."""
    topic.publish(
        encode_arrivals(arrivals.distinct()), batch_id=None, order_by=["predicted_at"]
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per shard and key, unless it is a tombstone (null value)."""
    keyed_df = require_not_null(messages, ["msg_key"]).select(*MESSAGE_COLUMNS)
    return require_not_null(
        keep_last(keyed_df, ["shard_id", "msg_key"], ["msg_offset"]), ["msg_value"]
    )


def audit_delivery(messages: DataFrame) -> DataFrame:
    """Count missing, redelivered (same offset) and republished (same content) messages per shard.

    Values are compared by SHA-256 digest to keep the payloads out of both shuffles.
    """
    content_key = ["shard_id", "msg_key", "digest"]
    return (
        messages.withColumn("digest", F.unhex(F.sha2("msg_value", 256)))
        .groupBy(*content_key, "msg_offset")
        .agg(F.count("*").alias("dumps"))
        .groupBy(*content_key)
        .agg(
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count("*").alias("sends"),
            F.sum("dumps").alias("dumps"),
        )
        .groupBy("shard_id")
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("sends").alias("messages"),
            F.expr("max(last_offset) - min(first_offset) - sum(sends) + 1 AS missing"),
            F.expr("sum(dumps - sends) AS redelivered"),
            F.expr("sum(sends - 1) AS republished"),
            F.expr("sum(if(digest IS NULL, sends, 0)) AS deletions"),
        )
    )
