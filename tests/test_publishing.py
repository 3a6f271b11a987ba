"""Tests for publishing to record streams and topics."""

import json
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PythonException

from tests.support import (
    NOON,
    assert_same_rows,
    duckdb_rows,
    make_feed_row,
    create_df,
    create_catalog_table,
    make_throttled_stream,
    collect_tuples,
)
from trackfeed.feeds.predictions import decode_messages, build_poll_messages
from trackfeed.plans import publishing
from trackfeed.plans.topics import replay_arrivals
from trackfeed.queries.publishing import replay_arrivals_to_topic
from trackfeed.schemas import ARRIVALS, POLL_MESSAGES, STATUS_FEED, TOPIC_MESSAGES
from trackfeed.session import using_settings
from trackfeed.sources.record_stream import (
    RecordStream,
    create_kinesis_stream,
    read_recorded,
    recorded_stream,
)
from trackfeed.sources.topics import FolderTopic, KafkaTopic
from trackfeed.streaming.arrivals import start_publishing
from trackfeed.streaming.runs import StreamConfig

RECORD_SCHEMA = "partition_key string, data string"


def numbered_records(spark, count):
    return create_df(
        spark, [(f"{n:03}", "x" * 7) for n in range(count)], RECORD_SCHEMA
    ).coalesce(1)


def test_retries_only_throttled_records(spark, box):
    stream = make_throttled_stream(
        recorded_stream(spark, "busy", box.path("stream")), quota=20
    )
    records_df = numbered_records(spark, 100)
    receipts = collect_tuples(stream.send(records_df))
    assert [attempts for *_, attempts in receipts] == [5 - n // 20 for n in range(100)]
    assert_same_rows(
        read_recorded(spark, box.path("stream")).drop("stream"), records_df
    )


def test_oversized_record_leaves_load_pending_until_published(spark, box):
    oversized_row = (
        1,
        "01/01/2025 12:00",
        "Red",
        "Halted",
        "x" * 6 * 2**20,
        "5",
        "B",
        NOON,
    )
    source_table = create_catalog_table(
        box, "feed", [make_feed_row("A"), oversized_row], STATUS_FEED
    )
    publish = partial(
        publishing.load_and_publish, spark, source_table, box.table("history")
    )
    size_limited_stream = replace(
        recorded_stream(spark, "reports", box.path("strict")), record_bytes=2**20
    )
    with pytest.raises(
        PythonException, match=r"cannot take the records over \d+ bytes: \['2'\]"
    ):
        publish(size_limited_stream, box.path("receipts"))

    publish(recorded_stream(spark, "reports", box.path("stream")), box.path("receipts"))
    published_df = read_recorded(spark, box.path("stream")).selectExpr(
        "partition_key", "len(data) > 6e6"
    )
    assert_same_rows(published_df, [("1", False), ("2", True)])


def test_null_partition_key_fails_job(spark, box):
    stream = recorded_stream(spark, "keyed", box.path("stream"))
    with pytest.raises(PythonException, match="without a partition key"):
        stream.send(create_df(spark, [(None, "x")], RECORD_SCHEMA)).collect()


@pytest.mark.parametrize("limit", [{"request_records": 4}, {"request_bytes": 45}])
def test_requests_respect_service_limits(spark, limit):
    class CountingClient:
        """Stub client that returns the request's record count as the shard ID."""

        def put_records(self, *, StreamName, Records):
            return {"Records": [{"ShardId": str(len(Records))}] * len(Records)}

        def close(self):
            pass

    receipts_df = RecordStream("limited", CountingClient, **limit).send(
        numbered_records(spark, 10)
    )
    assert [size for (size,) in collect_tuples(receipts_df.select("shard"))] == [
        "4"
    ] * 8 + ["2"] * 2


def test_persistent_throttling_fails_job(spark, box):
    stream = make_throttled_stream(
        recorded_stream(spark, "closed", box.path("stream")), quota=0
    )
    with pytest.raises(PythonException, match="closed keeps refusing"):
        replace(stream, max_stalls=2).send(numbered_records(spark, 3)).collect()


def test_kinesis_client_is_created_lazily_on_connect():
    stream = create_kinesis_stream("reports", "some-region")
    with patch.dict(sys.modules, boto3=None), pytest.raises(
        ImportError, match="every executor"
    ):
        stream.connect()
    with patch.dict(sys.modules, boto3=Mock()):
        stream.connect()
        sys.modules["boto3"].client.assert_called_once_with(
            "kinesis", region_name="some-region"
        )


def test_invalid_files_and_records_are_quarantined(spark, box, tmp_path):
    header = "Record_id,TimeDetails,Line,Status,Reason"
    (tmp_path / "good.csv").write_text(
        f"{header}\n1,,Red\n,,No key\n3,,Large,,{'x' * 200}\n"
    )
    (tmp_path / "bad.csv").write_text("Record_id,TimeDetails,Line\n4,,Red\n")
    (tmp_path / "no bytes%20.csv").touch()
    stream = replace(
        recorded_stream(spark, "small", box.path("stream")), request_bytes=200
    )
    quarantine_path = box.path("quarantine")
    published_df = publishing.publish_csv(
        spark, str(tmp_path), stream, box.path("receipts"), quarantine_path
    )

    for df in (published_df, read_recorded(spark, box.path("stream"))):
        assert_same_rows(df.select("partition_key"), [("1",), ("3",)])
    files_df, records_df = (
        spark.read.parquet(f"{quarantine_path}/{name}") for name in ("files", "records")
    )
    rejected_files = [("bad.csv", "Status,Reason"), ("no bytes%20.csv", header)]
    assert_same_rows(files_df.select("file_name", "missing_columns"), rejected_files)
    assert collect_tuples(records_df.select("line")) == [("No key",)]


def test_replays_and_a_publisher_share_a_folder_topic(spark, box):
    topic = FolderTopic(box.path("topic"))
    archive_df = box.read("arrivals")
    replay_arrivals(archive_df, topic)
    box.stream(
        "arrival_polls",
        lambda polls_df, config: start_publishing(polls_df, topic, config),
    )
    replay_arrivals(archive_df, topic)
    expected = (
        2 * archive_df.distinct().count()
        + build_poll_messages(box.read("arrival_polls")).count()
    )
    assert topic.read(spark, POLL_MESSAGES).count() == expected


def test_replayed_messages_decode_to_archived_rows(spark, data_dir):
    messages_df = replay_arrivals_to_topic(spark, data_dir).selectExpr(
        "key", "value AS msg_value"
    )
    assert_same_rows(
        decode_messages(messages_df).select("key", *ARRIVALS.names),
        duckdb_rows(data_dir, "SELECT DISTINCT id AS key, * FROM arrivals"),
    )


def test_kafka_publish_writes_key_and_value_in_order_per_key(spark, tmp_path):
    # Use Spark's JSON writer in place of the Kafka connector, with a dummy broker address.
    topic = KafkaTopic(
        "broker.invalid:9092", "arrivals", {"path": str(tmp_path)}, "json"
    )
    rows = [(position, "k", str(position)) for position in (3, 1, 2)]
    topic.publish(
        create_df(spark, rows, "n int, id string, text string"), 0, "id", "text", ["n"]
    )
    lines = [
        line
        for file in Path(tmp_path).glob("*.json")
        for line in file.read_text().split()
    ]
    assert list(map(json.loads, lines)) == [
        {"key": "k", "value": value} for value in "123"
    ]


def test_kafka_records_are_read_as_topic_messages(spark, box):
    # Simulate a broker with Parquet files that have the Kafka connector's columns.
    spark.sql(
        "SELECT binary('7') AS key, binary('é') AS value, 3 AS partition, 9L AS offset,"
        " TIMESTAMP '2025-01-01 12:00:00Z' AS timestamp"
    ).write.parquet(box.path("records"))
    topic = KafkaTopic(
        "broker.invalid:9092", "arrivals", {"path": box.path("records")}, "parquet"
    )
    with using_settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        messages_df = topic.subscribe(spark)
    received = []
    config = StreamConfig(box.path("checkpoint"), interval=None)
    config.start(
        messages_df, lambda batch_df, _: received.extend(collect_tuples(batch_df))
    ).awaitTermination()
    assert messages_df.schema == TOPIC_MESSAGES
    assert received == [(9, 3, NOON, "7", "é")]
