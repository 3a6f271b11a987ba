"""Publish status records to a sharded stream, using the record id as the partition key.

Each job writes and returns one delivery receipt per record; see ``RecordStream.send``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.feeds.exports import PUBLISHED_COLUMNS, check_headers, read_raw_records
from trackfeed.feeds.status import REPORT_COLUMNS
from trackfeed.functions.shards import shard_of
from trackfeed.operators.messages import to_messages
from trackfeed.plans.loads import find_new_reports, resumable_load
from trackfeed.schemas import STATUS_HISTORY, STATUS_REPORT
from trackfeed.session import run_concurrently
from trackfeed.sources.catalog import read_table
from trackfeed.sources.csv_files import read_csv_texts
from trackfeed.sources.files import store_folder, write_folder
from trackfeed.sources.record_stream import RecordStream

_PAYLOAD_COLUMNS = [name.lower() for name in PUBLISHED_COLUMNS]


def to_status_records(df: DataFrame) -> DataFrame:
    """Add ``partition_key`` and a JSON ``data`` payload of five string fields, keeping nulls."""
    fields = (
        F.col(name.lower()).cast("string").alias(name) for name in PUBLISHED_COLUMNS
    )
    messages = to_messages(df, "record_id", F.struct(*fields), True, carry=df.columns)
    return messages.withColumnsRenamed({"key": "partition_key", "value": "data"})


def publish_csv(
    spark: SparkSession,
    input_folder: str,
    stream: RecordStream,
    receipts: str,
    quarantine_path: str,
) -> DataFrame:
    """Publish landed CSV exports with at-least-once delivery; a restart resends every record.

    Files missing a published column, including empty files, are listed in
    ``quarantine_path/files``. Records without an id go to ``quarantine_path/records`` and are
    excluded from the returned receipts.
    """
    files = read_csv_texts(spark, input_folder)
    invalid_files = (
        check_headers(files, PUBLISHED_COLUMNS)
        .filter("missing_columns <> ''")
        .distinct()
    )
    records = read_raw_records(files, PUBLISHED_COLUMNS).filter("has_all_columns")
    outgoing_df = to_status_records(records.select("file_name", *_PAYLOAD_COLUMNS))
    _, receipts_df = run_concurrently(
        spark,
        lambda: write_folder(invalid_files, f"{quarantine_path}/files"),
        lambda: store_folder(stream.send(outgoing_df, skip_keyless=True), receipts),
    )
    write_folder(
        receipts_df.filter("attempts = 0").drop("shard", "attempts"),
        f"{quarantine_path}/records",
    )
    return receipts_df.filter("attempts > 0")


def publish_table(
    spark: SparkSession, table: str, stream: RecordStream, receipts: str
) -> DataFrame:
    """Publish every row of a status table, retrying only the records that the service rejects."""
    payload_df = read_table(spark, table, STATUS_HISTORY).select(*_PAYLOAD_COLUMNS)
    return store_folder(stream.send(to_status_records(payload_df)), receipts)


def load_and_publish(
    spark: SparkSession, source: str, target: str, stream: RecordStream, receipts: str
) -> DataFrame:
    """Append new reports, assigning ids in lexicographic order, and publish exactly those rows.

    The rows are read back from the target, and the load stays pending until they are published. A
    restart between the two steps therefore publishes the same rows with the same ids.
    """
    feed = read_table(spark, source, STATUS_REPORT)
    with resumable_load(spark, target, f"publish-{stream.name}") as (load, is_appended):
        if not is_appended:
            load.append(
                find_new_reports(feed, read_table(spark, target)),
                order_by=REPORT_COLUMNS,
            )
        records = to_status_records(load.stored_rows(spark).select(*_PAYLOAD_COLUMNS))
        return store_folder(stream.send(records), f"{receipts}/after_id={load.mark}")


def shard_distribution(keys: DataFrame, shards: int) -> DataFrame:
    """Compute the load per shard from a single column of partition keys, one row per record."""
    key_counts = (
        keys.toDF("key")
        .groupBy("key")
        .agg(F.count("*").alias("records"))
        .select(shard_of(F.col("key").cast("string"), shards).alias("shard"), "records")
    )
    all_shards = keys.sparkSession.range(shards).selectExpr(
        "int(id) AS shard", "0L AS records"
    )
    return (
        key_counts.unionByName(all_shards)
        .groupBy("shard")
        .agg(
            F.sum("records").alias("records"),
            F.count_if(F.col("records") > 0).alias("distinct_keys"),
            F.max("records").alias("largest_key_records"),
        )
    )
