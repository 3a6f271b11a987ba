"""Batched publishing of keyed records from executors to a sharded stream service."""

from __future__ import annotations

import json
import math
import random
import time
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackfeed.schemas import INT, STRING, build_schema
from trackfeed.storage import (
    make_folder,
    qualify_path,
    task_filesystem,
    generate_unique_name,
)


class StreamClient(Protocol):
    """The subset of the Kinesis client API required for publishing."""

    def put_records(self, *, StreamName: str, Records: list[dict]) -> dict:
        """Send records and return a ``ShardId`` or ``ErrorCode`` for each, in request order."""

    def close(self) -> None:
        """Release the connection."""


@dataclass(frozen=True)
class RecordStream:
    """A stream publisher, configured with a client factory and the service's request limits.

    A record larger than ``request_bytes`` is sent in its own request. A record larger than the
    service limit ``record_bytes`` is not dropped: it fails the job with an error naming its key.
    """

    name: str
    connect: Callable[[], StreamClient]
    request_records: int = 500
    request_bytes: int = 5 * 2**20
    record_bytes: int | None = None
    pause_seconds: float = 0.1
    max_stalls: int = 8

    def send(self, records_df: DataFrame, skip_keyless: bool = False) -> DataFrame:
        """Lazily publish rows with ``partition_key`` and ``data``, returning delivery results.

        Every evaluation sends the rows, so write the result exactly once. It adds ``shard`` and
        ``attempts`` to each row. A record without a key fails the job or, with ``skip_keyless``,
        gets a null shard and 0 attempts. Delivery is at least once, as retried tasks resend their
        records. There is no shuffle, so hot keys do not cause task skew.
        """
        return records_df.mapInArrow(
            partial(self._send_batches, skip_keyless=skip_keyless),
            build_schema(*records_df.schema, shard=STRING, attempts=INT),
        )

    def _send_batches(
        self, batches: Iterator[pa.RecordBatch], skip_keyless: bool
    ) -> Iterator[pa.RecordBatch]:
        with closing(self.connect()) as client:
            for batch in batches:
                pairs = zip(
                    batch["partition_key"].to_pylist(), batch["data"].to_pylist()
                )
                records = [
                    {"PartitionKey": key, "Data": data.encode()} for key, data in pairs
                ]
                self._check_sendable(records, skip_keyless)
                results = [(None, 0)] * len(records)
                for request in self._requests(records):
                    for index, shard, attempts in self._deliver(client, request):
                        results[index] = shard, attempts
                shards = pa.array((shard for shard, _ in results), pa.string())
                attempt_counts = pa.array(
                    (attempts for _, attempts in results), pa.int32()
                )
                yield batch.append_column("shard", shards).append_column(
                    "attempts", attempt_counts
                )

    def _check_sendable(self, records: list[dict], skip_keyless: bool) -> None:
        keyed_records = [record for record in records if record["PartitionKey"]]
        if len(keyed_records) < len(records) and not skip_keyless:
            raise ValueError(f"{self.name} cannot take records without a partition key")
        limit = self.record_bytes or math.inf
        if keys := [
            record["PartitionKey"]
            for record in keyed_records
            if _record_size(record) > limit
        ]:
            raise ValueError(
                f"{self.name} cannot take the records over {limit} bytes: {keys}"
            )

    def _requests(self, records: list[dict]) -> Iterator[dict[int, dict]]:
        request, remaining_bytes = {}, self.request_bytes
        for index, record in enumerate(records):
            if not record["PartitionKey"]:
                continue
            size = _record_size(record)
            if request and (
                size > remaining_bytes or len(request) == self.request_records
            ):
                yield request
                request, remaining_bytes = {}, self.request_bytes
            request[index] = record
            remaining_bytes -= size
        if request:
            yield request

    def _deliver(
        self, client: StreamClient, pending: dict[int, dict]
    ) -> Iterator[tuple]:
        """Send a request and retry failed records, backing off exponentially while none succeed."""
        attempts = consecutive_failures = 0
        while pending:
            if attempts:
                time.sleep(
                    self.pause_seconds
                    * 2**consecutive_failures
                    * random.uniform(0.5, 1)
                )
            attempts += 1
            response = client.put_records(
                StreamName=self.name, Records=list(pending.values())
            )
            failed = {}
            for (index, record), result in zip(
                pending.items(), response["Records"], strict=True
            ):
                if result.get("ErrorCode"):
                    failed[index] = record
                else:
                    yield index, result["ShardId"], attempts
            consecutive_failures = (
                consecutive_failures + 1 if len(failed) == len(pending) else 0
            )
            if consecutive_failures > self.max_stalls:
                raise OSError(
                    f"{self.name} keeps refusing: {response['Records'][0]['ErrorCode']}"
                )
            pending = failed


def _record_size(record: dict) -> int:
    return len(record["Data"]) + len(record["PartitionKey"].encode())


def create_kinesis_stream(name: str, region: str | None = None) -> RecordStream:
    """Create a Kinesis publisher. Executors need boto3 and credentials in their environment."""
    return RecordStream(
        name.strip(), partial(_create_kinesis_client, region), record_bytes=2**20
    )


def _create_kinesis_client(region: str | None) -> StreamClient:
    try:
        import boto3
    except ImportError as error:
        raise ImportError(
            "publishing to Kinesis needs boto3 on every executor"
        ) from error
    return boto3.client("kinesis", region_name=region)


def recorded_stream(spark: SparkSession, name: str, folder: str) -> RecordStream:
    """Create a dry-run stream that accepts every record and writes it to a shared folder."""
    make_folder(spark, folder)
    return RecordStream(name, partial(_RecordingClient, qualify_path(spark, folder)))


def read_recorded(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of a :func:`recorded_stream`, dropping lines truncated by failed tasks."""
    schema = build_schema(stream=STRING, partition_key=STRING, data=STRING)
    return spark.read.json(folder, schema, mode="DROPMALFORMED")


class _RecordingClient:
    def __init__(self, folder: str) -> None:
        filesystem, path = task_filesystem(folder)
        self._file = filesystem.open_output_stream(
            f"{path}/{generate_unique_name('records')}.json"
        )

    def put_records(self, *, StreamName: str, Records: list[dict]) -> dict:
        output_records = (
            {
                "stream": StreamName,
                "partition_key": r["PartitionKey"],
                "data": r["Data"].decode(),
            }
            for r in Records
        )
        self._file.write(
            "".join(f"{json.dumps(record)}\n" for record in output_records).encode()
        )
        return {"Records": [{"ShardId": "recorded"}] * len(Records)}

    def close(self) -> None:
        self._file.close()
