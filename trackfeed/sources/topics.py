"""Message topics backed by Kafka or by a folder."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.functions.times import to_utc_ntz
from trackfeed.schemas import LONG
from trackfeed.sources.batch_folder import BatchFolder


@dataclass(frozen=True)
class FolderTopic(BatchFolder):
    """A folder-backed topic that stores all message columns with exactly-once semantics."""

    def publish(
        self,
        messages_df: DataFrame,
        batch_id: int | None,
        key_column: str = "key",
        value_column: str = "value",
        order_by: Sequence[str] = (),
    ) -> None:
        """Write a micro-batch, or append non-streaming messages if ``batch_id`` is None.

        Rows are not sorted, since their order can be recovered from the stored columns.
        """
        if batch_id is None:
            self.add(messages_df)
        else:
            self.write(messages_df, batch_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and forwards ``options`` to it."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def publish(
        self,
        messages_df: DataFrame,
        batch_id: int | None,
        key_column: str = "key",
        value_column: str = "value",
        order_by: Sequence[str] = (),
    ) -> None:
        """Publish a batch with at-least-once delivery, ordered per key by ``order_by`` if given.

        Kafka only preserves order per producer, so ordering routes each key to a single task.
        Messages with a null key need no ordering and are distributed across tasks.
        """
        if order_by:
            partition_key = F.coalesce(key_column, F.concat_ws("/", *order_by))
            messages_df = messages_df.repartition(partition_key).sortWithinPartitions(
                *order_by
            )
        writer = messages_df.select(
            F.col(key_column).alias("key"), F.col(value_column).alias("value")
        ).write
        writer.format(self.connector).mode("append").save(
            **self._settings(), topic=self.name
        )

    def subscribe(
        self, spark: SparkSession, max_offsets_per_trigger: int = 10_000_000
    ) -> DataFrame:
        """Read the topic from the earliest offset as a stream of ``TOPIC_MESSAGES`` rows."""
        settings = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": max_offsets_per_trigger,
        }
        reader = spark.readStream.format(self.connector).options(
            **settings | self._settings()
        )
        return reader.load(subscribe=self.name).select(
            F.col("offset").alias("msg_offset"),
            F.col("partition").cast(LONG).alias("shard_id"),
            to_utc_ntz("timestamp").alias("appended_at"),
            F.expr("string(key) AS msg_key"),
            F.expr("string(value) AS msg_value"),
        )

    def _settings(self) -> dict[str, str]:
        return {**self.options, "kafka.bootstrap.servers": self.servers}


Topic = FolderTopic | KafkaTopic
