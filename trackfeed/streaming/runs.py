"""Helpers for reading landing directories as streams and running micro-batch queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trackfeed.session import get_unset_defaults, using_settings

PUBLISH_INTERVAL = "10 seconds"
BATCH_BYTES_SETTING = "spark.trackfeed.stream.batchBytes"
BATCH_BYTES_PER_CORE = 512 * 2**20

# Keep state off-heap in RocksDB with changelog checkpointing. Row count tracking is disabled
# because it adds a lookup to every write. No-data micro-batches are disabled because no job here
# emits rows on a timer.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With ``interval=None``, the query processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = PUBLISH_INTERVAL

    def start(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch and its batch ID.

        An interrupted batch is replayed on restart.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(batch_handler)
        )
        spark = stream_df.sparkSession
        with using_settings(spark, get_unset_defaults(spark, STREAM_DEFAULTS)):
            return writer.start(checkpointLocation=self.checkpoint)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input byte limit per micro-batch, used to split a backlog across batches."""
    default_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))


def read_folder_stream(
    spark: SparkSession, folder: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files from a directory or glob pattern as a stream, in arrival order."""
    reader = spark.readStream.schema(schema).format(file_format)
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark)).load(folder)


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse and unpersist it on exit; lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
