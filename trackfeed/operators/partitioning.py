"""Partition counts for stages that Spark cannot size from their input bytes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

TASK_ROWS = 1_000_000


def shuffle_partition_count(df: DataFrame) -> int:
    """Return a partition count for work that grows after a shuffle, which AQE would undersize."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def sort_partition_count(df: DataFrame, count: int) -> int:
    """Return a partition count high enough to use every core and sort ``count`` rows in memory."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, math.ceil(count / TASK_ROWS)
    )


def estimate_source_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the files and caches ``df`` reads, without running a job."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it would otherwise leave most of them idle.

    Repetitive JSON and CSV compress so well that a single file split can take minutes to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )
