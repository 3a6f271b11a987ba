"""Compact the small files that repeated appends leave in a table."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.operators.ids import position_in_partition
from trackfeed.operators.joins import lookup_join
from trackfeed.operators.narrowing import collect_bounded, in_list_filter
from trackfeed.schemas import LONG, build_schema
from trackfeed.sources.catalog import get_partition_columns, read_table, table_files
from trackfeed.sources.tables import (
    FILE_COLUMN,
    recover_interrupted_write,
    rewrite_partitions,
)
from trackfeed.storage import create_local_dataframe

TARGET_FILE_BYTES = 512 * 2**20

# Expected ratio of output to input bytes, since compacted files compress better than small ones.
_COMPACTED_SIZE_RATIO = 0.8
_RUN_BITS = 10


@dataclass(frozen=True)
class _CompactionPlan:
    """The ``partitions`` to rewrite, each into ``_files`` files numbered from ``_first_file``."""

    partitions: DataFrame
    files: int
    has_one_file_each: bool


def compact_files(
    spark: SparkSession, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have more files than needed at a target size of ``file_bytes``.

    Partitions that shrink more than expected are compacted again, so a second run is a no-op.
    """
    recover_interrupted_write(spark, table)
    partition_by = get_partition_columns(spark, table)
    prev_file_count = math.inf
    while True:
        layout = _plan_compaction(table_files(spark, table), partition_by, file_bytes)
        if not 0 < layout.files < prev_file_count:
            break
        assigned_df = _assign_output_files(
            read_table(spark, table), layout, partition_by
        )
        rewrite_partitions(assigned_df, table, partition_by, layout.files)
        if layout.has_one_file_each:
            break
        prev_file_count = layout.files
    return read_table(spark, table)


def _plan_compaction(
    files_df: DataFrame, partition_by: Sequence[str], file_bytes: int
) -> _CompactionPlan:
    """Plan output files for fragmented partitions, collecting one row for each to the driver."""
    ideal_file_count = F.sum("length") / file_bytes
    fragmented_df = (
        files_df.groupBy(*partition_by)
        .agg(
            F.ceil(ideal_file_count * _COMPACTED_SIZE_RATIO).alias("_files"),
            (F.count("*") > F.ceil(ideal_file_count)).alias("_is_crowded"),
        )
        .filter("_is_crowded AND _files > 0")
        .drop("_is_crowded")
    )
    entries, total_files = [], 0
    for partition in collect_bounded(fragmented_df):
        entries.append({**partition.asDict(), "_first_file": total_files})
        total_files += partition["_files"]
    schema = build_schema(*fragmented_df.schema, _first_file=LONG)
    return _CompactionPlan(
        create_local_dataframe(files_df.sparkSession, entries, schema),
        total_files,
        total_files == len(entries),
    )


def _assign_output_files(
    df: DataFrame, layout: _CompactionPlan, partition_by: Sequence[str]
) -> DataFrame:
    """Return the rows of the fragmented partitions, each with an output file index.

    Runs of consecutive rows are assigned round-robin, which preserves compressibility and spreads
    even identical rows across the output files.
    """
    run_index = F.shiftright(
        position_in_partition(F.monotonically_increasing_id()), _RUN_BITS
    )
    round_robin_key = F.spark_partition_id() + run_index
    if not partition_by:
        return df.withColumn(
            FILE_COLUMN, F.pmod(round_robin_key, F.lit(layout.files)).cast("int")
        )
    fragmented_df = df.filter(in_list_filter(layout.partitions.select(*partition_by)))
    joined_df = lookup_join(
        fragmented_df.withColumn("_turn", round_robin_key),
        layout.partitions,
        partition_by,
        nulls_match=True,
    )
    file_index = F.col("_first_file") + F.pmod("_turn", "_files")
    return joined_df.select(*df.columns, file_index.cast("int").alias(FILE_COLUMN))
