"""Maintenance jobs for warehouse tables. Each job returns the resulting table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.feeds.status import (
    FEED_HEADER_WORD,
    QUOTED_COLUMNS,
    REPORT_COLUMNS,
    binarize_status,
    prepare_sync_feed,
    with_event_date,
)
from trackfeed.functions.times import time_literal
from trackfeed.operators.cleaning import strip_quotes
from trackfeed.operators.dedup import keep_first
from trackfeed.operators.narrowing import in_list_filter
from trackfeed.operators.sets import except_distinct
from trackfeed.schemas import SYNC_FEED
from trackfeed.sources.catalog import get_partition_columns, read_table
from trackfeed.sources.tables import (
    ID_COLUMN,
    LOAD_DATE_COLUMN,
    LOAD_TIME_COLUMN,
    recover_interrupted_write,
    truncate_partitions,
    overwrite_partitions,
    rewrite_partitions,
    rewrite_table,
    was_loaded_at,
)
from trackfeed.storage import materialize

_INT_MAX = 2**31 - 1


def high_water_marks(
    spark: SparkSession, id_columns: Mapping[str, str], database: str | None = None
) -> DataFrame:
    """Report each table's existence, row count and max id, and whether the next id fits an int."""

    def get_table_stats(table: str, id_column: str) -> DataFrame:
        name = f"{database}.{table}" if database else table
        exists = spark.catalog.tableExists(name)
        ids = (
            read_table(spark, name).select(id_column).toDF("id")
            if exists
            else spark.range(0)
        )
        return ids.select(
            F.lit(table).alias("table_name"),
            F.lit(exists).alias("table_exists"),
            F.expr("count(*) AS row_count"),
            F.expr("coalesce(max(bigint(id)), 0) AS mark"),
        )

    stats = reduce(
        DataFrame.unionByName, (get_table_stats(*entry) for entry in id_columns.items())
    )
    return stats.withColumn("fits_int", F.col("mark") < _INT_MAX)


def delete_rows(spark: SparkSession, table: str, condition: Column) -> DataFrame:
    """Delete rows matching ``condition``, rewriting only the affected partitions.

    An unpartitioned table is rewritten in full, so partition large targets by ``load_date``.
    """
    recover_interrupted_write(spark, table)
    df = read_table(spark, table)
    partition_by = get_partition_columns(spark, table)
    matched_df = df.filter(condition)
    retained_df = df.filter(~condition.eqNullSafe(True))
    if matched_df.isEmpty():
        return df
    if not partition_by:
        return rewrite_table(retained_df, table)
    affected_partitions = materialize(matched_df.select(*partition_by).distinct())
    rewrite_df = retained_df.filter(in_list_filter(affected_partitions))
    empty_partitions = materialize(except_distinct(affected_partitions, rewrite_df))
    rewrite_partitions(rewrite_df, table, partition_by)
    truncate_partitions(table, empty_partitions)
    return read_table(spark, table)


def purge_junk(
    spark: SparkSession,
    table: str,
    column: str = "timedetails",
    header: str = FEED_HEADER_WORD,
) -> DataFrame:
    """Delete rows where ``column`` is null or exactly equals ``header``."""
    return delete_rows(spark, table, F.isnull(column) | (F.col(column) == header))


def roll_back_load(spark: SparkSession, table: str, loaded_at: datetime) -> DataFrame:
    """Delete the rows loaded at ``loaded_at``; the next load ingests them again.

    Identifying the load by timestamp, rather than taking the latest, makes the rollback idempotent.
    """
    load_filter = was_loaded_at(loaded_at)
    if LOAD_DATE_COLUMN in get_partition_columns(spark, table):
        load_filter &= F.col(LOAD_DATE_COLUMN) == loaded_at.date()
    return delete_rows(spark, table, load_filter)


def repair_repeats(spark: SparkSession, table: str) -> DataFrame:
    """Normalize rows to the incremental load's format and deduplicate, keeping the first loaded.

    The result includes a ``removed`` column with the number of duplicates dropped per report.
    """
    recover_interrupted_write(spark, table)
    existing_df = read_table(spark, table)
    normalized_df = binarize_status(strip_quotes(existing_df, QUOTED_COLUMNS))
    deduped_df = keep_first(
        normalized_df, REPORT_COLUMNS, [LOAD_TIME_COLUMN, ID_COLUMN], "removed"
    )
    repaired_df = deduped_df.withColumn("removed", F.col("removed") - 1)
    return rewrite_table(repaired_df, table, unstored=["removed"])


def restate_days(
    spark: SparkSession, source: str, target: str, since: date
) -> DataFrame:
    """Overwrite the target's partitions for dates in the sync feed, from ``since`` onward."""
    reports = prepare_sync_feed(read_table(spark, source, SYNC_FEED))
    batch_df = with_event_date(
        reports.filter(F.col("event_time") >= time_literal(since))
    )
    overwrite_partitions(batch_df, target, ["event_date"])
    return read_table(spark, target, batch_df.schema)
