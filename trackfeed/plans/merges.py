"""Upserts into catalog tables that hold one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.dedup import keep_last
from trackfeed.operators.joins import lookup_join
from trackfeed.operators.narrowing import in_list_filter
from trackfeed.operators.sets import union_with_label
from trackfeed.sources.tables import (
    prepare_target_table,
    overwrite_partitions,
    rewrite_partitions,
    rewrite_table,
)

ROUTE_KEY = ("line", "route")
_REPORT_ORDER_BY = ("event_time", "status", "reason", "delay_time")


def merge_latest(
    rows: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition: str,
) -> None:
    """Upsert ``rows``, keeping the latest row per key by ``order_by`` so replays are idempotent.

    A key stays in its original ``partition``. Only partitions containing an incoming key are
    rewritten, regardless of the number of keys. In other partitions, only the key columns are read.
    """
    existing_df = prepare_target_table(
        rows.sparkSession, table, rows.schema, [partition]
    )
    get_latest = partial(
        _latest_per_key, keys=keys, order_by=order_by, partition=partition
    )
    if existing_df.isEmpty():
        overwrite_partitions(get_latest(existing_df.limit(0), rows), table, [partition])
        return
    affected_partitions = rows.select(partition)
    if partition not in keys:
        matched_df = lookup_join(
            existing_df, rows.select(*keys).distinct(), keys, "left_semi", True
        )
        affected_partitions = affected_partitions.union(matched_df.select(partition))
    partition_filter = in_list_filter(affected_partitions)
    if partition_filter is not None:
        rewrite_partitions(
            get_latest(existing_df.filter(partition_filter), rows), table, [partition]
        )


def _latest_per_key(
    stored: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition: str,
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order_by, partition)
    ]
    stored_partition = F.when(F.col("_origin") == "stored", F.col(partition))
    return (
        union_with_label("_origin", stored=stored, offered=rows)
        .groupBy(*keys)
        .agg(
            F.max(F.struct(*order_by, *value_columns)).alias("_newest"),
            F.coalesce(F.min(stored_partition), F.min(partition)).alias("_partition"),
        )
        .select(*keys, "_newest.*", "_partition")
        .withColumn(partition, F.col("_partition"))
        .select(*rows.columns)
    )


def current_status(reports: DataFrame) -> DataFrame:
    """Return the latest report per route, breaking ties by greatest status, reason and delay."""
    return keep_last(_route_reports(reports), ROUTE_KEY, _REPORT_ORDER_BY)


def merge_current_status(reports: DataFrame, table: str) -> DataFrame:
    """Upsert timestamped reports into the route status table; only newer reports update a row.

    Returns the table with each row's ``action``: 'inserted', 'updated' or 'kept'.
    """
    incoming_df = _route_reports(reports)
    existing_df = prepare_target_table(reports.sparkSession, table, incoming_df.schema)
    is_stored = F.col("_origin") == "stored"
    time_column, *value_columns = _REPORT_ORDER_BY
    action = (
        F.when(F.col("newest.is_stored"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    merged_df = (
        union_with_label("_origin", stored=existing_df, offered=incoming_df)
        .groupBy(*ROUTE_KEY)
        .agg(
            F.max(
                F.struct(time_column, is_stored.alias("is_stored"), *value_columns)
            ).alias("newest"),
            F.bool_or(is_stored).alias("was_stored"),
        )
        .select(*ROUTE_KEY, "newest.*", action.alias("action"))
        .drop("is_stored")
    )
    return rewrite_table(merged_df, table, unstored=["action"])


def _route_reports(reports: DataFrame) -> DataFrame:
    return require_not_null(reports, ["event_time", *ROUTE_KEY]).select(
        *ROUTE_KEY, *_REPORT_ORDER_BY
    )
