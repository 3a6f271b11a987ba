"""Skew-resistant window operators over ordered rows.

A window partitioned only by key would send a hot key to a single task. These operators split each
key's rows into ordered blocks, process the blocks independently, and merge the results using a
summary of one or two rows per block.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trackfeed.functions.times import seconds_between, time_bucket


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    block: Column,
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` among the preceding rows with the same key.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    """
    tagged_df = df.withColumns(
        {"_block": block, "_value": value, "_is_row": F.lit(True)}
    )
    sort_key = F.when(F.isnotnull("_value"), F.struct(*order_by))
    last_value = F.last("_value", ignorenulls=True)
    carry_forward_df = (
        tagged_df.groupBy(*keys, "_block")
        .agg(F.max_by("_value", sort_key).alias("_value"))
        .withColumn("_value", last_value.over(_preceding_rows_window(keys, ["_block"])))
        .filter("_value IS NOT NULL")
    )
    block_window = _preceding_rows_window([*keys, "_block"], ["_is_row", *order_by])
    return (
        tagged_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn("previous", last_value.over(block_window))
        .filter("_is_row")
        .select(*df.columns, "previous")
    )


def build_validity_periods(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, width: timedelta
) -> DataFrame:
    """Collapse consecutive equal values into ``valid_from``, ``valid_to`` and a ``points`` count.

    ``df`` must have one row per key and timestamp. Each period ends where the next begins, and the
    last is open-ended. Only the first and last run in each time block of size ``width`` can cross
    a block boundary, so only those are shuffled again.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy("valid_from")
    has_changed = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(block_window))
    runs_df = (
        df.withColumns(
            {"_block": time_bucket(time_col, width), "valid_from": F.col(time_col)}
        )
        .withColumn("_changed", has_changed)
        .withColumn("_run", F.count_if("_changed").over(block_window))
        .groupBy(*keys, "_block", "_run", value_col)
        .agg(F.min("valid_from").alias("valid_from"), F.count("*").alias("points"))
        .withColumns(
            {
                "valid_to": F.lead("valid_from").over(block_window),
                "_opens_block": F.row_number().over(block_window) == 1,
            }
        )
    )
    is_boundary = F.col("_opens_block") | F.isnull("valid_to")
    key_window = Window.partitionBy(*keys).orderBy("valid_from")
    continues_run = F.col("_opens_block") & F.col(value_col).eqNullSafe(
        F.lag(value_col).over(key_window)
    )
    merged_df = (
        runs_df.filter(is_boundary)
        .withColumn("_changed", ~continues_run)
        .withColumn("_run", F.count_if("_changed").over(key_window))
        .groupBy(*keys, "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max("valid_to").alias("valid_to"),
            F.sum("points").alias("points"),
        )
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(key_window))
        )
    )
    columns = [*keys, "valid_from", "valid_to", value_col, "points"]
    return (
        runs_df.filter(~is_boundary)
        .select(*columns)
        .unionByName(merged_df.select(*columns))
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, peak_col: str, max_gap: timedelta
) -> DataFrame:
    """Group rows into sessions, starting a new one after any gap longer than ``max_gap``.

    Returns one row per session with ``started_at``, ``ended_at``, the distinct timestamp count as
    ``points``, and the maximum of ``peak_col``. Timestamps in one block of size ``max_gap`` always
    share a session, so the window processes one row per block however many rows the key has.
    """
    key_window = Window.partitionBy(*keys).orderBy("started_at")
    gap_seconds = seconds_between(F.lag("ended_at").over(key_window), "started_at")
    peak_agg = F.max(peak_col).alias(peak_col)
    return (
        df.groupBy(*keys, time_col)
        .agg(peak_agg)
        .groupBy(*keys, time_bucket(time_col, max_gap))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            F.count("*").alias("points"),
            peak_agg,
        )
        .withColumn("_opens", gap_seconds > max_gap.total_seconds())
        .withColumn("_session", F.count_if("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            peak_agg,
        )
        .drop("_session")
    )


def time_gap_stats(
    df: DataFrame, keys: Sequence[str], time_col: str, width: timedelta
) -> DataFrame:
    """Return ``points``, ``mean_gap`` and ``max_gap`` (seconds between consecutive rows) per key.

    Duplicate timestamps have a gap of 0. Both gap columns are null for a key with a single row.
    """
    spans_df = (
        df.groupBy(*keys, F.col(time_col).alias("_low"))
        .agg(F.count("*").alias("points"))
        .withColumns(
            {"_high": F.col("_low"), "max_gap": F.when(F.col("points") > 1, 0.0)}
        )
        .withColumn("_block", time_bucket("_low", width))
    )
    for group_keys in ([*keys, "_block"], keys):
        prev_high = F.lag("_high").over(Window.partitionBy(*group_keys).orderBy("_low"))
        spans_df = (
            spans_df.withColumn(
                "_gap", seconds_between(prev_high, "_low").cast("double")
            )
            .groupBy(*group_keys)
            .agg(
                F.min("_low").alias("_low"),
                F.max("_high").alias("_high"),
                F.sum("points").alias("points"),
                F.max(F.greatest("max_gap", "_gap")).alias("max_gap"),
            )
        )
    mean_gap = F.try_divide(
        seconds_between("_low", "_high").cast("double"), F.col("points") - 1
    )
    return spans_df.select(*keys, "points", mean_gap.alias("mean_gap"), "max_gap")


def find_id_gaps(ids_df: DataFrame, id_col: str) -> DataFrame:
    """Return the missing ranges between distinct 64-bit ids as ``first_id`` and ``last_id``.

    Id ranges are merged 16 bits at a time, so no window partition exceeds 65,536 rows, whether the
    ids are dense or sparse.
    """
    spans_df = ids_df.select(
        *(F.col(id_col).alias(name) for name in ("block", "low", "high"))
    )
    prev_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
    boundary_dfs = []
    for _ in range(4):
        spans_df = spans_df.withColumn("block", F.shiftright("block", 16))
        boundary_dfs.append(spans_df.select(prev_high.alias("before"), "low"))
        spans_df = spans_df.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    # At most two spans remain: one for negative ids and one for non-negative ids.
    boundary_dfs.append(spans_df.selectExpr("min(high) AS before", "max(low) AS low"))
    return (
        reduce(DataFrame.unionByName, boundary_dfs)
        .filter("try_add(before, 1) < low")
        .selectExpr("before + 1 AS first_id", "low - 1 AS last_id")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
