"""Row deduplication and replication.

Deduplication uses aggregation rather than a ranking window: with partial aggregation, a hot key
shuffles only one row per task. That aggregation is sort-based and a file split may decompress to
gigabytes, so large inputs are first repartitioned to bound the size of each task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.operators.partitioning import (
    TASK_ROWS,
    shuffle_partition_count,
    sort_partition_count,
    estimate_source_bytes,
)

COPIES_PER_CHUNK = 10_000
SMALL_INPUT_BYTES = 8 * 2**20

_KEY_BUCKETS = 2**13


def keep_last(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the last row per key, ordered by ``order_by`` and then the other columns, nulls first.

    Null keys form a group. If set, ``count_as`` names an extra column holding the group size.
    """
    return _deduplicate(F.max, rows, keys, order_by, count_as)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, using the same ordering as :func:`keep_last`."""
    return _deduplicate(F.min, rows, keys, order_by, count_as)


def _deduplicate(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None,
) -> DataFrame:
    sort_cols = [
        *order_by,
        *(name for name in rows.columns if name not in (*keys, *order_by)),
    ]
    candidates = rows.select(
        *keys, F.struct(*sort_cols).alias("_survivor"), F.expr("1L AS _rows")
    )

    def reduce_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            agg_fn(F.col("_survivor")).alias("_survivor"),
            F.zeroifnull(F.sum("_rows")).alias("_rows"),
        )

    deduplicated = reduce_by_key(_repartition_by_key(candidates, keys, reduce_by_key))
    count_cols = [F.col("_rows").alias(count_as)] if count_as else []
    return deduplicated.select(*keys, "_survivor.*", "_rows").select(
        *rows.columns, *count_cols
    )


def _repartition_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduce_by_key: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Repartition a large input by key into about ``TASK_ROWS`` rows per task.

    Runs one job to count the keys. Hot keys would overload a task, so their rows are first spread
    evenly and pre-aggregated with ``reduce_by_key``.
    """
    if rows.isStreaming or not keys or estimate_source_bytes(rows) <= SMALL_INPUT_BYTES:
        return rows
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_KEY_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    if total <= TASK_ROWS:
        return rows
    if hot := {
        n: size
        for n, size in sizes.items()
        if size > total / _KEY_BUCKETS + TASK_ROWS / 4
    }:
        is_hot = bucket.isin(list(hot))
        num_tasks = sort_partition_count(rows, sum(hot.values()))
        # The partition ID separates identical rows and, unlike a random salt, is stable on retry.
        hot_rows = rows.filter(is_hot).repartition(
            num_tasks, *rows.columns, F.spark_partition_id()
        )
        rows = rows.filter(~is_hot).unionByName(reduce_by_key(hot_rows))
    return rows.repartition(sort_partition_count(rows, total), *keys)


def repeat_rows(
    rows: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Counts above ``chunk_size`` are chunked and repartitioned, so no task writes all the copies.
    """
    copies = F.col(count_col)
    chunks = (
        rows.filter(copies > chunk_size)
        .withColumn(
            "_done",
            F.explode(F.sequence(F.lit(0), copies - 1, F.lit(chunk_size).cast("long"))),
        )
        .withColumn(count_col, F.least(copies - F.col("_done"), F.lit(chunk_size)))
        .repartition(shuffle_partition_count(rows), *rows.columns, "_done")
        .drop("_done")
    )
    all_chunks = rows.filter(copies.between(1, chunk_size)).unionByName(chunks)
    return all_chunks.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), copies))
    ).drop(count_col)
