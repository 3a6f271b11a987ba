"""Surrogate ID generation without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.storage import materialize

# monotonically_increasing_id stores the row's position in its partition in the low 33 bits.
_ROW_BITS = 33
_POSITION_COLUMN = "_place"


def high_water_mark(df: DataFrame, id_col: str, known_id: int | None = None) -> int:
    """Return the maximum ID in use, or 0 if there is none.

    Passing a recently used ID as ``known_id`` lets the scan skip files from older loads.
    """
    if known_id is not None:
        max_id = df.filter(F.col(id_col) >= known_id).agg(F.max(id_col)).first()[0]
        if max_id is not None:
            return max_id
    return df.agg(F.max(id_col)).first()[0] or 0


def assign_ids(
    df: DataFrame, id_col: str, last_id: int = 0, order_by: Sequence[str] = ()
) -> DataFrame:
    """Assign consecutive IDs starting at ``last_id + 1``, ascending by ``order_by`` if given."""
    with_ids, _ = assign_ids_from_positions(
        materialize(with_row_positions(df, order_by)), id_col, last_id
    )
    return with_ids


def assign_sparse_ids(df: DataFrame, id_col: str, last_id: int = 0) -> DataFrame:
    """Assign unique IDs above ``last_id`` without an extra job or shuffle.

    The IDs may have gaps and are stable only once written.
    """
    return df.select(
        (F.monotonically_increasing_id() + (last_id + 1)).alias(id_col), "*"
    )


def position_in_partition(monotonic_id: Column) -> Column:
    """Extract a row's 0-based position in its partition from ``monotonically_increasing_id``."""
    return monotonic_id.bitwiseAND(2**_ROW_BITS - 1)


def with_row_positions(df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Record each row's partition and position. Materialize the result before assigning IDs.

    The source partition ID breaks ties between equal rows, so the range partitioner can spread
    a large group of duplicates over several tasks.
    """
    if order_by:
        df = df.withColumn(_POSITION_COLUMN, F.spark_partition_id()).orderBy(
            *order_by, _POSITION_COLUMN
        )
    return df.withColumn(_POSITION_COLUMN, F.monotonically_increasing_id())


def assign_ids_from_positions(
    df: DataFrame, id_col: str, last_id: int
) -> tuple[DataFrame, int]:
    """Convert materialized row positions to consecutive IDs; return the rows and their count.

    Only one count per partition is collected. The IDs depend only on the materialized rows and
    ``last_id``, so they are deterministic across task retries and job restarts.
    """
    partition_id = F.shiftright(_POSITION_COLUMN, _ROW_BITS).cast("int")
    sizes = dict(df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    # A string literal takes one JVM call, whereas a list would take one call per partition.
    first_ids = ",".join(map(str, accumulate(ordered_sizes, initial=last_id + 1)))
    first_id = F.split(F.lit(first_ids), ",").cast("array<bigint>")[partition_id]
    row_id = first_id + position_in_partition(F.col(_POSITION_COLUMN))
    return df.select(row_id.alias(id_col), "*").drop(_POSITION_COLUMN), sum(
        sizes.values()
    )
