"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from trackfeed.functions.columns import backticked
from trackfeed.functions.times import time_bucket

BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32
_KEY_BUCKETS = 2**13
_MIN_SALTED_ROWS = 100


def measure_bytes(df: DataFrame) -> int:
    """Return an upper bound on the in-memory size of ``df`` in bytes. Runs one Spark job."""
    row_bytes_sql = " + ".join(
        [str(_ROW_OVERHEAD_BYTES), *map(_value_bytes, df.schema)]
    )
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the measured size of ``df`` is at most ``max_bytes``."""
    return measure_bytes(df) <= max_bytes


def _value_bytes(field: StructField) -> str:
    name = backticked(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"8L + 4L * coalesce(octet_length(to_json({name})), 0)"


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared ``keys``, keeping one copy of each key.

    Adaptive execution splits a hot key only if both sides enter the join directly from a shuffle,
    which is not true of a side just aggregated on the keys. Null-safe conditions shuffle on derived
    keys, so they are always used; unless ``nulls_match``, null keys are filtered from ``right``.
    """
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    right = right.withColumnsRenamed(aliases)
    if not nulls_match:
        right = right.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    condition = " AND ".join(
        f"{backticked(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return left.join(right, F.expr(condition), how).drop(*aliases.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    counted_on: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_on`, salting hot keys in ``left`` and replicating their ``right`` rows.

    Adaptive execution detects skew by compressed size, so it misses large groups of nearly
    identical rows. One job therefore counts the keys first, in ``left`` or in a cheaper input,
    ``counted_on``. Salting applies only if the key types are the same on both sides.
    """
    key_types = [side.select(*map(backticked, keys)).dtypes for side in (left, right)]
    num_salts = None
    if key_types[0] == key_types[1] and not left.isStreaming:
        num_salts = hot_key_salt_counts(
            left if counted_on is None else counted_on, keys
        )
    if num_salts is None:
        return join_on(left, right, keys, how, nulls_match)
    # The partition ID separates identical rows and, unlike a random salt, is stable on retry.
    row_hash = F.xxhash64(F.struct("*"), F.spark_partition_id())
    salted = left.withColumn("_salt", F.pmod(row_hash, num_salts))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_on(salted, replicated, [*keys, "_salt"], how, nulls_match).drop("_salt")


def hot_key_salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a column with the number of salt values for each key, or None if no key is hot.

    The keys are hashed into a fixed number of buckets, and one count per bucket is collected. Each
    salt covers as many rows as four average buckets, so replication grows an evenly distributed
    right side by at most about a quarter.
    """
    bucket = F.pmod(F.xxhash64(*map(backticked, keys)), F.lit(_KEY_BUCKETS))
    sizes = dict(df.groupBy(bucket).count().collect())
    target_size = max(4 * sum(sizes.values()) // _KEY_BUCKETS, _MIN_SALTED_ROWS)
    hot = [
        f"{n}L, {size // target_size}L"
        for n, size in sizes.items()
        if size >= 2 * target_size
    ]
    if not hot:
        return None
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(hot)})"), bucket), F.lit(1)
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Run :func:`join_on`, broadcasting ``lookup`` if it fits ``max_bytes`` and salting if not."""
    if fits_broadcast(lookup, max_bytes):
        return join_on(df, F.broadcast(lookup), keys, how, nulls_match)
    return salted_join(df, lookup, keys, how, nulls_match)


def enrich(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Inner-join ``df`` to ``lookup`` on ``key``, with the join key as the first column."""
    ordered_cols = [key, *(name for name in df.columns if name.lower() != key.lower())]
    return lookup_join(df.select(*map(backticked, ordered_cols)), lookup, [key])


def lookup_add(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    amount_col: str,
    out_col: str,
) -> DataFrame:
    """Add each key's ``amount_col`` from ``lookup`` to ``value_col``, producing ``out_col``.

    Unmatched keys add 0 and an overflow gives null. Keys must be unique in ``lookup``.
    """
    joined = lookup_join(
        df, lookup.select(key, F.col(amount_col).alias("_amount")), [key], "left"
    )
    return joined.withColumn(
        out_col, F.try_add(value_col, F.zeroifnull("_amount"))
    ).drop("_amount")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Left-join each row to the latest ``right`` row for its key at or before ``left_time``.

    ``right`` must have one row per key and time. It is aggregated into one row per key and time
    bucket of size ``width``, with the last earlier entry carried forward, so the join does not fan
    out. Choose ``width`` to keep buckets small: an hour holds at most 60 minute-level entries.
    """
    value_cols = [name for name in right.columns if name not in (key, right_time)]
    left = left.withColumn("_block", time_bucket(left_time, width))
    left_buckets = left.select(key, "_block").distinct().filter("_block IS NOT NULL")
    entries = right.filter(F.isnotnull(right_time)).select(
        key,
        time_bucket(right_time, width).alias("_block"),
        F.struct(right_time, *value_cols).alias("_entry"),
    )
    preceding = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = (
        entries.unionByName(left_buckets, allowMissingColumns=True)
        .groupBy(key, "_block")
        .agg(
            F.collect_list("_entry").alias("_entries"),
            F.bool_or(F.isnull("_entry")).alias("_wanted"),
        )
        .withColumn("_opening", F.max(F.array_max("_entries")).over(preceding))
        .filter("_wanted")
    )
    candidates = F.filter(
        "_entries", lambda entry: entry[right_time] <= F.col(left_time)
    )
    return (
        salted_join(left, buckets, [key, "_block"], "left")
        .withColumn("_entry", F.coalesce(F.array_max(candidates), "_opening"))
        .select(*left.columns[:-1], "_entry.*")
    )
