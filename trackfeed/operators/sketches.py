"""Mergeable sketches and Bloom filters for summarizing large datasets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.operators.joins import lookup_join

MERGE_TASKS = 512

# Each Bloom filter block is four 64-bit words, and a row sets two bits per word. At 16 rows per
# block, this uses 2 bytes per row and gives a false positive rate of about 1 in 700.
_WORDS_PER_BLOCK = 4
_ROWS_PER_BLOCK = 16


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to null positions."""
    return F.xxhash64(*columns, *map(F.isnull, columns))


def aggregate_sketches(
    df: DataFrame, keys: Sequence[str], build_agg: Column, merge_agg: Column
) -> DataFrame:
    """Build one sketch per key: ``build_agg`` aggregates rows, ``merge_agg`` the ``sketch`` column.

    With few keys, a plain aggregation makes a single task merge a sketch from every input
    partition. An intermediate aggregation spreads that work across tasks.
    """
    merge_task = F.pmod(F.spark_partition_id(), F.lit(MERGE_TASKS))
    grouped = df.withColumn("_task", merge_task).groupBy(*keys, "_task")
    return (
        grouped.agg(build_agg.alias("sketch"))
        .groupBy(*keys)
        .agg(merge_agg.alias("sketch"))
    )


def build_bloom_filter(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter as a DataFrame, sized to the data and not limited to one node."""
    num_blocks = max(1, math.ceil(df.count() / _ROWS_PER_BLOCK))
    word_aggs = (
        F.expr(f"bit_or({_bits(i)}) AS word_{i}") for i in range(_WORDS_PER_BLOCK)
    )
    return (
        _with_bloom_block(df, columns, num_blocks)
        .groupBy("_block")
        .agg(*word_aggs)
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_bloom_filter(
    df: DataFrame, bloom_df: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    """Probe a :func:`build_bloom_filter` result; a false ``output_col`` means definitely absent."""
    metadata = bloom_df.select("blocks").first()
    hashed_df = _with_bloom_block(df, columns, metadata.blocks if metadata else 1)
    all_bits_set = " AND ".join(
        f"({_bits(i)} & ~word_{i}) = 0" for i in range(_WORDS_PER_BLOCK)
    )
    joined_df = lookup_join(hashed_df, bloom_df.drop("blocks"), ["_block"], "left")
    return joined_df.select(
        *df.columns, F.expr(f"coalesce({all_bits_set}, false)").alias(output_col)
    )


def _with_bloom_block(
    df: DataFrame, columns: Sequence[str], num_blocks: int
) -> DataFrame:
    return df.withColumn("_digest", row_hash(columns)).selectExpr(
        "*", f"pmod(_digest, {num_blocks}L) AS _block", "xxhash64(_digest) AS _picks"
    )


def _bits(word_index: int) -> str:
    """Return SQL for the two-bit mask a row sets in a word, using six hash bits per position."""
    positions = (
        f"int(shiftright(_picks, {12 * word_index + shift}) & 63)" for shift in (0, 6)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
