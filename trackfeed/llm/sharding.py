"""Size-balanced sharding using sample-based range partitioning.

A size-weighted sample of the keys gives the boundaries of many small ranges. Exact range sizes are
computed, skewed ranges are resampled and split, and consecutive ranges are merged into shards.
Only the samples and per-range totals are collected to the driver.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfeed.llm.arrays import sizes_to_offsets
from trackfeed.llm.corpus import deduplicate_by_key, stored
from trackfeed.operators.partitioning import shuffle_partition_count

RANGES_PER_SHARD = 128

_SAMPLES_PER_RANGE = 16
_MAX_SKEW_FACTOR = 2

# Inclusive lower bound of a range, as (key, doc_id). The id is -inf at a boundary between keys.
Splitter = tuple[object, float]


def assign_shards(
    docs: DataFrame,
    shards: int,
    key: Column | None = None,
    tolerance: float = 0.05,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Range-partition documents by ``key``, then id, into shards of roughly equal byte size.

    Returns one row per document: ``doc_id``, ``size`` (the text's UTF-8 bytes plus 1), a zero-based
    ``shard``, and a contiguous zero-based ``slot`` within it. ``key`` is a string or numeric
    column; nulls sort first. It defaults to a hash of the text, which shuffles the corpus and
    co-locates duplicates. A key is split across shards only if keeping it together would move a
    boundary by more than ``tolerance`` times the target shard size.

    A null text has size 1, and some shards are empty if there are too few documents. See
    :mod:`trackfeed.llm` for other edge cases.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    records = stored(
        deduplicate_by_key(docs).select(
            (F.xxhash64(text) if key is None else key).alias("key"),
            F.col("doc_id").cast("long"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
        )
    )
    num_ranges = max(shards * ranges_per_shard, 4 * shuffle_partition_count(records))
    splitters, sizes, counts = _split_skewed_ranges(records, num_ranges)

    boundaries = _find_shard_boundaries(splitters, sizes, shards, tolerance)
    range_ids = np.arange(len(sizes))
    shard_ids = np.searchsorted(boundaries, range_ids, "right").astype(np.int32)
    row_offsets = sizes_to_offsets(counts)
    first_slot = row_offsets[:-1] - row_offsets[[0, *boundaries]][shard_ids]
    range_lookup = pa.table(
        {"range": range_ids, "shard": shard_ids, "first_slot": first_slot}
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy("key", "doc_id")) - 1
    )
    return (
        _with_ranges(records, splitters)
        .join(F.broadcast(records.sparkSession.createDataFrame(range_lookup)), "range")
        .select(
            "doc_id",
            "size",
            "shard",
            (F.col("first_slot") + index_in_range).alias("slot"),
        )
    )


def write_shards(docs: DataFrame, folder: str, shards: int, **options) -> None:
    """Write the documents as Parquet under ``folder/shard=<n>``, in slot order by file name.

    Each row contains the ``slot`` and a ``document`` struct. ``folder`` must not already exist.
    """
    doc_structs = deduplicate_by_key(docs).select(
        "doc_id", F.struct("*").alias("document")
    )
    sharded_docs = doc_structs.join(assign_shards(docs, shards, **options), "doc_id")
    sorted_docs = sharded_docs.select("shard", "slot", "document").orderBy(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(folder)


def _to_sort_keys(keys: pa.Array) -> list[tuple]:
    return [() if key is None else (key,) for key in keys.to_pylist()]


def _with_ranges(records: DataFrame, splitters: list[Splitter]) -> DataFrame:
    @F.arrow_udf("long")
    def find_range(keys: pa.Array, doc_ids: pa.Array) -> pa.Array:
        sort_keys = zip(_to_sort_keys(keys), doc_ids.to_pylist())
        return pa.array(
            [bisect_right(splitters, sort_key) for sort_key in sort_keys], pa.int64()
        )

    return records.withColumn(
        "range", find_range("key", "doc_id") if splitters else F.expr("0L")
    )


def _compute_range_stats(records: DataFrame, splitters: list[Splitter]) -> np.ndarray:
    """Return the total bytes and document count of each range."""
    totals = np.zeros((2, len(splitters) + 1), np.int64)
    range_stats = (
        _with_ranges(records, splitters)
        .groupBy("range")
        .agg(F.sum("size"), F.count("*"))
    )
    for range_id, *stats in range_stats.collect():
        totals[:, range_id] = stats
    return totals


def _split_skewed_ranges(
    records: DataFrame, num_ranges: int
) -> tuple[list[Splitter], np.ndarray, np.ndarray]:
    """Split skewed ranges as far as sampling allows and return the splitters, sizes and counts."""
    splitters: list[Splitter] = []
    sizes, counts = _compute_range_stats(records, splitters)
    target_bytes = sizes.sum() / num_ranges
    while len(
        skewed_ids := np.flatnonzero(
            (sizes > _MAX_SKEW_FACTOR * target_bytes) & (counts > 1)
        )
    ):
        skewed_ids_sql = ", ".join(map(str, skewed_ids))
        skewed_records = _with_ranges(records, splitters).filter(
            f"range IN ({skewed_ids_sql})"
        )
        # The target sample size is fixed, so the sampling rate rises as the skewed ranges shrink.
        bytes_per_sample = sizes[skewed_ids].sum() / (num_ranges * _SAMPLES_PER_RANGE)
        samples = _weighted_samples(
            skewed_records, float(bytes_per_sample), seed=len(splitters)
        )
        candidates = {
            splitter
            for sample in samples
            for splitter in _quantile_splitters(sample, target_bytes)
        }
        if candidates <= set(splitters):
            break
        splitters = sorted({*splitters, *candidates})
        sizes, counts = _compute_range_stats(records, splitters)
    return splitters, sizes, counts


def _weighted_samples(
    records: DataFrame, bytes_per_sample: float, seed: int
) -> list[list[tuple]]:
    """Return a sorted, size-weighted sample of (key, doc_id, weight) tuples for each range.

    Sampling is based on a hash of the id, so a retried task selects the same records.
    """
    uniform = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53)) / 2**53
    sampled = records.filter(uniform * bytes_per_sample < F.col("size")).toArrow()
    other_columns = sampled.select(["range", "doc_id", "size"]).to_pydict().values()
    samples = defaultdict(list)
    for key, range_id, doc_id, size in zip(
        _to_sort_keys(sampled["key"]), *other_columns
    ):
        samples[range_id].append((key, doc_id, max(size, bytes_per_sample)))
    return [sorted(sample) for sample in samples.values()]


def _quantile_splitters(sample: list[tuple], target_bytes: float) -> list[Splitter]:
    """Choose a splitter about every ``target_bytes``, plus one on each side of any split key."""
    splitters = []
    range_bytes = sample[0][2]
    is_key_split = False
    for (prev_key, _, _), (key, doc_id, weight) in pairwise(sample):
        if key != prev_key and (is_key_split or range_bytes + weight > target_bytes):
            splitters.append((key, -math.inf))
            range_bytes, is_key_split = 0, False
        elif range_bytes + weight > target_bytes:
            splitters += [(key, -math.inf), (key, doc_id)]
            range_bytes, is_key_split = 0, True
        range_bytes += weight
    return splitters


def _find_shard_boundaries(
    splitters: list[Splitter], sizes: np.ndarray, shards: int, tolerance: float
) -> list[int]:
    """Return the first range of each shard after shard 0, preferring nearby key boundaries."""
    byte_offsets = sizes_to_offsets(sizes)
    shard_bytes = byte_offsets[-1] / shards
    target_offsets = shard_bytes * np.arange(1, shards)

    def find_nearest(candidates: np.ndarray) -> np.ndarray:
        midpoints = (byte_offsets[candidates][1:] + byte_offsets[candidates][:-1]) / 2
        return candidates[np.searchsorted(midpoints, target_offsets)]

    key_boundaries = find_nearest(
        np.flatnonzero([True, *(s[1] == -math.inf for s in splitters), True])
    )
    within_tolerance = (
        np.abs(byte_offsets[key_boundaries] - target_offsets) <= tolerance * shard_bytes
    )
    return sorted(
        np.where(
            within_tolerance, key_boundaries, find_nearest(np.arange(len(byte_offsets)))
        ).tolist()
    )
