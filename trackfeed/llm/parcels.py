"""Packed shuffles for small per-word records, avoiding the overhead of one Spark row per word.

Each task emits one packed row (a parcel) per destination bucket, whose binary payload is a NumPy
array of records. ``kind`` distinguishes record types within a single shuffle.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackfeed.llm.arrays import Batches, run_starts
from trackfeed.operators.partitioning import shuffle_partition_count

PACKED_RECORDS_SCHEMA = "bucket int, kind tinyint, records binary"
BUCKET_RECORDS = 1_000_000
MAX_TASKS = 2**15

_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "kind": pa.int8(), "records": pa.binary()}
)
_PLAIN, _COMPRESSED = b"p", b"z"
_COMPRESSION_THRESHOLD = 32


def bucket_count(df: DataFrame, records: float) -> int:
    """Return a bucket count large enough to use every core and fit each bucket in memory."""
    return max(shuffle_partition_count(df), math.ceil(records / BUCKET_RECORDS))


def bucket_by_key(keys: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Hash integer keys evenly into buckets, even if the keys follow a pattern."""
    return bucket_by_hash(
        keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), buckets
    )


def bucket_by_hash(hashes: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Map each 64-bit hash to a bucket, preserving sort order."""
    return (((hashes >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(
        np.int32
    )


def deliver(
    parcels: DataFrame,
    buckets: int,
    handle: Callable[[Batches], Batches],
    schema: StructType | str = PACKED_RECORDS_SCHEMA,
) -> DataFrame:
    """Shuffle packed rows by bucket and call ``handle`` on each non-empty bucket, sorted by kind.

    Buckets are sized to fit in memory, so a large corpus has millions, far more than the number of
    partitions a shuffle supports. The partition count is capped at the larger of ``MAX_TASKS`` and
    the session's shuffle partition count; beyond that, a task processes several buckets in turn.
    """

    def process_partition(batches: Batches) -> Batches:
        _freeze_loaded_modules()
        _release_freed_memory()
        for _, bucket_batches in groupby(
            _split_batches_by_bucket(batches), lambda batch: batch["bucket"][0].as_py()
        ):
            yield from handle(bucket_batches)

    num_partitions = min(buckets, max(MAX_TASKS, shuffle_partition_count(parcels)))
    partitioned = parcels.repartitionById(
        num_partitions, F.col("bucket") % num_partitions
    )
    return partitioned.sortWithinPartitions("bucket", "kind").mapInArrow(
        process_partition, schema
    )


@cache
def _freeze_loaded_modules() -> None:
    """Freeze loaded objects so the worker's GC pass after each task does not rescan all of pandas."""
    gc.collect()
    gc.freeze()


def _release_freed_memory() -> None:
    """Release unused pool memory, since reused Spark workers would retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _split_batches_by_bucket(batches: Batches) -> Batches:
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["bucket"].to_numpy()), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def encode(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize records, byte-transposing larger arrays so that unused high bytes compress away."""
    if len(records) < _COMPRESSION_THRESHOLD:
        return _PLAIN + records.tobytes()
    byte_columns = np.ascontiguousarray(
        records.view(np.uint8).reshape(len(records), -1).T
    )
    stream = compressor.compressobj(byte_columns.size)
    blocks = [
        stream.compress(column) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for column in byte_columns
    ]
    return b"".join([_COMPRESSED, *blocks, stream.flush()])


def pack(
    records: np.ndarray,
    buckets: np.ndarray | int,
    kind: int = 0,
    encoder: Callable[[np.ndarray, zstandard.ZstdCompressor], bytes] = encode,
) -> pa.RecordBatch:
    """Group ``records`` by destination bucket and encode each group as one packed row."""
    buckets = np.broadcast_to(buckets, len(records))
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    starts = run_starts(buckets)
    compressor = zstandard.ZstdCompressor(level=1)
    groups = (
        records.take(order[start:end])
        for start, end in pairwise([*starts, len(records)])
    )
    payloads = [encoder(group, compressor) for group in groups]
    return pa.record_batch(
        [buckets[starts], [kind] * len(starts), payloads], schema=_ARROW_SCHEMA
    )


def unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    """Decode a binary payload into an array of records."""
    if payload.startswith(_PLAIN):
        return np.frombuffer(payload[1:], dtype)
    byte_columns = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.ascontiguousarray(byte_columns.T).view(dtype).ravel()


def build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array or scalar per field; the first must be an array."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        if np.ndim(values) == 2:
            # NumPy copies a few long columns much faster than many short rows.
            for field, column in zip(records[name].T, values.T, strict=True):
                field[:] = column
        else:
            records[name] = values
    return records


def concat_records(parts: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """Concatenate record arrays, copying raw bytes rather than field by field."""
    byte_views = [part.view(np.uint8) for part in (np.empty(0, dtype), *parts)]
    return np.concatenate(byte_views).view(dtype)


def in_loads(
    parts: Iterable[np.ndarray], size: int = BUCKET_RECORDS
) -> Iterator[np.ndarray]:
    """Coalesce small arrays into batches of about ``size`` records."""
    buffer, num_buffered = [], 0
    for part in parts:
        buffer.append(part)
        num_buffered += len(part)
        if num_buffered >= size:
            batch = concat_records(buffer, part.dtype)
            buffer = []
            num_buffered = 0
            yield batch
    if num_buffered:
        yield concat_records(buffer, buffer[0].dtype)
