"""Sort each document's shingles in a global order of ascending document frequency."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from trackfeed.llm import parcels
from trackfeed.llm.arrays import (
    Batches,
    iter_chunks,
    is_run_start,
    iter_rows,
    run_starts,
)
from trackfeed.llm.corpus import total_text_bytes
from trackfeed.llm.words import shingle_sets

_OCCURRENCE_DTYPE = np.dtype(
    [("token", "<u8"), ("doc_id", "<i8"), ("count", "<u4"), ("home", "<i4")]
)
_QUESTION, _SHARED, _SIZE = range(3)
_BYTES_PER_SHINGLE = 6
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "rarity": pa.float32(),
        "tokens": pa.binary(),
        "levels": pa.binary(),
    }
)


def build_ordered_shingle_sets(
    texts: DataFrame, width: int, class_limits: Sequence[int], least_share: Fraction
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and the ``tokens`` it shares with others.

    ``tokens`` are 64-bit hashes, sorted by their ``levels`` and then by value. A token's level is
    its document frequency, capped at the first of the ascending ``class_limits``, plus one for each
    limit exceeded. ``rarity`` is the mean reciprocal document frequency, and identical sets have
    the same ``digest``. All four are null if the shared fraction of a set is below ``least_share``.

    Each chunk of documents sends one count request per distinct token, so frequent tokens do not
    skew the buckets. Global counts are joined to the chunk's other occurrences in its home bucket.
    """
    if not class_limits or not 0 < class_limits[0] < 256 - len(class_limits):
        raise ValueError("the levels of the class limits must fit in a byte")
    buckets = parcels.bucket_count(texts, total_text_bytes(texts) / _BYTES_PER_SHINGLE)
    occurrences = texts.sortWithinPartitions("doc_id").mapInArrow(
        partial(_ask, width=width, buckets=buckets), parcels.PACKED_RECORDS_SCHEMA
    )
    shared_occurrences = parcels.deliver(occurrences, buckets, _find_shared_tokens)
    assemble = partial(
        _assemble_shingle_sets, class_limits=class_limits, least_share=least_share
    )
    return parcels.deliver(
        shared_occurrences, buckets, assemble, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


def _ask(batches: Batches, width: int, buckets: int) -> Batches:
    for chunk in iter_chunks(batches):
        doc_ids = chunk["doc_id"].to_numpy()
        home_bucket = parcels.bucket_by_key(doc_ids[:1], buckets)[0]
        tokens, offsets = shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        size_records = parcels.build_records(
            _OCCURRENCE_DTYPE, np.zeros_like(sizes), doc_ids, sizes, home_bucket
        )
        yield parcels.pack(size_records, home_bucket, _SIZE)

        order = np.argsort(tokens)
        starts = run_starts(tokens[order])
        counts = np.zeros(len(tokens), np.uint32)
        counts[np.minimum.reduceat(order, starts)] = np.diff(starts, append=len(tokens))
        occurrences = parcels.build_records(
            _OCCURRENCE_DTYPE, tokens, np.repeat(doc_ids, sizes), counts, home_bucket
        )
        requests = occurrences.compress(counts > 0)
        yield parcels.pack(
            requests, parcels.bucket_by_hash(requests["token"], buckets), _QUESTION
        )
        yield parcels.pack(occurrences.compress(counts == 0), home_bucket, _SHARED)


def _find_shared_tokens(batches: Batches) -> Batches:
    requests = []
    for batch in batches:
        is_request = pc.equal(batch["kind"], _QUESTION)
        yield batch.filter(pc.invert(is_request))
        requests += batch["records"].filter(is_request).to_pylist()
    occurrences = parcels.concat_records(
        (parcels.unpack(payload, _OCCURRENCE_DTYPE) for payload in requests),
        _OCCURRENCE_DTYPE,
    )
    occurrences["count"] = _total_counts(occurrences)
    shared = occurrences.compress(occurrences["count"] > 1)
    yield parcels.pack(shared, shared["home"], _SHARED)


def _total_counts(occurrences: np.ndarray) -> np.ndarray:
    """Return the total count of each occurrence's token, capped at the uint32 maximum."""
    order = np.argsort(occurrences["token"])
    is_group_start = is_run_start(occurrences["token"][order])
    sums = np.add.reduceat(
        occurrences["count"][order], np.flatnonzero(is_group_start), dtype=np.int64
    )
    totals = np.empty(len(occurrences), np.uint32)
    totals[order] = np.minimum(sums, 2**32 - 1)[np.cumsum(is_group_start) - 1]
    return totals


def _assemble_shingle_sets(
    batches: Batches, class_limits: Sequence[int], least_share: Fraction
) -> Batches:
    packed_rows = list(iter_rows(batches))
    size_records, occurrences = (
        parcels.concat_records(
            (
                parcels.unpack(p, _OCCURRENCE_DTYPE)
                for _, kind, p in packed_rows
                if kind == target_kind
            ),
            _OCCURRENCE_DTYPE,
        )
        for target_kind in (_SIZE, _SHARED)
    )
    # Occurrences not sent as requests have count 0; fill it from a response for the same token.
    occurrences = occurrences.take(np.argsort(occurrences["token"]))
    starts = run_starts(occurrences["token"])
    counts = np.maximum.reduceat(occurrences["count"], starts).repeat(
        np.diff(starts, append=len(occurrences))
    )
    levels = np.minimum(counts, class_limits[0]) + np.searchsorted(class_limits, counts)
    levels = levels.astype(np.uint8)
    order = np.lexsort([levels, occurrences["doc_id"]])
    doc_ids = occurrences["doc_id"][order]
    doc_starts, doc_ends = (
        np.searchsorted(doc_ids, size_records["doc_id"], side)
        for side in ("left", "right")
    )

    rows = []
    columns = (size_records["doc_id"], size_records["count"], doc_starts, doc_ends)
    for doc_id, size, start, end in zip(*(column.tolist() for column in columns)):
        row = {"doc_id": doc_id, "size": size}
        if (
            size
            and (end - start) * least_share.denominator >= size * least_share.numerator
        ):
            shared_indices = order[start:end]
            num_unshared = size - (end - start)
            tokens = occurrences["token"][shared_indices].tobytes()
            row |= {
                "digest": (
                    b"%d" % doc_id if num_unshared else hashlib.sha256(tokens).digest()
                ),
                "rarity": (num_unshared + (1 / counts[shared_indices]).sum()) / size,
                "tokens": tokens,
                "levels": levels[shared_indices].tobytes(),
            }
        rows.append(row)
    yield pa.RecordBatch.from_pylist(rows, _SHINGLE_SET_SCHEMA)
