"""Find the positions in a corpus that have duplicate fingerprints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackfeed.llm import parcels
from trackfeed.llm.arrays import (
    Batches,
    is_run_start,
    iter_rows,
    run_starts,
    build_span_lists,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"
FINGERPRINT_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("place", "<i4")]
)

_SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])
_OPEN, _SETTLED = range(2)

Fingerprinter = Callable[[Batches], Iterator[np.ndarray]]


def find_duplicate_spans(
    df: DataFrame, fingerprints: Fingerprinter, buckets: int, spare_first: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of positions whose fingerprint also occurs elsewhere.

    ``fingerprints`` converts batches of ``df`` to ``FINGERPRINT_DTYPE`` records; row order must be
    deterministic across task retries. With ``spare_first``, the first occurrence of a fingerprint,
    ordered by ``doc_id`` and then ``place``, is not reported. Documents without spans are omitted.

    Each task deduplicates map-side and shuffles one record per fingerprint, so even a passage
    found in a third of all documents causes little skew in its bucket.
    """
    options = {"buckets": buckets, "spare_first": spare_first}
    map_output = df.mapInArrow(
        partial(_partition_fingerprints, fingerprints=fingerprints, **options),
        parcels.PACKED_RECORDS_SCHEMA,
    )
    duplicate_spans = parcels.deliver(
        map_output, buckets, partial(_find_bucket_duplicates, **options)
    )
    return parcels.deliver(
        duplicate_spans,
        buckets,
        _group_spans_by_document,
        f"doc_id long, spans {SPANS_TYPE}",
    )


def _partition_fingerprints(
    batches: Batches, fingerprints: Fingerprinter, buckets: int, spare_first: bool
) -> Batches:
    for records in fingerprints(batches):
        distinct, duplicates = _deduplicate_fingerprints(records, spare_first)
        yield parcels.pack(
            distinct, parcels.bucket_by_hash(distinct["high"], buckets), _OPEN
        )
        yield _pack_duplicate_spans(duplicates, buckets)


def _find_bucket_duplicates(
    batches: Batches, buckets: int, spare_first: bool
) -> Batches:
    """Deduplicate a bucket in chunks, buffering only one chunk plus the distinct fingerprints."""
    buffer, num_pending = [], 0
    for batch in batches:
        is_pending = pc.equal(batch["kind"], _OPEN)
        yield batch.filter(pc.invert(is_pending))
        for _, _, payload in iter_rows([batch.filter(is_pending)]):
            buffer.append(parcels.unpack(payload, FINGERPRINT_DTYPE))
            num_pending += len(buffer[-1])
            if num_pending > parcels.BUCKET_RECORDS:
                distinct, duplicates = _deduplicate_fingerprints(
                    parcels.concat_records(buffer, FINGERPRINT_DTYPE), spare_first
                )
                buffer, num_pending = [distinct], 0
                yield _pack_duplicate_spans(duplicates, buckets)
    yield _pack_duplicate_spans(
        _deduplicate_fingerprints(
            parcels.concat_records(buffer, FINGERPRINT_DTYPE), spare_first
        )[1],
        buckets,
    )


def _deduplicate_fingerprints(
    records: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first record for each fingerprint and the duplicate records to report."""
    high_order = np.argsort(records["high"])
    is_new_high = is_run_start(records["high"][high_order])
    candidate_indices = high_order[~(is_new_high & np.roll(is_new_high, -1))]
    candidates = records.take(candidate_indices)
    order = np.lexsort([candidates[name] for name in reversed(FINGERPRINT_DTYPE.names)])
    is_first = is_run_start(candidates["high"][order], candidates["low"][order])
    is_unique = is_first & np.roll(is_first, -1)
    keep_mask = np.ones(len(records), bool)
    keep_mask[candidate_indices[order[~is_first]]] = False
    return records.compress(keep_mask), candidates.take(
        order[~is_first if spare_first else ~is_unique]
    )


def _pack_duplicate_spans(duplicates: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Merge consecutive positions into spans and pack them into buckets by ``doc_id``."""
    order = np.lexsort([duplicates["place"], duplicates["doc_id"]])
    doc_ids = duplicates["doc_id"][order]
    positions = duplicates["place"][order]
    starts = run_starts(doc_ids, positions - np.arange(len(positions)))
    lengths = np.diff(starts, append=len(positions))
    spans = parcels.build_records(
        _SPAN_DTYPE, doc_ids[starts], positions[starts], lengths
    )
    return parcels.pack(
        spans, parcels.bucket_by_key(spans["doc_id"], buckets), _SETTLED
    )


def _group_spans_by_document(batches: Batches) -> Batches:
    spans = parcels.concat_records(
        (parcels.unpack(row[-1], _SPAN_DTYPE) for row in iter_rows(batches)),
        _SPAN_DTYPE,
    )
    doc_ids, row_indices = np.unique(spans["doc_id"], return_inverse=True)
    span_lists = build_span_lists(
        row_indices, spans["start"], spans["start"] + spans["length"], len(doc_ids)
    )
    yield pa.record_batch({"doc_id": doc_ids, "spans": span_lists})
