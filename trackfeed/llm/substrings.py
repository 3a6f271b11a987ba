"""Passage-level deduplication using difference-cover anchors.

A difference cover modulo p is a set of residues whose differences give every residue. For any
alignment of two copies of a passage, some offset within p words falls on the cover in both.
Hashing short anchors at those few positions is therefore enough to find all repeated text; see
Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction and Checking" (2003).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from trackfeed.llm.arrays import (
    Batches,
    sizes_to_offsets,
    iter_chunks,
    span_coverage_mask,
    flatten_spans,
    build_span_lists,
)
from trackfeed.llm.corpus import stored, total_text_bytes, prepare_texts
from trackfeed.llm.fingerprints import (
    FINGERPRINT_DTYPE,
    SPANS_TYPE,
    find_duplicate_spans,
)
from trackfeed.llm.parcels import bucket_count, build_records
from trackfeed.llm.words import Words

# Perfect difference sets, keyed by modulus.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_MIN_ANCHOR_WORDS = 8
_BYTES_PER_WORD = 6


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id and then by position, so the first occurrence of a
    passage is kept. Words are compared without normalization, and windows by 128-bit fingerprint.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans of
    word offsets, and the remaining ``text`` joined by single spaces. A null or empty text has no
    words, and nothing is removed from a text shorter than the window. See :mod:`trackfeed.llm` for
    other edge cases.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    period = max(
        p for p in DIFFERENCE_COVERS if p == 1 or window - p + 1 >= _MIN_ANCHOR_WORDS
    )
    window_params = {"window": window, "period": period}
    texts = prepare_texts(docs)

    density = len(DIFFERENCE_COVERS[period]) / period
    num_buckets = bucket_count(
        texts, density * total_text_bytes(texts) / _BYTES_PER_WORD
    )
    sorted_texts = texts.sortWithinPartitions("doc_id")
    anchors = stored(
        find_duplicate_spans(
            sorted_texts, partial(_hash_anchors, **window_params), num_buckets
        )
    )

    anchor_count_df = anchors.selectExpr(
        "sum(aggregate(spans, 0L, (n, s) -> n + s.end - s.start))"
    )
    num_buckets = bucket_count(texts, (anchor_count_df.first()[0] or 0) / density)
    candidates = texts.join(anchors, "doc_id").sortWithinPartitions("doc_id")
    hash_windows = partial(_windows_around_anchors, **window_params)
    duplicates = stored(
        find_duplicate_spans(candidates, hash_windows, num_buckets, spare_first=True)
    )

    return texts.join(duplicates, "doc_id", "left").mapInArrow(
        partial(_remove_windows, window=window),
        f"doc_id long, n_words long, n_removed long, removed {SPANS_TYPE}, text string",
    )


def _hash_anchors(batches: Batches, window: int, period: int) -> Iterator[np.ndarray]:
    """Hash anchors at cover positions, using the longest width identical windows must share."""
    width = window - period + 1
    cover_mask = np.isin(np.arange(period), DIFFERENCE_COVERS[period])
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        positions = words.places()
        starts = np.flatnonzero(
            cover_mask[positions % period] & words.window_fits(width)
        )
        doc_ids = words.each(chunk["doc_id"].to_numpy())[starts]
        yield build_records(
            FINGERPRINT_DTYPE,
            words.window_hashes(starts, width),
            0,
            doc_ids,
            positions[starts],
        )


def _windows_around_anchors(
    batches: Batches, window: int, period: int
) -> Iterator[np.ndarray]:
    """Fingerprint every full window that contains a shared anchor."""
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        rows, span_starts, span_ends = flatten_spans(chunk["spans"])
        doc_offsets = words.bounds[rows]
        is_candidate = span_coverage_mask(
            doc_offsets + np.maximum(span_starts - period + 1, 0),
            doc_offsets + span_ends,
            len(words.codes),
        )
        starts = np.flatnonzero(is_candidate & words.window_fits(window))
        high, low = (words.window_hashes(starts, window, seed) for seed in (0, 1))
        doc_ids = words.each(chunk["doc_id"].to_numpy())[starts]
        yield build_records(
            FINGERPRINT_DTYPE, high, low, doc_ids, words.places()[starts]
        )


def _remove_windows(batches: Batches, window: int) -> Batches:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        rows, starts, ends = flatten_spans(chunk["spans"])
        ends += window - 1
        doc_offsets = words.bounds[rows]
        keep_mask = ~span_coverage_mask(
            doc_offsets + starts, doc_offsets + ends, len(words.codes)
        )
        output_offsets = sizes_to_offsets(keep_mask)[words.bounds]
        remaining_words = words.distinct.cast(pa.string()).take(words.codes[keep_mask])
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(output_offsets),
                "removed": build_span_lists(rows, starts, ends, chunk.num_rows),
                "text": pc.binary_join(
                    pa.ListArray.from_arrays(output_offsets, remaining_words), " "
                ),
            }
        )
