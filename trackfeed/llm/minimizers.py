"""Minimizer anchors for matching identical text spans regardless of their position.

A window's anchor is its minimizer: the fixed-width substring with the smallest hash. See Schleimer,
Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Adjacent
windows usually share a minimizer, so there are far fewer anchors than bytes.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm.arrays import Batches, sizes_to_offsets, iter_chunks

_ANCHOR_BYTES = 64
_CACHE_SIZED_BYTES = 2**16


def compute_anchors(segments: DataFrame, window: int) -> DataFrame:
    """Return the anchors of all windows in each ``block``, keyed by ``doc_id`` and ``origin``.

    The anchor at offset ``place`` is shared by the windows starting in [``first``, ``end``).
    ``anchor`` is its hash. ``lead_in`` is the hash of the preceding bytes, starting at
    ``first`` - 1, or 0 at the start of a block.
    """
    return segments.filter(F.length("block") >= window).mapInArrow(
        partial(_find_anchors, window=window),
        "doc_id long, origin int, first int, end int, place int, anchor long, lead_in long",
    )


def _find_anchors(batches: Batches, window: int) -> Batches:
    width = min(_ANCHOR_BYTES, 2 ** max(0, window.bit_length() - 2))
    for chunk in iter_chunks(batches, "block"):
        subchunks = iter_chunks([chunk], "block", _CACHE_SIZED_BYTES)
        yield pa.concat_batches(
            [_compute_batch_anchors(subchunk, window, width) for subchunk in subchunks]
        )


def _compute_batch_anchors(
    segments: pa.RecordBatch, window: int, width: int
) -> pa.RecordBatch:
    blocks = segments["block"].to_pylist()
    data = b"".join(blocks)
    block_offsets = sizes_to_offsets([len(block) for block in blocks])
    min_positions = _minimizer_positions(data, window, width)
    range_starts = np.union1d(
        np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1, block_offsets[:-1]
    )
    row_indices = np.searchsorted(block_offsets, range_starts, "right") - 1
    range_ends = np.minimum(
        np.append(range_starts[1:], len(min_positions)),
        block_offsets[row_indices + 1] - window + 1,
    )
    in_bounds = range_starts < range_ends
    row_indices = row_indices[in_bounds]
    range_starts = range_starts[in_bounds]
    range_ends = range_ends[in_bounds]
    anchor_starts = min_positions[range_starts].astype(np.int64)
    block_starts = block_offsets[row_indices]

    def hash_slices(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        slices = (
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, slices), np.uint64).view(
            np.int64
        )

    return pa.record_batch(
        {
            "doc_id": segments["doc_id"].to_numpy()[row_indices],
            "origin": segments["origin"].to_numpy()[row_indices],
            "first": (range_starts - block_starts).astype(np.int32),
            "end": (range_ends - block_starts).astype(np.int32),
            "place": (anchor_starts - block_starts).astype(np.int32),
            "anchor": hash_slices(anchor_starts, anchor_starts + width),
            "lead_in": np.where(
                range_starts > block_starts,
                hash_slices(range_starts - 1, anchor_starts),
                0,
            ),
        }
    )


def _minimizer_positions(data: bytes, window: int, width: int) -> np.ndarray:
    """Return the offset of the leftmost minimizer in each sliding window of ``window`` bytes.

    Minimizers are ``width`` bytes long, which must be a power of two. Both the hashes and the
    sliding minimum are computed by repeatedly doubling the span they cover.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    for step in (2**power for power in range(width.bit_length() - 1)):
        mixed = hashes[:-step] * np.uint32(0x9E3779B1 + 2 * step)
        hashes = (mixed ^ (mixed >> np.uint32(15))) + hashes[step:]
    min_keys = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    span, num_candidates = 1, window - width + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return min_keys.astype(np.uint32)
