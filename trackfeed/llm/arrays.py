"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 3 * 2**20


def iter_chunks(
    batches: Batches, column: str = "text", size: int = CHUNK_BYTES
) -> Batches:
    """The same rows in slices that hold about ``size`` bytes of ``column``, to bound memory."""
    for batch in batches:
        if batch.num_rows:
            filled = np.cumsum(
                pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
            )
            for start, end in pairwise([*run_starts(filled // size), batch.num_rows]):
                yield batch.slice(start, end - start)


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """The rows of the batches as tuples of Python values."""
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the row before it."""
    opens = np.ones(len(columns[0]), bool)
    opens[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return opens


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    return np.flatnonzero(is_run_start(*columns))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The n + 1 offsets at which n consecutive lists of these sizes start and end."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ngram_columns(
    tokens: np.ndarray, counts: np.ndarray, order: int, start: int, end: int
) -> list[np.ndarray]:
    """The n-grams up to each token and ``end`` of lists of ``counts`` tokens, farthest first."""
    bounds = sizes_to_offsets(counts)
    columns = [np.insert(tokens, bounds[1:], end)]
    for _ in range(order - 1):
        columns.insert(0, np.roll(columns[0], 1))
        columns[0][bounds[:-1] + np.arange(len(counts))] = start
    return columns


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each of ``length`` places lies in one of the half-open spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel()
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=length)
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, start and end of every span in a column of span lists."""
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return pc.list_parent_indices(spans).to_numpy(), starts, ends


def build_span_lists(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, count: int
) -> pa.ListArray:
    """A column of ``count`` span lists, in which spans that overlap or touch are merged."""
    base = rows.astype(np.int64) << 32
    starts, ends = merge_spans(base + starts, base + ends)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    offsets = np.searchsorted(starts >> 32, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, spans)
