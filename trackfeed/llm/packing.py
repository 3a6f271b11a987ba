"""Sequence packing for document pieces, using best-fit decreasing and swap-based local search.

Pieces are hash-partitioned into groups of bounded size, which are packed independently. Best-fit
decreasing gives the initial solution. Local search then swaps pieces between underfull sequences
while the sum of squared loads increases, which moves tokens from the emptiest sequences to fuller
ones. See Loh, Golden and Wasil, "Solving the one-dimensional bin packing problem with a weight
annealing heuristic" (2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm.arrays import sizes_to_offsets, is_run_start
from trackfeed.llm.corpus import stored

GROUP_PIECES = 10_000


def pack_pieces(
    pieces: DataFrame, max_tokens: int, group_pieces: int = GROUP_PIECES
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    ``pieces`` comes from :func:`trackfeed.llm.token_ids.tokenize_documents`, which handles
    edge-case documents. It must have ``doc_id``, ``piece`` and a ``length`` from 1 to
    ``max_tokens``; other columns are passed through. Ties in length are broken by id, so the result
    is deterministic. Each group of about ``group_pieces`` pieces adds one partially filled sequence.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"))
    num_groups = max(1, math.ceil(pieces.count() / group_pieces))
    group_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_groups)).alias("group")
    lengths = pieces.select(group_id, "doc_id", "piece", "length")
    assignments = lengths.groupBy("group").applyInArrow(
        lambda table: _pack_group(table, max_tokens, num_groups),
        "doc_id long, piece int, sequence_id long, offset long",
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated token ``ids``, ``doc_ids`` and ``offsets`` of each ``sequence_id``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (whole, ids) -> concat(whole, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pack_group(pieces: pa.Table, capacity: int, num_groups: int) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
    lengths = pieces["length"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    bins = improve_by_swaps(lengths, best_fit_decreasing(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    prefix_sums = sizes_to_offsets(lengths[order])[:-1]
    offsets = prefix_sums - np.maximum.accumulate(
        prefix_sums * is_run_start(bins[order])
    )
    sequence_ids = bins[order] * num_groups + pieces["group"][0].as_py()
    piece_keys = pieces.select(["doc_id", "piece"]).take(order)
    return piece_keys.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, placing items longest first into the tightest bin that fits."""
    bins = np.empty(len(lengths), np.int64)
    open_bins = []
    num_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Swap items between bins until no swap helps or the bin count reaches its lower bound.

    Underfull bins are visited in ascending order of load. Each swap moves one or two items out of
    the bin, optionally in exchange for one shorter item, and is chosen to maximise the increase in
    the sum of squared loads.
    """
    bins = bins.copy()
    bin_loads = np.bincount(bins, lengths).astype(np.int64)
    min_bins = bin_count_lower_bound(lengths, capacity)
    improved = True
    while improved:
        improved = False
        movable = np.flatnonzero(bin_loads[bins] < capacity)
        underfull = np.unique(bins[movable])
        for source_bin in underfull[
            np.argsort(bin_loads[underfull], kind="stable")
        ].tolist():
            if np.count_nonzero(bin_loads) <= min_bins:
                return bins
            while swap := _find_best_swap(
                source_bin, movable, lengths, bins, bin_loads, capacity
            ):
                for item, target_bin in swap:
                    bin_loads[bins[item]] -= lengths[item]
                    bin_loads[target_bin] += lengths[item]
                    bins[item] = target_bin
                movable = movable[bin_loads[bins[movable]] < capacity]
                improved = True
    return bins


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound, which accounts for capacity that no item can use."""
    sorted_lengths = np.sort(lengths)
    prefix_sums = sizes_to_offsets(sorted_lengths)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    small_ends = np.searchsorted(sorted_lengths, thresholds)
    large_starts = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    bounds = (
        len(lengths)
        - large_starts
        + np.ceil((prefix_sums[large_starts] - prefix_sums[small_ends]) / capacity)
    )
    return int(bounds.max())


def _find_best_swap(
    source_bin: int,
    movable: np.ndarray,
    lengths: np.ndarray,
    bins: np.ndarray,
    bin_loads: np.ndarray,
    capacity: int,
) -> list[tuple[int, int]]:
    """Return the best swap as (item, new bin) moves, or [] if none raises the sum of squared loads."""
    if not 0 < bin_loads[source_bin] < capacity:
        return []
    in_source_bin = bins[movable] == source_bin
    source_items = movable[in_source_bin]
    other_items = movable[~in_source_bin]
    if not len(other_items):
        return []
    candidates = _swap_candidates(source_items, lengths)
    sizes = np.array(sorted(candidates))
    # Evaluate each other item twice: as a swap partner, and as a one-way move into its bin.
    target_bins = np.tile(bins[other_items], 2)
    incoming_sizes = np.concatenate(
        [lengths[other_items], np.zeros(len(other_items), np.int64)]
    )
    largest_fitting_size = np.repeat(sizes, np.diff(sizes, append=capacity + 1))
    outgoing_sizes = largest_fitting_size[
        capacity - bin_loads[target_bins] + incoming_sizes
    ]
    load_deltas = np.maximum(outgoing_sizes - incoming_sizes, 0)
    gains = load_deltas * (bin_loads[target_bins] - bin_loads[source_bin] + load_deltas)
    best = gains.argmax()
    if gains[best] <= 0:
        return []
    incoming_moves = [(other_items[best], source_bin)] if incoming_sizes[best] else []
    return [
        (item, target_bins[best]) for item in candidates[outgoing_sizes[best]]
    ] + incoming_moves


def _swap_candidates(
    items: np.ndarray, lengths: np.ndarray
) -> dict[int, tuple[int, ...]]:
    """Map each total length achievable with up to two items to one subset with that total."""
    by_length = sorted(zip(lengths[items].tolist(), items.tolist()))
    # Keep at most two items per length, since a third adds no new total.
    pruned = [
        entry
        for i, entry in enumerate(by_length)
        if i < 2 or by_length[i - 2][0] < entry[0]
    ]
    pairs = {
        len_a + len_b: (item_a, item_b)
        for (len_a, item_a), (len_b, item_b) in combinations(pruned, 2)
    }
    return {0: (), **pairs, **{length: (item,) for length, item in pruned}}
