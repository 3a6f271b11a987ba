"""Grouping and finding 64-bit hashes inside a task.

Hashes are evenly spread already, so their leading bits can serve as places in an array. That
settles most of them in a few passes; pandas takes those that meet another hash in their place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_COLLISION = -2


def _slot_indices(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each hash's number in the order of first use, and the row of each first use."""
    bits = len(hashes).bit_length() + 1
    rows = np.arange(len(hashes), dtype=np.int32)
    places = _slot_indices(hashes, bits)
    holders = np.full(2**bits, len(hashes), np.int32)
    np.minimum.at(holders, places, rows)
    first_use = holders.take(places)
    displaced = np.flatnonzero(hashes.take(first_use) != hashes)
    which, others = pd.factorize(hashes.take(displaced))
    earliest = np.full(len(others), len(hashes))
    np.minimum.at(earliest, which, displaced)
    first_use[displaced] = earliest.take(which)
    firsts = np.flatnonzero(first_use == rows)
    numbers = np.empty(len(hashes), np.int32)
    numbers[firsts] = rows[: len(firsts)]
    return numbers.take(first_use), firsts


class HashIndex:
    """The rows of some distinct hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._hashes = hashes
        self._bits = len(hashes).bit_length() + 2
        places = _slot_indices(hashes, self._bits)
        rows = np.arange(len(hashes), dtype=np.int32)
        self._holders = np.full(2**self._bits, -1, np.int32)
        self._holders[places] = rows
        self._holders[places[self._holders.take(places) != rows]] = _COLLISION
        sharing = np.flatnonzero(self._holders.take(places) == _COLLISION)
        self._sharing = pd.Index(hashes.take(sharing))
        self._sharing_rows = np.append(sharing, -1)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The row of each ``wanted`` hash, or -1."""
        rows = self._holders.take(_slot_indices(wanted, self._bits))
        if not len(self._hashes):
            return rows
        unsure = np.flatnonzero(rows == _COLLISION)
        rows[unsure] = self._sharing_rows.take(
            self._sharing.get_indexer(wanted.take(unsure))
        )
        return (rows + 1) * (self._hashes.take(rows) == wanted) - 1
