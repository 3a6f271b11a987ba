"""Word tokenization, sliding-window hashing and shingling for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from trackfeed.llm.arrays import sizes_to_offsets, is_run_start

SHINGLE_WORDS = 5

# Two odd multipliers with well-mixed bits, one for each independent hash.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)


class Words:
    """Flattened, dictionary-encoded words from a batch of texts, split on ASCII whitespace.

    ``codes`` gives each word's index in ``distinct``. Text i has ``counts[i]`` words, starting
    at offset ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.values.dictionary_encode()
        empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
        offsets = tokens.offsets.to_numpy()
        self.distinct = encoded.dictionary
        self.codes = np.delete(encoded.indices.to_numpy(), empty_indices)
        self.bounds = offsets - np.searchsorted(empty_indices, offsets)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> list[bytes]:
        """Return the distinct words as UTF-8 bytes."""
        return self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def each(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value once per word in that text."""
        return np.repeat(text_values, self.counts)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return np.arange(len(self.codes)) - self.each(self.bounds[:-1])

    def window_fits(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full ``width``-word window within their text."""
        return np.arange(width, len(self.codes) + width) <= self.each(self.bounds[1:])

    def window_hashes(
        self, starts: np.ndarray, width: int, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit hash of the ``width``-word window at each start position.

        Windows are truncated at the end of their text. Seeds 0 and 1 give independent hashes.
        """
        word_hashes = np.array(
            [xxhash.xxh3_64_intdigest(w, seed) for w in self.spellings()], np.uint64
        )
        # Zero-pad between texts so that windows never cross a text boundary.
        padded_indices = np.arange(len(self.codes)) + self.each(
            np.arange(len(self.counts)) * width
        )
        padded_hashes = np.zeros(
            len(self.codes) + (len(self.counts) + 1) * width, np.uint64
        )
        padded_hashes[padded_indices] = word_hashes[self.codes]
        hashes = padded_hashes[:-width].copy()
        for offset in range(1, width):
            hashes *= np.uint64(_HASH_MULTIPLIERS[seed])
            hashes += padded_hashes[offset : offset - width]
        return hashes[padded_indices[starts]]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each text's :func:`shingles` as a flat array plus offsets."""
    words = Words(pc.ascii_lower(texts))
    starts = words.window_fits(width)
    starts[words.bounds[:-1][words.counts > 0]] = True
    hashes = words.window_hashes(starts, width)
    offsets = sizes_to_offsets(starts)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = is_run_start(hashes)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles of the ASCII-lowercased text.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
