"""Interpolated modified Kneser-Ney smoothing for one shard of n-gram counts.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Each n-gram is packed into one integer key whose bit fields are the model ID, the context tokens
from most recent to earliest, and the predicted token. A shard holds all of a model's n-grams with
the same most recent context token, so it can compute every order above unigrams independently.
"""

from __future__ import annotations

import numpy as np

from trackfeed.llm.arrays import run_starts

CountTable = tuple[np.ndarray, np.ndarray]

_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


def encode_ngram_keys(
    model_ids: np.ndarray, ngrams: np.ndarray, bits: int
) -> np.ndarray:
    """Pack each row of tokens into an integer key, using ``bits`` bits per token."""
    keys = model_ids.astype(np.int64)
    for column in (*reversed(range(ngrams.shape[1] - 1)), -1):
        keys = keys << bits | ngrams[:, column]
    return keys


def lower_order_keys(keys: np.ndarray, bits: int) -> np.ndarray:
    """Drop the earliest context token from each n-gram key."""
    return keys >> 2 * bits << bits | keys & (2**bits - 1)


def sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> CountTable:
    """Return the sorted distinct keys and the total count for each."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def build_count_tables(
    highest_order_counts: CountTable, order: int, bits: int
) -> list[CountTable]:
    """Build one count table per order, ascending, with continuation counts for the lower orders."""
    tables = [highest_order_counts]
    for _ in range(order - 1):
        tables.insert(
            0, np.unique(lower_order_keys(tables[0][0], bits), return_counts=True)
        )
    return tables


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for n-grams with counts of 1, 2 and 3 or more.

    The last axis of ``counts_of_counts`` holds the number of n-grams with counts 1 to 4. Falls back
    to fixed discounts when there are too few n-grams for an estimate.
    """
    frequencies = counts_of_counts.astype(float)
    counts = np.arange(1, 4)
    with np.errstate(all="ignore"):
        scale = frequencies[..., :1] / (
            frequencies[..., :1] + 2 * frequencies[..., 1:2]
        )
        discounts = (
            counts - (counts + 1) * scale * frequencies[..., 1:] / frequencies[..., :-1]
        )
    is_valid = ((discounts > 0) & (discounts < counts)).all(axis=-1, keepdims=True)
    return np.where(is_valid, discounts, _FALLBACK_DISCOUNTS)


def unigram_probabilities(counts: np.ndarray) -> np.ndarray:
    """Interpolate continuation ``counts`` with the uniform distribution, per model and token."""
    discounts = estimate_discounts(
        np.stack([(counts == n).sum(axis=1) for n in range(1, 5)], axis=1)
    )
    token_discounts = np.take_along_axis(
        np.pad(discounts, ((0, 0), (1, 0))), np.minimum(counts, 3), axis=1
    )
    discounted_probs = (counts - token_discounts) / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return (
        discounted_probs
        + (1 - discounted_probs.sum(axis=1, keepdims=True)) / counts.shape[1]
    )


class ShardModel:
    """Smoothed probabilities for the seen and unseen n-grams of one shard.

    ``discounts`` has one row per model and one entry per order, starting with bigrams.
    """

    def __init__(
        self, counts: CountTable, unigrams: np.ndarray, discounts: np.ndarray, bits: int
    ):
        self._unigrams = unigrams
        self._bits = bits
        self._orders = []
        tables = build_count_tables(counts, discounts.shape[1] + 1, bits)
        for order, (keys, ngram_counts) in enumerate(tables[1:], start=2):
            ngram_discounts = discounts[
                keys >> order * bits, order - 2, np.minimum(ngram_counts, 3) - 1
            ]
            starts = run_starts(keys >> bits)
            context_totals = np.add.reduceat(ngram_counts, starts)
            discounted_probs = (ngram_counts - ngram_discounts) / context_totals.repeat(
                np.diff(starts, append=len(keys))
            )
            backoff_weights = np.add.reduceat(ngram_discounts, starts) / context_totals
            self._orders.append(
                ((keys, discounted_probs), (keys[starts] >> bits, backoff_weights))
            )

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its context."""
        bits = self._bits
        probs = np.zeros(len(keys))
        weights = np.ones(len(keys))
        for prob_table, backoff_table in reversed(self._orders):
            probs += weights * _lookup(prob_table, keys, 0.0)
            weights *= _lookup(backoff_table, keys >> bits, 1.0)
            keys = lower_order_keys(keys, bits)
        return probs + weights * self._unigrams[keys >> bits, keys & (2**bits - 1)]


def _lookup(
    table: CountTable, wanted: np.ndarray, default: float
) -> np.ndarray | float:
    keys, values = table
    if not len(keys):
        return default
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[indices] == wanted, values[indices], default)
