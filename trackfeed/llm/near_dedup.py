"""Near-duplicate clustering using an exact Jaccard similarity join with prefix filtering.

Tokens are word shingles, sorted from rare to frequent. Two similar sets must share a token in
their prefixes. A frequent token would generate many false-positive candidates, so frequent tokens
are indexed only in combinations of two or three, and the prefix is extended to compensate. See
Wang et al., "Local Similarity Search for Unstructured Text" (2016).

Clusters are built without enumerating all pairs. Sets that share a signature are first verified
against one pivot, which connects most of a near-duplicate cluster. Only sets left outside their
pivot's largest component are then compared with all its other candidates, block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm.arrays import Batches, is_run_start, iter_rows
from trackfeed.llm.corpus import stored, stored_meanwhile, prepare_texts
from trackfeed.llm.parcels import bucket_by_hash, in_loads, build_records
from trackfeed.llm.shingle_order import build_ordered_shingle_sets
from trackfeed.llm.verification import (
    BLOCK_TOKENS,
    verified_links,
    verify_candidate_pairs,
)
from trackfeed.llm.words import SHINGLE_WORDS
from trackfeed.operators.graphs import connected_components
from trackfeed.operators.joins import salted_join

CLASS_LIMITS = (32, 4096)

_POSTING_DTYPE = np.dtype(
    [
        ("signature", "<i8"),
        ("doc_id", "<i8"),
        ("size", "<i8"),
        ("room", "<i8"),
        ("rarity", "<f4"),
    ]
)


def near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in its connected component) and ``component_size``. Shingles are compared by 64-bit hash. A text
    with fewer words than a shingle yields one shingle; a null, empty or blank text yields none and
    matches nothing. See :mod:`trackfeed.llm` for other edge cases.

    Shingles with a document frequency up to ``class_limits[0]`` are indexed individually, those up
    to the next limit in pairs, and so on. ``block_tokens`` limits how much data a task verifies at
    once. Neither setting affects the result.
    """
    similarity = _as_fraction(threshold)
    class_limits = sorted(class_limits)
    sets = build_ordered_shingle_sets(
        prepare_texts(docs), shingle_words, class_limits, similarity
    )
    with stored_meanwhile(sets) as sets, stored_meanwhile(
        _deduplicate_sets(sets)
    ) as distinct_sets:
        roots = _components(distinct_sets, similarity, class_limits, block_tokens)
        return stored(_propagate_components(sets, distinct_sets, roots))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    class_limits: Sequence[int] = CLASS_LIMITS,
    block_tokens: int = BLOCK_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives and a document-to-representative mapping.

    Similarity is defined as in :func:`near_duplicate_groups`. Documents with identical sets are
    represented by their smallest id, so exact duplicates add no pairs. Each pair has ``doc_id``, a
    greater ``other_id`` and ``jaccard``. The mapping has each document's ``doc_id`` and
    ``representative``. Distinct near duplicates still produce a quadratic number of pairs, so
    prefer :func:`near_duplicate_groups` when only the clusters are needed.
    """
    similarity = _as_fraction(threshold)
    class_limits = sorted(class_limits)
    sets = build_ordered_shingle_sets(
        prepare_texts(docs), shingle_words, class_limits, similarity
    )
    with stored_meanwhile(sets) as sets, stored_meanwhile(
        _deduplicate_sets(sets)
    ) as distinct_sets:
        candidates = stored(
            _generate_candidates(distinct_sets, similarity, class_limits)
        )
        representatives = distinct_sets.selectExpr("digest", "doc_id AS leader")
        membership = salted_join(
            sets.select("doc_id", "digest"), representatives, ["digest"], "left"
        )
        return (
            verify_candidate_pairs(candidates, distinct_sets, similarity, block_tokens),
            stored(
                membership.selectExpr(
                    "doc_id", "coalesce(leader, doc_id) AS representative"
                )
            ),
        )


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    """Deduplicate matchable sets by digest, keeping the smallest ``doc_id`` and counting ``copies``."""
    matchable = sets.filter("digest IS NOT NULL")
    representatives = matchable.groupBy("digest").agg(
        F.expr("min(doc_id) doc_id"), F.expr("count(*) copies")
    )
    return matchable.join(representatives.drop("digest"), "doc_id")


def _propagate_components(
    sets: DataFrame, distinct_sets: DataFrame, roots: DataFrame
) -> DataFrame:
    """Propagate component ids and sizes from the deduplicated sets to all documents."""
    set_components = _with_components(
        distinct_sets.select("doc_id", "digest", "copies"), roots
    )
    component_sizes = set_components.groupBy("component").agg(
        F.sum("copies").alias("members")
    )
    set_components = salted_join(
        set_components.select("digest", "component"), component_sizes, ["component"]
    )
    matchable = sets.filter("digest IS NOT NULL").select("doc_id", "size", "digest")
    singletons = sets.filter("digest IS NULL").selectExpr(
        "doc_id", "size", "doc_id AS component", "1L"
    )
    return (
        salted_join(matchable, set_components, ["digest"])
        .select("doc_id", "size", "component", "members")
        .union(singletons)
        .toDF("doc_id", "n_shingles", "component_id", "component_size")
    )


def _components(
    sets: DataFrame,
    similarity: Fraction,
    class_limits: Sequence[int],
    block_tokens: int,
) -> DataFrame:
    """Return the component ``root`` of each distinct set (``node``) connected to a smaller id."""
    verify = partial(
        verified_links, sets=sets, similarity=similarity, block_tokens=block_tokens
    )
    candidates = stored(_generate_candidates(sets, similarity, class_limits))
    pivot_candidates = candidates.selectExpr(
        "*", "doc_id AS component", "doc_id = pivot AS probes"
    )
    roots = connected_components(verify(pivot_candidates))

    non_pivots = stored(_with_components(candidates.filter("doc_id <> pivot"), roots))
    component_weights = non_pivots.groupBy("pivot", "component").agg(
        F.sum("size").alias("weight")
    )
    largest_components = component_weights.groupBy("pivot").agg(
        F.expr("max(struct(weight, component)).component main")
    )
    non_pivots = salted_join(non_pivots, largest_components, ["pivot"]).selectExpr(
        "*", "component <> main AS probes"
    )
    extra_edges = verify(stored(non_pivots.drop("main")))
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _with_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component"), "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _generate_candidates(
    sets: DataFrame, similarity: Fraction, class_limits: Sequence[int]
) -> DataFrame:
    """Return (``pivot``, ``doc_id``, ``size``) rows such that any two similar sets share a pivot.

    ``room`` is an upper bound on a set's overlap with another set, given the first signature they
    share. In a similar pair, the smaller set's bound must allow a match with a set of its own size.
    A signature is kept only if it has such a set, and the one whose tokens are most frequent
    becomes its pivot.
    """
    postings = stored(
        sets.select(
            "doc_id", "size", "copies", "rarity", "tokens", "levels"
        ).mapInArrow(
            partial(_build_postings, similarity=similarity, class_limits=class_limits),
            "signature long, doc_id long, size long, room long, rarity float",
        )
    )
    numerator, denominator = (similarity / (1 + similarity)).as_integer_ratio()
    is_pivot_eligible = F.expr(f"room * {denominator} >= 2 * size * {numerator}")
    signatures = postings.groupBy("signature").agg(
        F.count("*").alias("holders"),
        F.min(F.when(is_pivot_eligible, F.struct("rarity", "doc_id")))["doc_id"].alias(
            "pivot"
        ),
        F.min(F.when(is_pivot_eligible, F.col("size"))).alias("smallest"),
    )
    shared_signatures = signatures.filter("holders > 1 AND pivot IS NOT NULL")
    return (
        salted_join(postings.drop("rarity"), shared_signatures, ["signature"])
        .filter(f"room * {denominator} >= (size + smallest) * {numerator}")
        .select("pivot", "doc_id", "size")
        .distinct()
    )


def _build_postings(
    batches: Batches, similarity: Fraction, class_limits: Sequence[int]
) -> Batches:
    def iter_set_postings() -> Iterator[np.ndarray]:
        for doc_id, size, copies, rarity, tokens, levels in iter_rows(batches):
            tokens, levels = np.frombuffer(tokens, np.uint64), np.frombuffer(
                levels, np.uint8
            )
            # Skip tokens found only in this set and its exact duplicates: they yield no candidates.
            num_exclusive = np.searchsorted(
                levels, min(copies, class_limits[0]), "right"
            )
            min_overlap = math.ceil(similarity * size)
            # Pairs match in the size tier of the smaller set, which has at least ``min_overlap`` tokens.
            tiers = range(min_overlap.bit_length() - 1, size.bit_length())
            cell_counts = {
                _cells_per_class(2**tier, similarity, len(class_limits))
                for tier in tiers
            }
            signature_groups = [
                _compute_signatures(
                    tokens[num_exclusive:],
                    levels[num_exclusive:],
                    class_limits[0],
                    min_overlap,
                    num_cells,
                )
                for num_cells in sorted(cell_counts)
            ]
            signatures, overlap_bounds = map(np.concatenate, zip(*signature_groups))
            order = np.lexsort([-overlap_bounds, signatures])
            best_indices = order[is_run_start(signatures[order])]
            yield build_records(
                _POSTING_DTYPE,
                signatures[best_indices],
                doc_id,
                size,
                overlap_bounds[best_indices],
                rarity,
            )

    for postings in in_loads(iter_set_postings(), 2**17):
        yield pa.record_batch(
            {name: postings[name].copy() for name in _POSTING_DTYPE.names}
        )


def _cells_per_class(size: int, similarity: Fraction, num_frequent_classes: int) -> int:
    """Return the number of hash cells per frequent token class, for sets of at least ``size``.

    Tokens are combined only within a cell, which keeps the number of combinations proportional to
    the set size. A cell of class k can hold k - 1 shared tokens without producing a shared
    signature, so the total over all cells must stay below the minimum overlap of two similar sets.
    With 0 cells, every token is indexed individually.
    """
    min_overlap = math.ceil(2 * size * similarity / (1 + similarity))
    return (min_overlap - 1) // sum(range(num_frequent_classes + 1))


def _compute_signatures(
    tokens: np.ndarray,
    levels: np.ndarray,
    rare_limit: int,
    min_overlap: int,
    num_cells: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token-combination signatures of a set's extended prefix and their overlap bounds.

    Another set that shares no k-combination with a cell of n tokens is missing at least n - k + 1
    of them. The prefix ends once it would be missing too many to share ``min_overlap`` tokens.
    """
    arities = np.maximum(levels.astype(int) - rare_limit, 0) * (num_cells > 0) + 1
    positions = np.arange(len(tokens))
    cell_start = np.maximum.accumulate(
        positions * is_run_start(arities, bucket_by_hash(tokens, num_cells))
    )
    ends_combination = positions - cell_start >= arities - 1
    end_positions = np.flatnonzero(ends_combination)[
        : max(0, len(tokens) - min_overlap + 1)
    ]
    overlap_bounds = len(tokens) - np.arange(len(end_positions))

    num_singles = int(np.count_nonzero(arities[end_positions] == 1))
    combined_signatures, combined_bounds = [], []
    for end, bound in zip(
        end_positions[num_singles:].tolist(), overlap_bounds[num_singles:].tolist()
    ):
        *preceding, token = tokens[cell_start[end] : end + 1].tolist()
        hash_sums = [
            sum(subset, token) % 2**64
            for subset in combinations(preceding, arities[end] - 1)
        ]
        combined_signatures += hash_sums
        combined_bounds += [bound] * len(hash_sums)
    return (
        np.concatenate(
            [tokens[:num_singles], np.array(combined_signatures, np.uint64)]
        ).view(np.int64),
        np.concatenate(
            [overlap_bounds[:num_singles], np.array(combined_bounds, np.int64)]
        ),
    )
