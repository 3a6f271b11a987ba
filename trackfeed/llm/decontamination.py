"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item fully contained in a long document has near-zero Jaccard similarity with it, so no
single sketch size works for all documents. As in Zhu et al., "LSH Ensemble" (2016), documents and
items are partitioned by shingle set size, and the sketch size for each pair of partitions is
derived from their size bounds. The sketches use one-permutation MinHash (Li, Owen and Zhang,
2012): the hash range is split into bins, and each bin keeps its minimum hash. Sorting a
document's hashes once therefore yields its sketches of every size.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackfeed.llm.arrays import Batches, iter_chunks
from trackfeed.llm.corpus import stored, total_text_bytes, prepare_texts
from trackfeed.llm.words import SHINGLE_WORDS, shingle_sets, shingles

BLOCK_BYTES = 16 * 2**20

_HASH_BITS = 64
_SIZE_CLASSES = 32
_MATCH_TYPE = pa.struct(
    {"doc_id": pa.int64(), "item_id": pa.int64(), "containment": pa.float64()}
)

# Index of the items in one size class: their sorted hashes, the gap and item index of each hash,
# and a bin width for each document size class.
_Partition = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def detect_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return ``contaminated``, the matching ``item_ids`` and max ``containment`` per ``doc_id``.

    A clean document has empty ``item_ids`` and a null containment. See
    :func:`find_contained_items` for the ``options`` and edge cases.
    """
    matches = find_contained_items(docs, benchmark, **options)
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    annotated_docs = prepare_texts(docs).join(matches_by_doc, "doc_id", "left")
    return annotated_docs.selectExpr(
        "doc_id",
        "containment IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "containment",
    )


def find_contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = SHINGLE_WORDS,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    Containment is the exact fraction of the item's shingles found in the document, so there are no
    false positives. The probability of missing a true match is at most ``miss_rate``.

    ``benchmark`` has ``item_id`` and ``text``. It is broadcast in blocks of about ``block_bytes``.
    Each block takes one pass over the documents, which are never shuffled. Items and documents
    without words match nothing, and an item shorter than a shingle only matches a document made
    of exactly those words. Items with a null ID are still searched for, and duplicate items are
    searched for once. See :mod:`trackfeed.llm` for other document edge cases.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
    min_containment = Fraction(threshold).limit_denominator(10**6)
    texts = prepare_texts(docs)
    items = benchmark.selectExpr(
        "bigint(item_id)", "coalesce(string(text), '') AS text"
    ).distinct()
    num_blocks = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    block_matches = []
    for block in range(num_blocks):
        block_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        partitions = _build_index_partitions(
            block_items["text"].combine_chunks(),
            shingle_words,
            min_containment,
            miss_rate,
        )
        index = docs.sparkSession.sparkContext.broadcast(
            (
                block_items["item_id"].to_pylist(),
                block_items["text"].cast(pa.binary()).to_pylist(),
                partitions,
            )
        )
        search = partial(
            _search_index, index=index, width=shingle_words, share=min_containment
        )
        block_matches.append(
            stored(texts.mapInArrow(search, from_arrow_schema(pa.schema(_MATCH_TYPE))))
        )
        index.unpersist()
    return reduce(DataFrame.unionByName, block_matches)


def sketch_bits(size: int, overlap: int, miss_rate: float) -> int:
    """Return log2 of the fewest bins that detect ``overlap`` shared shingles within ``miss_rate``.

    Two sketches match in a bin if a shared shingle has that bin's minimum hash over the union of
    both sets, which contains at most ``size`` shingles.
    """
    for bits in range(1, _HASH_BITS):
        shingles_per_bin = size / 2**bits
        prob_bin_minimum = -math.expm1(-shingles_per_bin) / shingles_per_bin
        if (1 - prob_bin_minimum) ** overlap <= miss_rate:
            return bits
    return _HASH_BITS


def _hash_gaps(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the gap of each sorted hash: its XOR with the previous hash in the same set.

    A hash is the minimum of its bin if its gap is at least the bin width.
    """
    gaps = hashes ^ np.roll(hashes, 1)
    gaps[offsets[offsets < len(hashes)]] = 2**_HASH_BITS - 1
    return gaps


def _size_classes(offsets: np.ndarray) -> np.ndarray:
    """Return the size class c of each set, where 2 ** (c - 1) <= size < 2 ** c."""
    return np.frexp(np.diff(offsets))[1]


def _build_index_partitions(
    texts: pa.Array, width: int, share: Fraction, miss_rate: float
) -> list[_Partition]:
    hashes, offsets = shingle_sets(texts, width)
    gaps = _hash_gaps(hashes, offsets)
    item_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    size_classes = _size_classes(offsets)[item_indices]
    partitions = []
    for size_class in np.unique(size_classes).tolist():
        indices = np.flatnonzero(size_classes == size_class)
        indices = indices[np.argsort(hashes[indices])]
        min_overlap = math.ceil(share * 2 ** (size_class - 1))
        bits = (
            sketch_bits(2**c + 2**size_class, min_overlap, miss_rate)
            for c in range(_SIZE_CLASSES)
        )
        bin_widths = np.array([2 ** (_HASH_BITS - b) for b in bits], np.uint64)
        partitions.append(
            (hashes[indices], gaps[indices], item_indices[indices], bin_widths)
        )
    return partitions


def _find_candidates(
    texts: pa.Array, partitions: list[_Partition], width: int
) -> dict[int, set[int]]:
    """Map each text's row index to the items whose sketch matches its own in at least one bin."""
    hashes, offsets = shingle_sets(texts, width)
    gaps = _hash_gaps(hashes, offsets)
    sizes = np.diff(offsets)
    size_classes = _size_classes(offsets)
    candidates = defaultdict(set)
    for item_hashes, item_gaps, item_indices, bin_widths in partitions:
        bin_width = bin_widths[size_classes]
        sketch = np.flatnonzero(gaps >= np.repeat(bin_width, sizes))
        starts = np.searchsorted(item_hashes, hashes[sketch])
        is_match = item_hashes.take(starts, mode="clip") == hashes[sketch]
        ends = np.searchsorted(item_hashes, hashes[sketch[is_match]], "right")
        rows = np.searchsorted(offsets, sketch[is_match], "right") - 1
        for row, start, end in zip(
            rows.tolist(), starts[is_match].tolist(), ends.tolist()
        ):
            candidates[row].update(
                item_indices[start:end][item_gaps[start:end] >= bin_width[row]].tolist()
            )
    return candidates


def _search_index(
    batches: Batches, index: Broadcast, width: int, share: Fraction
) -> Batches:
    item_ids, item_texts, partitions = index.value
    for chunk in iter_chunks(batches):
        doc_ids, matches = chunk["doc_id"].to_numpy(), []
        for row, candidates in _find_candidates(
            chunk["text"], partitions, width
        ).items():
            doc_shingles = shingles(chunk["text"][row].as_buffer().to_pybytes(), width)
            for item_index in candidates:
                item_shingles = shingles(item_texts[item_index], width)
                containment = Fraction(
                    len(item_shingles & doc_shingles), len(item_shingles)
                )
                if containment >= share:
                    matches.append(
                        (doc_ids[row], item_ids[item_index], float(containment))
                    )
        yield pa.RecordBatch.from_struct_array(pa.array(matches, _MATCH_TYPE))
