"""Find and remove maximal repeats in a corpus using a partitioned enhanced suffix array.

Suffixes are partitioned by the anchor of their first ``min_bytes`` bytes. Suffixes with a common
prefix of that length have the same anchor, so tasks can sort and scan partitions independently.
Most partitions are pruned: if an anchor occurs once, or always follows the same bytes, no maximal
repeat can start there.

Two limits keep partitions small without changing which bytes count as repeated:

* Texts are split into overlapping segments.
* The suffixes of a skewed anchor (more than ``max_part`` occurrences) are compared only on their
  first ``min_bytes`` bytes, using 128-bit fingerprints that can be distributed across tasks.

Both limits can split a repeat, so listing the repeats themselves takes a second sort, without the
limits, of the texts that contain repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackfeed.llm.arrays import (
    Batches,
    iter_chunks,
    flatten_spans,
    iter_rows,
    build_span_lists,
)
from trackfeed.llm.corpus import split_into_byte_blocks, stored, prepare_texts
from trackfeed.llm.fingerprints import (
    FINGERPRINT_DTYPE,
    SPANS_TYPE,
    find_duplicate_spans,
)
from trackfeed.llm.interval_tree import (
    common_prefix_lengths,
    maximal_intervals,
    prefix_intervals,
)
from trackfeed.llm.minimizers import compute_anchors
from trackfeed.llm.parcels import bucket_count, in_loads, build_records
from trackfeed.operators.joins import salted_join

MIN_BYTES = 400
SEGMENT_BYTES = 8192
MAX_PART = 500

_SUFFIX_TYPE = pa.struct(
    {"doc_id": pa.int64(), "start": pa.int32(), "longest": pa.int32()}
)
_REPEAT_TYPE = pa.struct({"length": pa.int32(), "first": pa.int32(), "end": pa.int32()})
_TREE_TYPE = pa.struct(
    {"suffixes": pa.list_(_SUFFIX_TYPE), "repeats": pa.list_(_REPEAT_TYPE)}
)


class _Fragment(NamedTuple):
    """An anchor occurrence, to which the first ``suffixes`` suffixes of ``data`` are assigned."""

    doc_id: int
    start: int
    suffixes: int
    anchor_at: int
    before: bytes
    data: bytes

    def owns_suffix(self, lookback: int) -> bool:
        return 0 <= self.anchor_at - lookback < self.suffixes


def find_maximal_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    max_part: int = MAX_PART,
) -> DataFrame:
    """Find all repeats of at least ``min_bytes`` that cannot be extended in either direction.

    Returns one row per occurrence: ``repeat_id``, the repeat's ``length`` in UTF-8 bytes and number
    of ``occurrences``, ``doc_id`` and the byte offset ``start``. Occurrences may overlap but never
    cross document boundaries. See :mod:`trackfeed.llm` for edge cases.

    ``segment_bytes`` and ``max_part`` only limit the initial search for texts with repeats and do
    not affect the result. After that search, a single task holds the repeated text around all
    occurrences of an anchor.
    """
    deduplicated = remove_repeats(docs, min_bytes, segment_bytes, max_part)
    ids_with_repeats = stored(deduplicated.where("size(removed) > 0").select("doc_id"))
    texts = prepare_texts(docs).join(ids_with_repeats, "doc_id", "left_semi")
    fragments = _extract_fragments(
        texts, min_bytes, segment_bytes=2**31 - min_bytes, max_part=2**63 - 1
    )
    return (
        _build_interval_trees(fragments, min_bytes)
        .selectExpr("suffixes", "inline(repeats)")
        .selectExpr("length", "slice(suffixes, first + 1, end - first) AS members")
        .selectExpr("md5(to_json(struct(members[0], length))) AS repeat_id", "*")
        .selectExpr(
            "repeat_id", "length", "size(members) AS occurrences", "inline(members)"
        )
        .drop("longest")
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    max_part: int = MAX_PART,
) -> DataFrame:
    """Remove every occurrence reported by :func:`find_maximal_repeats`, including the first.

    Returns one row per document: ``doc_id``, ``n_bytes``, the ``removed`` spans of byte offsets,
    and the ``kept`` bytes, which are binary because a span may split a multi-byte character. A null
    or empty text has no bytes, and nothing is removed from a text shorter than ``min_bytes``. See
    :mod:`trackfeed.llm` for other edge cases.
    """
    texts = prepare_texts(docs)
    fragments = _extract_fragments(texts, min_bytes, segment_bytes, max_part)
    spans = (
        _build_interval_trees(fragments, min_bytes)
        .selectExpr("inline(suffixes)")
        .where("longest > 0")
        .selectExpr("doc_id", "start", "start + longest AS end")
    )
    if num_windows := fragments.where("crowded").agg(F.sum("suffixes")).first()[0]:
        hash_windows = partial(_window_fingerprints, min_bytes=min_bytes)
        duplicate_starts = find_duplicate_spans(
            _select_skewed_fragments(fragments),
            hash_windows,
            bucket_count(texts, num_windows),
        )
        skewed_spans = duplicate_starts.selectExpr("doc_id", "inline(spans)")
        spans = spans.unionByName(
            skewed_spans.withColumn("end", F.col("end") + (min_bytes - 1))
        )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return (
        texts.selectExpr("doc_id", "binary(text) AS data")
        .join(stored(spans_by_doc), "doc_id", "left")
        .mapInArrow(
            _remove_spans,
            f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary",
        )
    )


def _extract_fragments(
    texts: DataFrame, min_bytes: int, segment_bytes: int, max_part: int
) -> DataFrame:
    """Extract the suffixes that may start a maximal repeat, truncated to its maximum extent.

    A repeat cannot extend past a run of shared anchors. It begins either at the start of the run or
    at an anchor with multiple left contexts. A run of skewed anchors becomes a single fragment.
    """
    if min(min_bytes, segment_bytes) < 1:
        raise ValueError("min_bytes and segment_bytes must be positive")
    segments = split_into_byte_blocks(
        texts, F.col("text").cast("binary"), segment_bytes, min_bytes - 1
    )
    anchors = stored(compute_anchors(segments, min_bytes))
    shared_anchors = (
        anchors.groupBy("anchor")
        .agg(
            F.count("*").alias("uses"),
            (F.min("lead_in") != F.max("lead_in")).alias("diverse"),
        )
        .where("uses > 1")
        .selectExpr("anchor", "diverse", f"uses > {max_part} AS crowded")
    )
    desc_window = Window.partitionBy("doc_id", "origin", "crowded").orderBy(
        F.desc("first")
    )
    is_run_start = ~F.lead("end").over(desc_window).eqNullSafe(F.col("first"))
    is_run_end = ~F.lag("first").over(desc_window).eqNullSafe(F.col("end"))
    candidate_starts = (
        salted_join(anchors.drop("lead_in"), shared_anchors, ["anchor"])
        .withColumns({"opens": is_run_start, "closes": is_run_end})
        .withColumn(
            "run_end", F.min(F.when(F.col("closes"), F.col("end"))).over(desc_window)
        )
        .where("opens OR (diverse AND NOT crowded)")
    )
    return stored(
        segments.join(stored(candidate_starts), ["doc_id", "origin"]).selectExpr(
            "crowded",
            "anchor",
            "doc_id",
            "origin + first AS start",
            "if(crowded, run_end, end) - first AS suffixes",
            "place - first AS anchor_at",
            "substring(block, first, if(opens, 0, 1)) AS before",
            f"substring(block, first + 1, run_end - first + {min_bytes - 1}) AS data",
        )
    )


def _build_interval_trees(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return one row per suffix array interval that contains maximal repeats.

    ``suffixes`` lists the interval's suffixes in order, each with the length of its ``longest``
    maximal repeat. A repeat's occurrences are the suffixes in the range ``[first, end)``.
    """

    def scan(batches: Batches) -> Batches:
        trees = (
            tree
            for _, rows in groupby(iter_rows(batches), itemgetter(0))
            for tree in _scan_part([_Fragment(*row[1:]) for row in rows], min_bytes)
        )
        while tree_batch := list(islice(trees, 256)):
            yield pa.RecordBatch.from_struct_array(pa.array(tree_batch, _TREE_TYPE))

    non_skewed = fragments.where("NOT crowded").select("anchor", *_Fragment._fields)
    partitioned = non_skewed.repartition("anchor").sortWithinPartitions(
        "anchor", "doc_id", "start"
    )
    return partitioned.mapInArrow(scan, from_arrow_schema(pa.schema(_TREE_TYPE)))


def _scan_part(
    fragments: list[_Fragment], min_bytes: int
) -> Iterator[tuple[list, list]]:
    """Sort the suffixes of one anchor and scan them for maximal repeats.

    Suffixes with an identical prefix up to the anchor are adjacent in the suffix array, ordered by
    the text from the anchor onward. Their preceding bytes can differ only where the anchor's left
    contexts branch, so only those intervals are built.
    """
    fragments.sort(key=lambda fragment: fragment.data[fragment.anchor_at :])
    anchor_lcp = common_prefix_lengths(
        [fragment.data[fragment.anchor_at :] for fragment in fragments]
    )
    left_contexts = [
        (fragment.before + fragment.data[: fragment.anchor_at])[::-1]
        for fragment in fragments
    ]
    context_order = sorted(range(len(fragments)), key=left_contexts.__getitem__)
    context_intervals = prefix_intervals(
        common_prefix_lengths([left_contexts[rank] for rank in context_order])
    )
    for lookback, low, high in context_intervals:
        ranks = sorted(
            rank
            for rank in context_order[low:high]
            if fragments[rank].owns_suffix(lookback)
        )
        lcp = [
            lookback + min(anchor_lcp[rank:next_rank])
            for rank, next_rank in pairwise(ranks)
        ]
        preceding_bytes = [
            left_contexts[rank][lookback : lookback + 1] for rank in ranks
        ]
        if repeats := maximal_intervals(lcp, preceding_bytes, min_bytes):
            max_lengths = [0] * len(ranks)
            for length, start, end in reversed(repeats):
                max_lengths[start:end] = [length] * (end - start)
            members = zip((fragments[rank] for rank in ranks), max_lengths)
            yield [
                (f.doc_id, f.start + f.anchor_at - lookback, n) for f, n in members
            ], repeats


def _select_skewed_fragments(fragments: DataFrame) -> DataFrame:
    return fragments.where("crowded").select("doc_id", "start", "data")


def _sliding_windows(data: bytes, size: int) -> list[bytes]:
    return [data[start : start + size] for start in range(len(data) - size + 1)]


def _window_fingerprints(batches: Batches, min_bytes: int) -> Iterator[np.ndarray]:
    def hash_windows(doc_id: int, start: int, data: bytes) -> np.ndarray:
        digests = b"".join(
            map(xxhash.xxh3_128_digest, _sliding_windows(data, min_bytes))
        )
        high, low = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        return build_records(
            FINGERPRINT_DTYPE, high, low, doc_id, start + np.arange(len(high))
        )

    return in_loads((hash_windows(*row) for row in iter_rows(batches)), 2**19)


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "data"):
        removed_spans = build_span_lists(*flatten_spans(chunk["spans"]), chunk.num_rows)
        texts, remaining_texts = chunk["data"].to_pylist(), []
        for data, spans in zip(texts, removed_spans.to_pylist()):
            offsets = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(data),
            ]
            remaining_texts.append(
                b"".join(data[a:b] for a, b in zip(offsets[::2], offsets[1::2]))
            )
        sizes = [len(data) for data in texts]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "removed": removed_spans,
                "kept": remaining_texts,
            }
        )
