"""Exact Jaccard verification of candidate groups, partitioned into bounded-size tiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackfeed.llm.arrays import Batches, sizes_to_offsets, iter_rows
from trackfeed.llm.corpus import stored
from trackfeed.operators.joins import salted_join
from trackfeed.operators.partitioning import shuffle_partition_count

BLOCK_TOKENS = 400_000

_FEW_BLOCKS = 32
_TILE_KEYS = ("pivot", "low", "high")
_EDGE_TYPE = pa.struct({"one": pa.int64(), "other": pa.int64()})
_PAIR_TYPE = pa.struct(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)


def verified_links(
    members: DataFrame,
    sets: DataFrame,
    similarity: Fraction,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return enough edges to connect all components that contain similar token sets.

    ``members`` lists ``doc_id``, ``size`` and ``component`` per ``pivot``. Each member flagged with
    ``probes`` is compared with every other member of its pivot, using the ``tokens`` in ``sets``.
    """
    return _per_tile(
        _build_tiles(members, sets, block_tokens), _Tile.links, similarity, _EDGE_TYPE
    )


def verify_candidate_pairs(
    members: DataFrame,
    sets: DataFrame,
    similarity: Fraction,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return all similar pairs within each pivot, smaller id first, with their ``jaccard``."""
    probe_members = members.selectExpr("*", "doc_id AS component", "true AS probes")
    return _per_tile(
        _build_tiles(probe_members, sets, block_tokens),
        _Tile.pairs,
        similarity,
        _PAIR_TYPE,
    ).distinct()


def _build_tiles(members: DataFrame, sets: DataFrame, block_tokens: int) -> DataFrame:
    """Join members to their tokens, then partition and sort them by tile.

    Probe and non-probe members are hashed into separate blocks, and a tile pairs a probe block with
    any block. Groups are split well before their blocks are full, to spread the work across tasks.
    """

    def block_count(predicate: str) -> Column:
        size_ratio = (
            f"coalesce(sum(size) FILTER (WHERE {predicate}), 0) / {block_tokens}"
        )
        target_blocks = f"greatest(ceil({size_ratio}), least(ceil({size_ratio} * {_FEW_BLOCKS}), {_FEW_BLOCKS}))"
        return F.expr(f"least({target_blocks}, ceil(count_if({predicate}) / 8))")

    pivot_stats = members.groupBy("pivot").agg(
        block_count("probes").alias("probing"),
        block_count("NOT probes").alias("resting"),
        F.count_if("probes").alias("probers"),
        F.expr("min(component) < max(component) AS mixed"),
    )
    block_expr = (
        "if(probes, pmod(hash(doc_id), probing), probing + pmod(hash(doc_id), resting))"
    )
    return (
        salted_join(members, pivot_stats.where("probers > 0 AND mixed"), ["pivot"])
        .join(sets.select("doc_id", "tokens"), "doc_id")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*", "explode(sequence(0, probing + if(probes, resting, 0) - 1)) AS facing"
        )
        .where("facing <> block OR probers > 1")
        .selectExpr(
            "*", "least(block, facing) AS low", "greatest(block, facing) AS high"
        )
        .select(*_TILE_KEYS, "block", "component", "size", "tokens")
        .repartition(shuffle_partition_count(members), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
    )


def _per_tile(
    tiles: DataFrame, find: Callable, similarity: Fraction, result: pa.StructType
) -> DataFrame:
    def verify_partition(batches: Batches) -> Batches:
        tile_groups = groupby(iter_rows(batches), itemgetter(0, 1, 2))
        matches = (
            row for _, rows in tile_groups for row in find(_Tile(rows, similarity))
        )
        while batch_rows := list(islice(matches, 2**14)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, result))

    return stored(
        tiles.mapInArrow(verify_partition, from_arrow_schema(pa.schema(result)))
    )


class _Tile:
    """Token sets of a probe block and a target block; each probe is compared with every target."""

    def __init__(self, rows: Iterator[tuple], similarity: Fraction) -> None:
        _, low, high, blocks, components, sizes, tokens = zip(*rows)
        self._similarity = similarity
        self._components = np.array(components)
        self._sizes = np.array(sizes)
        self._sets = [np.frombuffer(buffer, np.uint64) for buffer in tokens]
        self._probes = np.flatnonzero(np.equal(blocks, low))
        self._targets = np.flatnonzero(np.equal(blocks, high))
        target_sets = [self._sets[target] for target in self._targets]
        all_tokens = np.concatenate([np.empty(0, np.uint64), *target_sets])
        self._distinct, self._codes = np.unique(all_tokens, return_inverse=True)
        self._starts = sizes_to_offsets([len(token_set) for token_set in target_sets])[
            :-1
        ]

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield only edges between different components, merging them as edges are found."""
        components = self._components
        targets = self._targets
        for probe in self._probes:
            in_other_component = components[targets] != components[probe]
            if (
                in_other_component.any()
                and (is_match := in_other_component & (self._jaccards(probe) > 0)).any()
            ):
                root, *merged = np.unique(
                    components[[probe, *targets[is_match]]]
                ).tolist()
                components[np.isin(components, merged)] = root
                yield from ((component, root) for component in merged)

    def pairs(self) -> Iterator[tuple[int, int, float]]:
        """Yield the component ids and Jaccard similarity of every similar pair."""
        target_ids = self._components[self._targets]
        for probe in self._probes if len(target_ids) else ():
            probe_id = self._components[probe]
            jaccards = self._jaccards(probe)
            for idx in np.flatnonzero((jaccards > 0) & (target_ids != probe_id)):
                yield *sorted((probe_id, target_ids[idx])), jaccards[idx]

    def _jaccards(self, probe: int) -> np.ndarray:
        """Return the probe's Jaccard similarity to each target, or 0 if below the threshold."""
        tokens = self._sets[probe]
        threshold = self._similarity
        positions = np.searchsorted(self._distinct, tokens) % len(self._distinct)
        in_probe = np.zeros(len(self._distinct), np.int32)
        in_probe[positions[self._distinct[positions] == tokens]] = 1
        intersection = np.add.reduceat(
            in_probe[self._codes], self._starts, dtype=np.int64
        )
        union = self._sizes[probe] + self._sizes[self._targets] - intersection
        return (
            intersection
            / union
            * (intersection * threshold.denominator >= union * threshold.numerator)
        )
