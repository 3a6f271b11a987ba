"""Distributed n-gram language model training and scoring, using joins on sharded counts.

The counts are never collected on a single node. As in Brants et al., "Large Language Models in
Machine Translation" (2007), they are sharded so that an n-gram and all its back-offs can be scored
from one shard, and only the unigrams are broadcast to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm import kneser_ney, parcels
from trackfeed.llm.arrays import (
    Batches,
    sizes_to_offsets,
    iter_chunks,
    iter_rows,
    run_starts,
)
from trackfeed.llm.corpus import collect_as_arrow, stored, total_text_bytes
from trackfeed.llm.vocabulary import TOKEN_DTYPE, frequent_words, ngrams, token_count
from trackfeed.operators.partitioning import shuffle_partition_count

MAX_UNIGRAMS = 2**22

_MIN_SHARDS = 32
_TEXT_BYTES_PER_SHARD = 32 * 2**20
_LOOKUPS_PER_SUBPARTITION = 2**25
_COUNT_DTYPE = np.dtype([("key", "<i8"), ("count", "<i8")])
_COUNTS, _QUESTIONS = range(2)
# Sum surprisals as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_NAT = 2**20


@dataclass(frozen=True)
class _NgramLayout:
    """Configuration for extracting n-grams from text and assigning them to shards."""

    vocabulary: list[str]
    order: int
    shards: int

    @property
    def bits(self) -> int:
        return (token_count(self.vocabulary) - 1).bit_length()

    @property
    def question(self) -> np.dtype:
        return np.dtype(
            [
                ("doc_id", "<i8"),
                ("model", TOKEN_DTYPE),
                ("tokens", TOKEN_DTYPE, self.order),
            ]
        )

    def keys_of(self, chunk: pa.RecordBatch) -> np.ndarray:
        row_indices, ngram_tokens = ngrams(chunk["text"], self.vocabulary, self.order)
        return kneser_ney.encode_ngram_keys(
            chunk["model"].to_numpy()[row_indices], ngram_tokens, self.bits
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return parcels.bucket_by_key(keys >> (self.order - 1) * self.bits, self.shards)

    def addressed(
        self, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's row index, tokens and shard (keyed by model and last context token)."""
        row_indices, ngram_tokens = ngrams(chunk["text"], self.vocabulary, self.order)
        shard_keys = (chunk["model"].to_numpy().astype(np.int32) << self.bits).take(
            row_indices
        ) | ngram_tokens[:, -2]
        return (
            row_indices,
            ngram_tokens,
            parcels.bucket_by_key(np.arange(shard_keys.max() + 1), self.shards).take(
                shard_keys
            ),
        )


@dataclass(frozen=True)
class LanguageModels:
    """Kneser-Ney models indexed by model id, with one vocabulary and counts in shared storage."""

    layout: _NgramLayout
    counts: DataFrame
    unigrams: np.ndarray
    discounts: np.ndarray


def train_models(
    texts: DataFrame, num_models: int, order: int, vocabulary_size: int
) -> LanguageModels:
    """Train ``num_models`` models, each on the ``texts`` whose ``model`` column matches its id."""
    vocabulary = frequent_words(texts, vocabulary_size)
    num_tokens = token_count(vocabulary)
    # The shard key is (model, token), so shards beyond the number of unigrams would be empty.
    target_shards = min(
        math.ceil(total_text_bytes(texts) / _TEXT_BYTES_PER_SHARD),
        num_models * num_tokens,
    )
    num_shards = max(_MIN_SHARDS, target_shards)
    layout = _NgramLayout(vocabulary, order, num_shards)
    if (
        order < 2
        or layout.bits > 16
        or order * layout.bits + num_models.bit_length() > 63
    ):
        raise ValueError(
            "an n-gram needs two or more tokens of up to 16 bits, 63 bits in all"
        )
    if num_models * num_tokens > MAX_UNIGRAMS:
        raise ValueError(
            f"{num_models} models of {num_tokens} tokens have too many unigrams to broadcast"
        )

    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, layout=layout), parcels.PACKED_RECORDS_SCHEMA
    )
    counts = stored(parcels.deliver(partial_counts, num_shards, _merge_shard_counts))
    shard_stats = counts.mapInArrow(
        partial(_summarise_shard, layout=layout),
        "model long, order long, value long, n long",
    )
    totals = collect_as_arrow(
        shard_stats.groupBy("model", "order", "value").agg(F.sum("n"))
    )
    model_ids, ngram_orders, values, total_counts = (
        column.to_numpy() for column in totals.columns
    )
    count_stats = np.zeros((num_models, order, num_tokens), np.int64)
    count_stats[model_ids, ngram_orders - 1, values] = total_counts
    unigrams = kneser_ney.unigram_probabilities(count_stats[:, 0])
    return LanguageModels(
        layout, counts, unigrams, kneser_ney.estimate_discounts(count_stats[:, 1:, 1:5])
    )


def compute_cross_entropies(texts: DataFrame, models: LanguageModels) -> DataFrame:
    """Return ``n_words`` and ``entropy`` (nats per token) for each ``doc_id`` under its ``model``.

    N-grams are shuffled to the shards that hold their counts. The shard key is skewed, as one token
    may precede a third of all words, so a hot shard's counts are replicated to several
    subpartitions and its lookups are split between them.
    """
    spark, layout = texts.sparkSession, models.layout
    subpartition_counts = _subpartitions_per_shard(texts, layout)
    lookups = texts.mapInArrow(
        partial(_ask, layout=layout, lanes=subpartition_counts),
        parcels.PACKED_RECORDS_SCHEMA,
    )
    bucket_offsets = sizes_to_offsets(subpartition_counts)[:-1]
    routing_table = pa.table(
        {
            "bucket": np.arange(layout.shards),
            "first": bucket_offsets,
            "lanes": subpartition_counts,
        }
    )
    replicated_counts = models.counts.join(
        F.broadcast(spark.createDataFrame(routing_table)), "bucket"
    ).selectExpr(
        "explode(sequence(int(first), int(first + lanes - 1)))", "kind", "records"
    )
    smoothing = spark.sparkContext.broadcast((models.unigrams, models.discounts))
    partial_scores = parcels.deliver(
        lookups.union(replicated_counts),
        int(subpartition_counts.sum()),
        partial(_score_ngrams, layout=layout, smoothing=smoothing),
        "doc_id long, tokens long, surprisal long",
    )
    return partial_scores.groupBy("doc_id").agg(
        (F.sum("tokens") - 1).alias("n_words"),
        (F.sum("surprisal") / F.sum("tokens") / _UNITS_PER_NAT).alias("entropy"),
    )


def _subpartitions_per_shard(texts: DataFrame, layout: _NgramLayout) -> np.ndarray:
    """Return the number of subpartitions each shard needs to balance the n-gram lookups."""

    def count_lookups(batches: Batches) -> Batches:
        lookup_counts = np.zeros(layout.shards, np.int64)
        for chunk in iter_chunks(batches):
            lookup_counts += np.bincount(
                layout.addressed(chunk)[-1], minlength=layout.shards
            )
        yield pa.record_batch(
            {
                "shard": np.flatnonzero(lookup_counts),
                "asked": lookup_counts[lookup_counts > 0],
            }
        )

    totals = (
        texts.mapInArrow(count_lookups, "shard long, asked long")
        .groupBy("shard")
        .sum("asked")
    )
    shard_ids, lookup_counts = (
        column.to_numpy() for column in collect_as_arrow(totals).columns
    )
    subpartition_counts = np.ones(layout.shards, np.int64)
    subpartition_counts[shard_ids] = np.ceil(
        lookup_counts
        / min(
            lookup_counts.sum() / shuffle_partition_count(texts),
            _LOOKUPS_PER_SUBPARTITION,
        )
    )
    return subpartition_counts


def _count_ngrams(batches: Batches, layout: _NgramLayout) -> Batches:
    for key_batch in parcels.in_loads(map(layout.keys_of, iter_chunks(batches))):
        keys, counts = np.unique(key_batch, return_counts=True)
        yield parcels.pack(
            parcels.build_records(_COUNT_DTYPE, keys, counts),
            layout.shard_of(keys),
            _COUNTS,
        )


def _sum_packed_counts(payloads: Iterable[bytes]) -> np.ndarray:
    totals = np.empty(0, _COUNT_DTYPE)
    for count_batch in parcels.in_loads(
        parcels.unpack(payload, _COUNT_DTYPE) for payload in payloads
    ):
        combined = parcels.concat_records([totals, count_batch], _COUNT_DTYPE)
        totals = parcels.build_records(
            _COUNT_DTYPE,
            *kneser_ney.sum_counts_by_key(combined["key"], combined["count"]),
        )
    return totals


def _merge_shard_counts(batches: Batches) -> Batches:
    for shard_id, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield parcels.pack(
            _sum_packed_counts(row[-1] for row in rows), shard_id, _COUNTS
        )


def _summarise_shard(batches: Batches, layout: _NgramLayout) -> Batches:
    """Yield each shard's partial unigram counts and higher-order counts of counts (1 to 4)."""
    bits = layout.bits
    for _, _, payload in iter_rows(batches):
        shard_counts = parcels.unpack(payload, _COUNT_DTYPE)
        tables = kneser_ney.build_count_tables(
            (shard_counts["key"], shard_counts["count"]), layout.order, bits
        )
        for order, (keys, counts) in enumerate(tables, start=1):
            if order > 1:
                model_count_keys = keys >> order * bits << bits | counts
                keys, counts = np.unique(
                    model_count_keys[counts <= 4], return_counts=True
                )
            columns = [
                keys >> bits,
                np.full(len(keys), order),
                keys & (2**bits - 1),
                counts,
            ]
            yield pa.record_batch(columns, ["model", "order", "value", "n"])


def _ask(batches: Batches, layout: _NgramLayout, lanes: np.ndarray) -> Batches:
    bucket_offsets = sizes_to_offsets(lanes)
    for chunk in iter_chunks(batches):
        row_indices, ngram_tokens, shard_ids = layout.addressed(chunk)
        doc_ids, model_ids = (
            chunk[name].to_numpy().take(row_indices) for name in ("doc_id", "model")
        )
        buckets = bucket_offsets.take(shard_ids) + parcels.bucket_by_key(
            doc_ids, lanes.take(shard_ids)
        )
        lookups = parcels.build_records(
            layout.question, doc_ids, model_ids, ngram_tokens
        )
        yield parcels.pack(lookups, buckets, _QUESTIONS)


def _score_ngrams(
    batches: Batches, layout: _NgramLayout, smoothing: Broadcast
) -> Batches:
    """Build the shard's model from its counts, which sort first, then score the streamed n-grams."""

    def build_model(payloads: Iterable[bytes]) -> kneser_ney.ShardModel:
        shard_counts = _sum_packed_counts(payloads)
        counts = shard_counts["key"].copy(), shard_counts["count"]
        return kneser_ney.ShardModel(counts, *smoothing.value, layout.bits)

    model = build_model([])
    for kind, rows in groupby(iter_rows(batches), itemgetter(1)):
        payloads = (row[-1] for row in rows)
        if kind == _COUNTS:
            model = build_model(payloads)
            continue
        for lookups in parcels.in_loads(
            (parcels.unpack(payload, layout.question) for payload in payloads), 2**18
        ):
            keys = kneser_ney.encode_ngram_keys(
                lookups["model"], lookups["tokens"], layout.bits
            )
            unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
            scaled_surprisals = np.rint(
                -np.log(model.probabilities(unique_keys)) * _UNITS_PER_NAT
            )
            doc_starts = run_starts(lookups["doc_id"])
            yield pa.record_batch(
                {
                    "doc_id": lookups["doc_id"][doc_starts],
                    "tokens": np.diff(doc_starts, append=len(lookups)),
                    "surprisal": np.add.reduceat(
                        scaled_surprisals.astype(np.int64)[inverse_indices], doc_starts
                    ),
                }
            )
