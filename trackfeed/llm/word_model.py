"""Distributed modified Kneser-Ney language models with no limit on vocabulary size.

Words are represented by 64-bit hashes salted per model, so no vocabulary is ever collected. An
n-gram is scored in two stages: the shard of its last context word computes all orders above the
unigram, then the shard of its final word adds the unigram term. Only a few statistics per model
are sent to every task.

Hashed n-grams are several times larger than their source text, so a large corpus is counted and
scored in passes, each releasing its shuffle files before the next starts. Every model has its own
shards, so a pass shuffles and indexes only the models its texts need.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm import parcels
from trackfeed.llm.arrays import (
    Batches,
    sizes_to_offsets,
    iter_chunks,
    ngram_columns,
    iter_rows,
)
from trackfeed.llm.corpus import collect_as_arrow, stored
from trackfeed.llm.hashes import HashIndex, factorize_hashes
from trackfeed.llm.kneser_ney import estimate_discounts
from trackfeed.llm.words import Words
from trackfeed.operators.partitioning import shuffle_partition_count

_TEXT_BYTES_PER_SHARD = 4 * 2**20
_QUERIES_PER_TASK = 2**23
_RECORDS_PER_BATCH = 2**18
_TEXT_BYTES_PER_PASS = 32 * 2**20
_COUNTING_PASSES, _SCORING_PASSES = 4, 6
_COUNTS, _QUESTIONS = range(2)
_START, _END = range(2)
_SALT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# Sum surprisals as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_NAT = 2**20


def _record(order: int, **fields: str) -> np.dtype:
    # A narrower model id would leave the hashes unaligned, which slows NumPy down.
    return np.dtype([("model", "<i8"), ("words", "<u8", (order,)), *fields.items()])


_count_dtype = partial(_record, count="<i8")
_query_dtype = partial(_record, doc_id="<i8")
_PARTIAL_SCORE_DTYPE = _record(1, doc_id="<i8", chance="<f4", weight="<f4")
_rebatch = partial(parcels.in_loads, size=_RECORDS_PER_BATCH)


@dataclass(frozen=True)
class _SmoothingParams:
    """Per-model discounts by order, total unigram count and unknown-word probability."""

    discounts: np.ndarray
    totals: np.ndarray
    unknown: np.ndarray

    def taken(self, counts: np.ndarray) -> np.ndarray:
        order = counts["words"].shape[1]
        return self.discounts[
            counts["model"], order - 1, np.minimum(counts["count"], 3) - 1
        ]


@dataclass(frozen=True)
class WordModels:
    """Models indexed by id, with sharded ``counts`` and ``unigrams`` stored in the shared folder.

    Model m owns the shards in ``range(shards[m], shards[m + 1])``.
    """

    order: int
    shards: np.ndarray
    counts: DataFrame
    unigrams: DataFrame
    smoothing: _SmoothingParams


def train_word_models(texts: DataFrame, num_models: int, order: int) -> WordModels:
    """Train ``num_models`` models, each on all words of the ``texts`` with its id in ``model``."""
    if order < 2:
        raise ValueError("an n-gram needs two or more words")
    sizes = _bytes_per_model(texts, num_models)
    bytes_per_shard = np.clip(
        sizes.sum() / shuffle_partition_count(texts), 1, _TEXT_BYTES_PER_SHARD
    )
    shards = sizes_to_offsets(np.maximum(np.ceil(sizes / bytes_per_shard), 1))
    num_passes = min(
        _COUNTING_PASSES, sizes.sum() // _TEXT_BYTES_PER_PASS + 1, shards[-1]
    )
    pass_bounds = (np.arange(num_passes + 1) * shards[-1] // num_passes).tolist()
    pass_counts = [
        stored(_build_shard_counts(range(*bounds), texts, order, shards))
        for bounds in pairwise(pass_bounds)
    ]
    counts = reduce(DataFrame.union, pass_counts)
    continuations = counts.mapInArrow(
        partial(_continuation_counts, order=order, shards=shards),
        parcels.PACKED_RECORDS_SCHEMA,
    )
    unigrams = stored(
        parcels.deliver(
            continuations, pass_bounds[-1], partial(_merge_shard_counts, order=1)
        )
    )

    schema = "model long, order long, times long, grams long, uses long"
    shard_stats = counts.mapInArrow(
        partial(_counts_of_counts, order=order, lowest=2), schema
    ).union(unigrams.mapInArrow(partial(_counts_of_counts, order=1, lowest=1), schema))
    num_ngrams, count_sums = np.zeros((2, num_models, order, 6), np.int64)
    stats = collect_as_arrow(
        shard_stats.groupBy("model", "order", "times").sum("grams", "uses")
    )
    model, n, frequency, *sums = (column.to_numpy() for column in stats.columns)
    num_ngrams[model, n - 1, frequency], count_sums[model, n - 1, frequency] = sums
    discounts = estimate_discounts(num_ngrams[..., 1:5])
    totals = np.maximum(count_sums[:, 0].sum(axis=1), 1)
    discounted_totals = (
        count_sums[:, 0, 1:] - num_ngrams[:, 0, 1:] * discounts[:, 0, [0, 1, 2, 2, 2]]
    ).sum(axis=1)
    unknown_prob = (1 - discounted_totals / totals) / (num_ngrams[:, 0].sum(axis=1) + 1)
    return WordModels(
        order,
        shards,
        counts,
        unigrams,
        _SmoothingParams(discounts, totals, unknown_prob),
    )


def _bytes_per_model(texts: DataFrame, num_models: int) -> np.ndarray:
    """Return the total text bytes per model, counting each end-of-text marker as one byte."""
    totals = texts.groupBy("model").agg(F.sum(F.octet_length("text") + 1))
    bytes_by_model = dict(totals.collect())
    return np.array([bytes_by_model.get(model, 0) for model in range(num_models)])


def _build_shard_counts(
    wanted: range, texts: DataFrame, order: int, shards: np.ndarray
) -> DataFrame:
    """Count n-grams for the ``wanted`` shards, using only texts of the models that own them."""
    first_model, last_model = (
        np.searchsorted(shards, [wanted[0], wanted[-1]], "right") - 1
    ).tolist()
    count_partition = partial(_count_ngrams, order=order, shards=shards, wanted=wanted)
    partial_counts = texts.where(
        F.col("model").between(first_model, last_model)
    ).mapInArrow(count_partition, parcels.PACKED_RECORDS_SCHEMA)
    return parcels.deliver(
        partial_counts, len(wanted), partial(_merge_shard_counts, order=order)
    )


def compute_word_entropies(texts: DataFrame, models: WordModels) -> DataFrame:
    """Return ``n_words`` and ``entropy`` (nats per token) for each ``doc_id`` under its ``model``.

    Models with little text are grouped into one pass; those with a lot are split across several.
    """
    sizes = _bytes_per_model(texts, len(models.shards) - 1)
    pass_bytes = max(_TEXT_BYTES_PER_PASS, sizes.sum() / _SCORING_PASSES)

    def split_by_doc_id(df: DataFrame, total_bytes: int) -> list[DataFrame]:
        num_splits = max(math.ceil(total_bytes / pass_bytes), 1)
        return [
            df.where(f"pmod(xxhash64(doc_id), {num_splits}) = {n}")
            for n in range(num_splits)
        ]

    # Hash splits are similar and the counts only drive load balancing, so extrapolate from one.
    sample_splits = split_by_doc_id(texts, sizes.sum())
    query_counts = _queries_per_shard(
        sample_splits[0], models.order, models.shards
    ) * len(sample_splits)
    scores = []
    for group in _group_models_by_size(sizes, pass_bytes):
        splits = split_by_doc_id(
            texts.where(F.col("model").isin(group)), sizes[group].sum()
        )
        shard_mask = np.isin(np.arange(len(sizes)), group).repeat(
            np.diff(models.shards)
        )
        task_counts = np.zeros(len(shard_mask), np.int64)
        task_counts[shard_mask] = _tasks_per_shard(
            texts, query_counts[shard_mask] / len(splits)
        )
        scores += [
            stored(_compute_entropies(split, models, task_counts)) for split in splits
        ]
    return reduce(DataFrame.union, scores)


def _group_models_by_size(sizes: np.ndarray, max_bytes: float) -> list[list[int]]:
    """Pack models that have text into groups of at most ``max_bytes``.

    An oversized model gets its own group. If no model has text, return just model 0.
    """
    groups = []
    for model in np.flatnonzero(sizes).tolist():
        if not groups or sizes[groups[-1]].sum() + sizes[model] > max_bytes:
            groups.append([])
        groups[-1].append(model)
    return groups or [[0]]


def _queries_per_shard(texts: DataFrame, order: int, shards: np.ndarray) -> np.ndarray:
    def count_queries(batches: Batches) -> Batches:
        query_counts = np.zeros(shards[-1], np.int64)
        for chunk in iter_chunks(batches):
            query_counts += np.bincount(
                _shard_ids(_ngrams(chunk, order), shards), minlength=shards[-1]
            )
        yield pa.record_batch(
            {
                "shard": np.flatnonzero(query_counts),
                "asked": query_counts[query_counts > 0],
            }
        )

    totals = (
        texts.mapInArrow(count_queries, "shard long, asked long")
        .groupBy("shard")
        .sum("asked")
    )
    return np.bincount(
        *(column.to_numpy() for column in collect_as_arrow(totals).columns), shards[-1]
    )


def _tasks_per_shard(texts: DataFrame, asked: np.ndarray) -> np.ndarray:
    """Return the number of tasks per shard, given its query count (equal in both scoring stages).

    Each task needs a replica of its shard, so tasks are added only for hot shards or idle cores.
    """
    num_tasks = max(len(asked), texts.sparkSession.sparkContext.defaultParallelism)
    return np.maximum(
        np.rint(asked / np.clip(asked.sum() / num_tasks, 1, _QUERIES_PER_TASK)), 1
    )


def _compute_entropies(
    texts: DataFrame, models: WordModels, lanes: np.ndarray
) -> DataFrame:
    order = models.order
    shards = models.shards
    smoothing = models.smoothing
    active_shards = np.flatnonzero(lanes)
    num_buckets = int(lanes.sum())
    routes = {
        "bucket": active_shards,
        "first": sizes_to_offsets(lanes)[active_shards],
        "lanes": lanes[active_shards],
    }
    routes = F.broadcast(texts.sparkSession.createDataFrame(pa.table(routes)))
    in_shard_range = F.col("bucket").between(
        int(active_shards[0]), int(active_shards[-1])
    )
    route_queries = partial(_partition_queries, shards=shards, lanes=lanes)

    def replicate_shards(counts: DataFrame) -> DataFrame:
        bucket_expr = "explode(sequence(int(first), int(first + lanes - 1)))"
        return (
            counts.where(in_shard_range)
            .join(routes, "bucket")
            .selectExpr(bucket_expr, "kind", "records")
        )

    def build_queries(batches: Batches) -> Batches:
        return map(
            route_queries,
            _rebatch(_ngrams(chunk, order) for chunk in iter_chunks(batches)),
        )

    partial_scores = parcels.deliver(
        texts.mapInArrow(build_queries, parcels.PACKED_RECORDS_SCHEMA).union(
            replicate_shards(models.counts)
        ),
        num_buckets,
        partial(_score_contexts, order=order, smoothing=smoothing, send=route_queries),
    )
    scores = parcels.deliver(
        partial_scores.union(replicate_shards(models.unigrams)),
        num_buckets,
        partial(_score_unigrams, smoothing=smoothing),
        "doc_id long, tokens long, surprisal long",
    )
    return scores.groupBy("doc_id").agg(
        (F.sum("tokens") - 1).alias("n_words"),
        (F.sum("surprisal") / F.sum("tokens") / _UNITS_PER_NAT).alias("entropy"),
    )


def _ngrams(chunk: pa.RecordBatch, order: int) -> np.ndarray:
    """Build a query of the last ``order`` word hashes for each word and end-of-text marker."""
    words = Words(chunk["text"])
    model_ids = chunk["model"].to_numpy()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.spellings()), np.uint64)
    columns = ngram_columns(hashes.take(words.codes), words.counts, order, _START, _END)
    token_counts = words.counts + 1
    salts = ((model_ids + 1).astype(np.uint64) * _SALT).repeat(token_counts)
    queries = np.empty(len(salts), _query_dtype(order))
    queries["model"], queries["doc_id"] = model_ids.repeat(token_counts), chunk[
        "doc_id"
    ].to_numpy().repeat(token_counts)
    for field, column in zip(queries["words"].T, columns, strict=True):
        np.bitwise_xor(column, salts, out=field)
    return queries


def _hash_ngrams(words: np.ndarray) -> np.ndarray:
    return reduce(
        lambda acc, column: acc * _MULTIPLIER + column, words.T[1:], words[:, 0].copy()
    )


def _shard_keys(records: np.ndarray) -> np.ndarray:
    """Return each n-gram's last context word, or the word itself for unigrams."""
    return records["words"][:, -2:][:, 0]


def _shard_ids(records: np.ndarray, shards: np.ndarray) -> np.ndarray:
    model_ids = records["model"].copy()
    return shards[model_ids] + parcels.bucket_by_hash(
        _shard_keys(records), np.diff(shards)[model_ids]
    )


def _partition_queries(
    questions: np.ndarray, shards: np.ndarray, lanes: np.ndarray
) -> pa.RecordBatch:
    shard_ids = _shard_ids(questions, shards)
    buckets = sizes_to_offsets(lanes)[shard_ids] + parcels.bucket_by_key(
        questions["doc_id"], lanes[shard_ids]
    )
    return _pack(questions, buckets, _QUESTIONS)


def _pack(records: np.ndarray, buckets: np.ndarray | int, kind: int) -> pa.RecordBatch:
    return parcels.pack(records, buckets, kind, _encode)


def _encode(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Serialize records, dictionary-encoding the hashes because they do not compress.

    A hash's first occurrence is encoded as 0, and later ones as its 1-based dictionary index.
    """
    words = records["words"].flatten()
    codes, first_indices = factorize_hashes(words)
    codes[first_indices], hashes = -1, words.take(first_indices)
    encoded = _with_words(
        records, (codes + 1).reshape(len(records), -1), _encoded_dtype(records.dtype)
    )
    return (
        len(hashes).to_bytes(8) + hashes.tobytes() + parcels.encode(encoded, compressor)
    )


def _unpack(payload: bytes, dtype: np.dtype) -> np.ndarray:
    hashes = np.frombuffer(payload, np.uint64, int.from_bytes(payload[:8]), offset=8)
    encoded = parcels.unpack(payload[8 + hashes.nbytes :], _encoded_dtype(dtype))
    codes = encoded["words"].flatten() - 1
    codes[np.flatnonzero(codes < 0)] = np.arange(len(hashes))
    return _with_words(encoded, hashes.take(codes).reshape(len(encoded), -1), dtype)


def _encoded_dtype(dtype: np.dtype) -> np.dtype:
    narrow_types = {"model": "<i4", "words": ("<i4", dtype["words"].shape)}
    return np.dtype(
        [(name, narrow_types.get(name, dtype[name])) for name in dtype.names]
    )


def _with_words(records: np.ndarray, words: np.ndarray, dtype: np.dtype) -> np.ndarray:
    fields = (words if name == "words" else records[name] for name in dtype.names)
    return parcels.build_records(dtype, *fields)


def _aggregate_counts(
    model_ids: np.ndarray, words: np.ndarray, counts: np.ndarray | None = None
) -> np.ndarray:
    """Group by n-gram and sum ``counts``, or count rows if ``counts`` is None."""
    group_ids, first_indices = factorize_hashes(_hash_ngrams(words))
    dtype = _count_dtype(words.shape[1])
    return parcels.build_records(
        dtype,
        model_ids[first_indices],
        words[first_indices],
        np.bincount(group_ids, counts),
    )


def _counts_by_order(counts: np.ndarray, lowest: int) -> Iterator[np.ndarray]:
    """Yield ``counts``, then the continuation counts of each lower order down to ``lowest``."""
    yield counts
    while counts["words"].shape[1] > lowest:
        counts = _aggregate_counts(counts["model"], counts["words"][:, 1:])
        yield counts


def _count_ngrams(
    batches: Batches, order: int, shards: np.ndarray, wanted: range
) -> Batches:
    def extract_shard_ngrams(chunk: pa.RecordBatch) -> np.ndarray:
        ngrams = _ngrams(chunk, order)
        shard_ids = _shard_ids(ngrams, shards)
        return ngrams.compress((shard_ids >= wanted.start) & (shard_ids < wanted.stop))

    for batch in _rebatch(map(extract_shard_ngrams, iter_chunks(batches))):
        counts = _aggregate_counts(batch["model"], batch["words"])
        yield _pack(counts, _shard_ids(counts, shards), _COUNTS)


def _merge_packed_counts(payloads: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    merged = np.empty(0, dtype)
    for batch in parcels.in_loads(_unpack(payload, dtype) for payload in payloads):
        combined = (
            parcels.concat_records([merged, batch], dtype) if len(merged) else batch
        )
        merged = _aggregate_counts(
            combined["model"], combined["words"], combined["count"]
        )
    return merged


def _merge_shard_counts(batches: Batches, order: int) -> Batches:
    for shard, rows in groupby(iter_rows(batches), itemgetter(0)):
        merged = _merge_packed_counts((row[-1] for row in rows), _count_dtype(order))
        # Sort n-grams by context to improve compression.
        merged = merged.take(
            np.argsort(_shard_keys(merged) << 32 | merged["words"][:, 0] >> 32)
        )
        yield _pack(merged, shard, _COUNTS)


def _continuation_counts(batches: Batches, order: int, shards: int) -> Batches:
    for _, _, payload in iter_rows(batches):
        *_, unigrams = _counts_by_order(_unpack(payload, _count_dtype(order)), 1)
        yield _pack(unigrams, _shard_ids(unigrams, shards), _COUNTS)


def _counts_of_counts(batches: Batches, order: int, lowest: int) -> Batches:
    """Yield the number of n-grams and their total count per frequency bin (1, 2, 3, 4 and 5+)."""
    for _, _, payload in iter_rows(batches):
        for table in _counts_by_order(_unpack(payload, _count_dtype(order)), lowest):
            bin_ids = table["model"].astype(np.int64) * 6 + np.minimum(
                table["count"], 5
            )
            num_ngrams = np.bincount(bin_ids)
            count_sums = np.bincount(bin_ids, table["count"]).astype(np.int64)
            nonempty_bins = np.flatnonzero(num_ngrams)
            orders = np.full(len(nonempty_bins), table["words"].shape[1])
            columns = [
                nonempty_bins // 6,
                orders,
                nonempty_bins % 6,
                num_ngrams[nonempty_bins],
                count_sums[nonempty_bins],
            ]
            yield pa.record_batch(columns, ["model", "order", "times", "grams", "uses"])


def _read_counts_and_queries(
    batches: Batches, query_dtype: np.dtype
) -> tuple[np.ndarray, Iterable[np.ndarray]]:
    """Return a partition's counts and query batches. Counts, if any, must precede the queries."""
    counts = np.empty(0, _count_dtype(*query_dtype["words"].shape))
    for kind, rows in groupby(iter_rows(batches), itemgetter(1)):
        if kind == _QUESTIONS:
            return counts, _rebatch(_unpack(row[-1], query_dtype) for row in rows)
        counts = parcels.concat_records(
            (_unpack(row[-1], counts.dtype) for row in rows), counts.dtype
        )
    return counts, []


def _make_lookup(
    keys: np.ndarray, values: np.ndarray, default: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps n-grams to ``values`` by hash, or to ``default`` if missing."""
    index, values = HashIndex(keys), np.append(values, default)
    return lambda words: values.take(index.find(_hash_ngrams(words)))


def _score_contexts(
    batches: Batches,
    order: int,
    smoothing: _SmoothingParams,
    send: Callable[[np.ndarray], pa.RecordBatch],
) -> Batches:
    """Emit each word's higher-order probability (``chance``) and unigram backoff ``weight``."""
    counts, query_batches = _read_counts_and_queries(batches, _query_dtype(order))
    lookups = []
    for table in _counts_by_order(counts, 2):
        contexts = _hash_ngrams(table["words"][:, :-1])
        context_ids, first_indices = factorize_hashes(contexts)
        discounts = smoothing.taken(table)
        totals = np.bincount(context_ids, table["count"])
        lookup_prob = _make_lookup(
            _hash_ngrams(table["words"]),
            (table["count"] - discounts) / totals.take(context_ids),
            0.0,
        )
        lookups.append(
            (
                lookup_prob,
                _make_lookup(
                    contexts[first_indices],
                    np.bincount(context_ids, discounts) / totals,
                    1.0,
                ),
            )
        )
    for queries in query_batches:
        words = queries["words"]
        prob = np.zeros(len(queries))
        weight = np.ones(len(queries))
        for lookup_prob, lookup_backoff in lookups:
            prob += weight * lookup_prob(words)
            weight *= lookup_backoff(words[:, :-1])
            words = words[:, 1:]
        fields = queries["model"], words, queries["doc_id"], prob, weight
        yield send(parcels.build_records(_PARTIAL_SCORE_DTYPE, *fields))


def _score_unigrams(batches: Batches, smoothing: _SmoothingParams) -> Batches:
    counts, query_batches = _read_counts_and_queries(batches, _PARTIAL_SCORE_DTYPE)
    discounted_probs = (counts["count"] - smoothing.taken(counts)) / smoothing.totals[
        counts["model"]
    ]
    lookup_prob = _make_lookup(_hash_ngrams(counts["words"]), discounted_probs, 0.0)
    for queries in query_batches:
        unigram_prob = (
            lookup_prob(queries["words"]) + smoothing.unknown[queries["model"]]
        )
        surprisal_units = np.rint(
            -np.log(queries["chance"] + queries["weight"] * unigram_prob)
            * _UNITS_PER_NAT
        )
        doc_indices, doc_ids = pd.factorize(queries["doc_id"].copy())
        surprisal = np.bincount(doc_indices, surprisal_units).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "tokens": np.bincount(doc_indices),
                "surprisal": surprisal,
            }
        )
