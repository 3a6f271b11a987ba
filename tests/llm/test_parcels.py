"""Test that results are independent of the bucket count and the number of buckets per task."""

import gc
import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_same_rows, collect_tuples
from trackfeed.llm import parcels
from trackfeed.llm.arrays import iter_rows
from trackfeed.llm.corpus import collect_as_arrow
from trackfeed.llm.near_dedup import near_duplicate_groups
from trackfeed.llm.substrings import remove_repeated_passages
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.session import using_settings


def test_millions_of_buckets_share_few_tasks_and_are_processed_separately(spark):
    num_buckets = 20_000_000
    bucket_ids = np.arange(100) * 199_999

    def pack_batches(batches):
        for (kind,) in iter_rows(batches):
            yield parcels.pack(bucket_ids, bucket_ids, 2 - kind)

    def unpack_bucket(batches):
        rows = list(iter_rows(batches))
        values = [
            parcels.unpack(payload, bucket_ids.dtype)[0] for _, _, payload in rows
        ]
        yield pa.record_batch(
            {"held": [values], "kinds": [[kind for _, kind, _ in rows]]}
        )

    packed_df = spark.range(3).mapInArrow(pack_batches, parcels.PACKED_RECORDS_SCHEMA)
    with (
        patch.object(parcels, "MAX_TASKS", 1),
        using_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}),
    ):
        result_df = parcels.deliver(
            packed_df, num_buckets, unpack_bucket, "held array<long>, kinds array<long>"
        )
        assert result_df.rdd.getNumPartitions() == shuffle_partition_count(packed_df)
        assert sorted(collect_tuples(result_df)) == [
            ([n] * 3, [0, 1, 2]) for n in bucket_ids
        ]


@pytest.mark.parametrize("operator", [near_duplicate_groups, remove_repeated_passages])
def test_results_are_unchanged_when_buckets_share_a_task(odd_docs, operator):
    expected = collect_tuples(operator(odd_docs).drop("removed"))
    with patch.object(parcels, "MAX_TASKS", 1), patch.object(
        parcels, "BUCKET_RECORDS", 5000
    ):
        assert_same_rows(operator(odd_docs).drop("removed"), expected)


def test_packing_avoids_extra_copy_of_all_records():
    records = np.zeros(200_000, [("words", "<u8", 8)])
    bucket_ids = np.arange(200_000) % 50
    parcels.pack(records[:1], 0)
    tracemalloc.start()
    try:
        parcels.pack(records, bucket_ids)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < records.nbytes / 2


def test_collect_as_arrow_limits_input_batch_size(spark):
    def measure_batch_sizes(batches):
        yield pa.record_batch({"size": [batch.nbytes for batch in batches]})

    texts_df = spark.range(0, 3000, 1, 1).selectExpr("repeat('a', 10000) AS text")
    sizes = collect_as_arrow(texts_df.mapInArrow(measure_batch_sizes, "size long"))[
        "size"
    ].to_pylist()
    assert sum(sizes) >= 30_000_000 and max(sizes) < 9 * 2**20


def test_worker_garbage_collection_skips_loaded_modules(spark):
    def pack_batches(batches):
        return (parcels.pack(batch["id"].to_numpy(), 0) for batch in batches)

    def inspect_gc_objects(batches):
        is_scanned = any(obj is vars(np) for obj in gc.get_objects())
        return (pa.record_batch({"walked": [is_scanned]}) for _ in batches)

    packed_df = spark.range(1).mapInArrow(pack_batches, parcels.PACKED_RECORDS_SCHEMA)
    assert collect_tuples(
        parcels.deliver(packed_df, 1, inspect_gc_objects, "walked boolean")
    ) == [(False,)]
