"""Tests that shards are balanced key ranges with contiguous slots, even with skewed keys."""

from collections import Counter, defaultdict
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, collect_tuples
from trackfeed.llm import queries
from trackfeed.llm.sharding import assign_shards, write_shards


def shard_sizes(assignments):
    """Return bytes per shard for (id, size, shard, slot) rows, asserting slots are contiguous."""
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, shard, slot in assignments:
        sizes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def test_edge_case_rows(odd_docs, odd_texts):
    assignments = collect_tuples(assign_shards(odd_docs, 4))
    expected = [(doc_id, len(text.encode()) + 1) for doc_id, text in odd_texts.items()]
    assert_same_rows([row[:2] for row in assignments], expected)
    sizes = shard_sizes(assignments)
    max_doc_size = max(size for _, size in expected)
    assert (
        set(sizes) <= set(range(4))
        and max(sizes.values()) <= sizes.total() / 4 + max_doc_size
    )


def test_splits_hot_key_and_preserves_order(spark):
    docs_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS doc_id",
        "repeat('x', int(pow(id % 17, 2))) AS text",
        "CASE WHEN id % 3 = 0 THEN 'k5' WHEN id % 50 > 0 THEN concat('k', id % 997) END AS site",
    )
    assignments = collect_tuples(
        assign_shards(docs_df, 12, F.col("site")).orderBy("shard", "slot")
    )
    assert [row[:1] for row in assignments] == collect_tuples(
        docs_df.orderBy("site", "doc_id").select("doc_id")
    )
    sizes = shard_sizes(assignments)
    assert len(sizes) == 12 and max(sizes.values()) < 1.1 * sizes.total() / 12


def test_writes_documents_in_slot_order(odd_docs, odd_texts, tmp_path):
    write_shards(odd_docs, str(tmp_path / "shards"), 3)
    texts = {}
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        rows = [
            r
            for f in sorted(shard_dir.glob("*.parquet"))
            for r in pq.read_table(f).to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        texts |= {
            row["document"]["doc_id"]: row["document"]["text"] or "" for row in rows
        }
    assert texts == odd_texts


def test_fewer_documents_than_shards(spark, no_docs):
    assert assign_shards(no_docs, 16).isEmpty()
    assert (
        len(
            shard_sizes(
                collect_tuples(
                    assign_shards(create_documents_df(spark, ["a", "b"]), 16)
                )
            )
        )
        == 2
    )


def test_balanced_shards_query(spark, sample_dir, sample_texts):
    rows = collect_tuples(queries.balanced_shards(spark, sample_dir))
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 1, crc32(data), "bytes")
        for doc_id, data in encoded.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    sizes = shard_sizes(
        (doc_id, size, shard, slot) for doc_id, size, _, _, shard, slot, _ in rows
    )
    assert (
        sorted(sizes) == list(range(16))
        and max(sizes.values()) < 1.1 * sizes.total() / 16
    )
    assert len({(sample_texts[row[0]], row[4]) for row in rows}) == len(
        set(sample_texts.values())
    )
