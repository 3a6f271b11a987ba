"""Test sketch-based contamination detection against a brute-force all-pairs comparison."""

import pytest

from tests.llm.corpora import (
    TextGenerator,
    create_documents_df,
    build_shingle_set,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    read_snapshot_rows,
    collect_tuples,
)
from trackfeed.llm import queries
from trackfeed.llm.decontamination import (
    find_contained_items,
    detect_contamination,
    sketch_bits,
)

ITEM_SCHEMA = "item_id bigint, text string"


def expected_matches(texts, items):
    item_shingles = [
        (item_id, shingles)
        for item_id, text in set(items)
        if (shingles := build_shingle_set(text))
    ]
    for doc_id, text in texts.items():
        doc_shingles = build_shingle_set(text)
        for item_id, shingles in item_shingles:
            if (containment := len(shingles & doc_shingles) / len(shingles)) >= 0.75:
                yield doc_id, item_id, containment


@pytest.mark.parametrize("block_bytes", [2**20, 10_000])
def test_edge_cases_match_brute_force(spark, odd_docs, odd_texts, block_bytes):
    generator = TextGenerator(8)
    words = max(odd_texts.values(), key=len).split(" ")
    items = [(0, None), (1, ""), (2, "Two Words"), (None, " ".join(words[:30]))]
    for item_id in range(3, 150):
        start = generator.randrange(len(words) - 99)
        length = generator.choice([5, 6, 14, 40, 90])
        passage = " ".join(words[start : start + length])
        items.append((item_id, generator.edited(passage, length // 14)))
    items += [
        (150, " ".join(text.split(" ")[50:75])) for text in list(odd_texts.values())[:9]
    ]
    benchmark_df = with_conflicting_columns(
        create_df(spark, items + items[:9], ITEM_SCHEMA)
    )

    expected = list(expected_matches(odd_texts, items))
    assert 60 < len({item_id for _, item_id, _ in expected}) < 140
    assert_same_rows(
        find_contained_items(odd_docs, benchmark_df, block_bytes=block_bytes), expected
    )


def test_detects_non_contiguous_match_at_threshold(spark):
    filler = TextGenerator(1).text(5000)
    texts = [f"a b c d e f {filler} D E F G H", f"a b c d e f {filler}"]
    result_df = detect_contamination(
        create_documents_df(spark, texts),
        create_df(spark, [(7, "a b c d e f g h")], ITEM_SCHEMA),
    )
    assert collect_tuples(result_df.orderBy("doc_id")) == [
        (0, True, [7], 0.75),
        (1, False, [], None),
    ]


def test_sketch_grows_with_document_size_and_shrinks_with_item_size():
    assert sketch_bits(2**15, 24, 1e-6) == sketch_bits(2**10, 24, 1e-6) + 5
    assert sketch_bits(2**15, 384, 1e-6) < sketch_bits(2**15, 24, 1e-6) < 16


def test_empty_tables(spark, no_docs):
    assert detect_contamination(
        no_docs, create_df(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    result_df = detect_contamination(
        create_documents_df(spark, ["a"]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert collect_tuples(result_df) == [(0, False, [], None)]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    items = [
        (row["item_id"], row["text"])
        for row in read_snapshot_rows(sample_dir, "benchmark")
    ]
    result_df = queries.benchmark_leaks(spark, sample_dir)
    assert result_df.count() == len(sample_texts)
    matches_df = result_df.filter("contaminated").selectExpr(
        "doc_id", "explode(item_ids)"
    )
    assert_same_rows(
        matches_df, [match[:2] for match in expected_matches(sample_texts, items)]
    )
