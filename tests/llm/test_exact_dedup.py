"""Test that block-based deduplication groups texts if and only if they match, ignoring ASCII case."""

from collections import defaultdict
from itertools import product
from unittest.mock import patch

from tests.llm.corpora import create_documents_df, lowercase_ascii
from tests.support import assert_same_rows, duckdb_result, get_physical_plan
from trackfeed import storage
from trackfeed.llm import queries
from trackfeed.llm.exact_dedup import find_exact_duplicates


def expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[lowercase_ascii(text)].append(doc_id)
    return [
        (n, max(ids), len(ids), n == max(ids)) for ids in groups.values() for n in ids
    ]


def test_groups_edge_cases_without_python_udfs(odd_docs, odd_texts):
    with patch.object(storage, "_store", wraps=storage._store) as store_spy:
        result_df = find_exact_duplicates(odd_docs)
    assert_same_rows(result_df, expected_groups(odd_texts))
    for df in (result_df, *(call.args[0] for call in store_spy.call_args_list)):
        assert not any(
            keyword in get_physical_plan(df)
            for keyword in ("Python", "Arrow", "SinglePartition")
        )


def test_block_ids_stay_distinct_when_all_hashes_collide(spark):
    texts = [
        "".join(letters) for size in range(8) for letters in product("aB", repeat=size)
    ]
    texts += [text.swapcase() for text in texts[::3]]
    with patch("trackfeed.llm.exact_dedup._SORT_BUCKETS", 1):
        result_df = find_exact_duplicates(
            create_documents_df(spark, texts), block_bytes=2
        )
    assert_same_rows(result_df, expected_groups(dict(enumerate(texts))))


def test_empty_table(no_docs):
    assert find_exact_duplicates(no_docs).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = duckdb_result(
        sample_dir, queries.EXACT_COPIES_SQL, ["documents"]
    )
    result_df = queries.exact_copies(spark, sample_dir)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
