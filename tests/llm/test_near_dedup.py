"""Test that the Jaccard join finds the same groups as a brute-force all-pairs comparison."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import TextGenerator, create_documents_df, build_shingle_set
from tests.support import assert_same_rows, collect_tuples
from trackfeed.llm import near_dedup, queries, verification
from trackfeed.llm.near_dedup import near_duplicate_groups, find_similar_pairs


def expected_groups(texts, threshold=0.75, width=5):
    shingle_sets = {
        doc_id: build_shingle_set(text, width) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    min_similarity = Fraction(str(threshold))
    for (id_a, a), (id_b, b) in combinations(shingle_sets.items(), 2):
        if (
            id_b not in groups[id_a]
            and (overlap := len(a & b))
            and overlap >= min_similarity * len(a | b)
        ):
            groups.update(dict.fromkeys(merged := groups[id_a] | groups[id_b], merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids), len(ids))
        for doc_id, ids in groups.items()
    ]


def test_edge_cases_match_brute_force(odd_docs, odd_texts):
    expected = expected_groups(odd_texts)
    assert len({size for *_, size in expected}) > 4
    assert_same_rows(near_duplicate_groups(odd_docs), expected)


@pytest.mark.parametrize(
    "threshold, class_limits", [(0.75, (2, 60)), (0.6, (1, 20, 70))]
)
def test_groups_sets_with_only_frequent_tokens(spark, threshold, class_limits):
    generator = TextGenerator(5)
    vocabulary = [f"w{n}" for n in range(90)]
    templates = [
        generator.sample(vocabulary, generator.choice([2, 4, 9, 17, 33]))
        for _ in range(40)
    ]
    texts = [
        " ".join(
            word if generator.random() < 0.85 else generator.choice(vocabulary)
            for word in template
        )
        for template in generator.choices(templates, k=400)
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts), threshold, 1, class_limits, 300
    )
    assert_same_rows(result_df, expected_groups(dict(enumerate(texts)), threshold, 1))


def test_finds_all_similar_pairs_of_distinct_sets(odd_docs, odd_texts):
    shingle_sets = {
        doc_id: frozenset(build_shingle_set(text)) for doc_id, text in odd_texts.items()
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    similarities = (
        (a, b, len(a & b) / len(a | b)) for a, b in combinations(canonical_ids, 2)
    )
    pairs_df, membership_df = find_similar_pairs(
        odd_docs, class_limits=(3, 100), block_tokens=20_000
    )
    expected = [
        (*sorted((canonical_ids[a], canonical_ids[b])), j)
        for a, b, j in similarities
        if j >= 0.75
    ]
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        membership_df,
        [(n, canonical_ids.get(shingles, n)) for n, shingles in shingle_sets.items()],
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    words = [f"w{n}" for n in range(140)]
    texts = [" ".join([*words, f"own{n}"]) for n in range(3000)]
    texts += [" ".join(words[:100]), " ".join(words[40:])]
    original_per_tile = verification._per_tile
    tile_row_counts = []

    # Count here: the tiles are only readable until the operator releases their underlying sets.
    def per_tile_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_per_tile(tiles_df, *args)

    with patch.object(verification, "_per_tile", per_tile_spy):
        result_df = near_duplicate_groups(
            create_documents_df(spark, texts), class_limits=(32, 1000)
        )
    groups_df = result_df.select("component_id", "component_size").distinct()
    assert_same_rows(groups_df, [(0, 3000), (3000, 1), (3001, 1)])
    assert 3000 <= sum(tile_row_counts) < 5 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    result_df = near_duplicate_groups(create_documents_df(spark, texts)).orderBy(
        "doc_id"
    )
    assert collect_tuples(result_df) == [
        (0, 3, 0, 2),
        (1, 4, 0, 2),
        (2, 2, 2, 1),
        (3, 3, 3, 1),
    ]


def test_similar_sets_share_a_signature_and_combinations_reduce_false_positives():
    rng = np.random.default_rng(1)
    similarity = Fraction(3, 4)
    false_positives = Counter()
    tokens = np.sort(rng.integers(2**64, size=120, dtype=np.uint64))

    def get_signatures(indices, level):
        cells = near_dedup._cells_per_class(32, similarity, 2)
        levels = np.full(len(indices), level)
        min_overlap = math.ceil(similarity * len(indices))
        return set(
            near_dedup._compute_signatures(
                tokens[np.sort(indices)], levels, 32, min_overlap, cells
            )[0]
        )

    for _ in range(200):
        pool = rng.permutation(120)
        dissimilar = rng.permutation(120)[:35]
        for level in (32, 33, 34):
            assert get_signatures(pool[:35], level) & get_signatures(pool[5:40], level)
            false_positives[level] += bool(
                get_signatures(pool[:35], level) & get_signatures(dissimilar, level)
            )
    assert false_positives[32] > false_positives[33] > false_positives[34]


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir), expected_groups(sample_texts)
    )
