"""Tests that LCP interval trees yield exactly the maximal repeats, covering all repeated windows."""

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, collect_tuples
from trackfeed.llm import queries
from trackfeed.llm.interval_tree import (
    common_prefix_lengths,
    maximal_intervals,
    prefix_intervals,
)
from trackfeed.llm.suffix_array import find_maximal_repeats, remove_repeats


def expected_cleaned_texts(texts, size=400):
    def hash_windows(data):
        return (
            hash(data[start : start + size]) for start in range(len(data) - size + 1)
        )

    window_counts = Counter(
        window_hash
        for text in texts.values()
        for window_hash in hash_windows(text.encode())
    )
    for doc_id, text in texts.items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if window_counts[window_hash] > 1:
                removal_mask[start : start + size] = b"\1" * size
        cleaned = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), sum(removal_mask), sum(
            is_removed for is_removed, _ in groupby(removal_mask)
        ), cleaned


def expected_repeats(texts, min_length):
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                contexts = text[:start][-1:] or doc_id, text[end : end + 1] or doc_id
                occurrences_by_substring[text[start:end]].append(
                    ((doc_id, start), *contexts)
                )
    for substring, occurrences in occurrences_by_substring.items():
        positions, left_contexts, right_contexts = map(frozenset, zip(*occurrences))
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            yield len(substring), len(positions), positions


def group_occurrences(occurrences_df):
    groups = defaultdict(set)
    for *repeat, doc_id, start in collect_tuples(occurrences_df):
        groups[tuple(repeat)].add((doc_id, start))
    return [
        (length, count, frozenset(positions))
        for (_, length, count), positions in groups.items()
    ]


def two_letter_texts():
    rng = Random(2)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    return [*texts, *texts[:3], "a" * 50, "ab" * 30, "aab" * 20]


def test_interval_tree_for_small_suffix_array():
    text = b"mississippi"
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = common_prefix_lengths([text[start:] for start in suffix_array])

    def to_prefix_counts(intervals):
        return {
            text[suffix_array[first] :][:length]: end - first
            for length, first, end in intervals
        }

    expected_nodes = {
        b"": 11,
        b"i": 4,
        b"issi": 2,
        b"p": 2,
        b"s": 4,
        b"si": 2,
        b"ssi": 2,
    }
    assert to_prefix_counts(prefix_intervals(lcp)) == expected_nodes
    maximal = maximal_intervals(lcp, [text[:start][-1:] for start in suffix_array], 1)
    assert to_prefix_counts(maximal) == {b"i": 4, b"issi": 2, b"p": 2, b"s": 4}


def test_finds_maximal_repeats_with_all_occurrences(spark):
    texts = two_letter_texts()
    assert_same_rows(
        group_occurrences(find_maximal_repeats(create_documents_df(spark, texts), 11)),
        expected_repeats(texts, 11),
    )


def test_size_limits_do_not_change_maximal_repeats(spark):
    texts = two_letter_texts()
    repeats_df = find_maximal_repeats(
        create_documents_df(spark, texts), 11, segment_bytes=25, max_part=12
    )
    assert_same_rows(group_occurrences(repeats_df), expected_repeats(texts, 11))


def test_duplicate_multi_segment_text_is_single_repeat(spark):
    text = Random(3).randbytes(10_000).hex()
    repeats_df = find_maximal_repeats(create_documents_df(spark, [text, text]))
    assert group_occurrences(repeats_df) == [(20_000, 2, frozenset({(0, 0), (1, 0)}))]


def test_repeats_in_oversized_partitions_are_complete(spark):
    texts = ["abcdefghijklmnop"] * 3 + ["0123456789-x"] * 3 + ["+0123456789"]
    repeats_df = find_maximal_repeats(
        create_documents_df(spark, texts), min_bytes=8, max_part=2
    )
    expected = [
        (16, 3, frozenset({(0, 0), (1, 0), (2, 0)})),
        (10, 4, frozenset({(3, 0), (4, 0), (5, 0), (6, 1)})),
        (12, 3, frozenset({(3, 0), (4, 0), (5, 0)})),
    ]
    assert_same_rows(group_occurrences(repeats_df), expected)


@pytest.mark.parametrize("bounds", [{}, {"segment_bytes": 300, "max_part": 20}])
def test_edge_case_rows(odd_docs, odd_texts, bounds):
    result = remove_repeats(odd_docs, **bounds).selectExpr(
        "doc_id", "n_bytes", "n_bytes - length(kept)", "size(removed)", "kept"
    )
    assert_same_rows(result, expected_cleaned_texts(odd_texts))


def test_size_limits_do_not_change_removal_in_periodic_texts(spark):
    texts = two_letter_texts()
    result = remove_repeats(
        create_documents_df(spark, texts), min_bytes=16, segment_bytes=25, max_part=12
    )
    expected = [
        (doc_id, cleaned)
        for doc_id, *_, cleaned in expected_cleaned_texts(dict(enumerate(texts)), 16)
    ]
    assert_same_rows(result.select("doc_id", "kept"), expected)


def test_empty_table(no_docs):
    assert remove_repeats(no_docs).isEmpty() and find_maximal_repeats(no_docs).isEmpty()


def test_repeated_bytes_query(spark, sample_dir, sample_texts):
    expected = [
        (*row, sha256(cleaned).hexdigest())
        for *row, cleaned in expected_cleaned_texts(sample_texts)
    ]
    assert_same_rows(queries.repeated_bytes(spark, sample_dir), expected)
