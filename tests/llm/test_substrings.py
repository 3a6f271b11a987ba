"""Tests that difference-cover anchors remove the same words as a brute-force window scan."""

from hashlib import sha256
from unittest.mock import patch

import pytest

from tests.llm.corpora import create_documents_df, split_words
from tests.support import assert_same_rows
from trackfeed.llm import queries
from trackfeed.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def expected_cleaned_texts(texts, window=20):
    seen = set()
    for doc_id, text in texts.items():
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        cleaned = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), cleaned


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [3, 20, 64])
def test_edge_case_rows(odd_docs, odd_texts, window):
    with patch("trackfeed.llm.parcels.BUCKET_RECORDS", 5000):
        result = remove_repeated_passages(odd_docs, window)
    assert_same_rows(result.drop("removed"), expected_cleaned_texts(odd_texts, window))


def test_detects_window_length_passage_at_every_alignment(spark):
    def make_text(case_id, prefix_length, length, copy):
        filler = [f"{case_id}-{copy}-{n}" for n in range(prefix_length)]
        return " ".join(filler + [f"{case_id}-{n}" for n in range(length)])

    cases = [
        (a, b, length) for a in range(13) for b in range(13) for length in (19, 20)
    ]
    texts = [
        make_text(n, case[copy], case[2], copy)
        for copy in (0, 1)
        for n, case in enumerate(cases)
    ]
    result = remove_repeated_passages(create_documents_df(spark, texts))
    spans_df = result.selectExpr("doc_id", "inline(removed)")
    expected = [
        (len(cases) + n, b, b + 20)
        for n, (_, b, length) in enumerate(cases)
        if length == 20
    ]
    assert_same_rows(spans_df, expected)


def test_empty_table(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()


def test_repeated_passages_query(spark, sample_dir, sample_texts):
    expected = [
        (*row, sha256(cleaned.encode()).hexdigest())
        for *row, cleaned in expected_cleaned_texts(sample_texts)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)
