"""Test that packing includes every token exactly once and local search reduces the sequence count."""

import os
from collections import defaultdict
from itertools import combinations, permutations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import create_documents_df
from tests.support import assert_same_rows, collect_tuples
from trackfeed.llm import queries
from trackfeed.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    improve_by_swaps,
    pack_pieces,
)
from trackfeed.llm.token_ids import tokenize_documents


def tokenizer_path(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(texts, size, name=queries.TOKENIZER):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), size)):
            piece_tokens = ids[start : start + size]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def get_sequence_lengths(packed_df):
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


def test_swaps_reduce_best_fit_bin_count():
    lengths = np.array([4, 4, 3, 3, 3, 3])
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (
        len(set(initial_bins)),
        len(set(improve_by_swaps(lengths, initial_bins, 10))),
    ) == (3, 2)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 41), min_size=1, max_size=30).map(np.array), st.booleans()
)
def test_search_stops_at_lower_bound_or_local_optimum(lengths, from_best_fit):
    initial_bins = (
        best_fit_decreasing(lengths, 41) if from_best_fit else np.arange(len(lengths))
    )
    bins = improve_by_swaps(lengths, initial_bins, 41)
    bin_contents = [lengths[bins == bin_id].tolist() for bin_id in set(bins)]
    assert max(map(sum, bin_contents)) <= 41
    assert (
        bin_count_lower_bound(lengths, 41)
        <= len(bin_contents)
        <= len(set(initial_bins))
    )
    if len(bin_contents) > bin_count_lower_bound(lengths, 41):
        for source, target in permutations(bin_contents, 2):
            candidate_sizes = [*source, *map(sum, combinations(source, 2))]
            for delta in (
                outgoing - incoming
                for outgoing in candidate_sizes
                for incoming in (0, *target)
            ):
                assert not (
                    0 < delta <= 41 - sum(target) and sum(target) + delta > sum(source)
                )


def test_edge_cases_round_trip_through_packed_sequences(odd_docs, odd_texts):
    packed_df = pack_pieces(
        tokenize_documents(odd_docs, tokenizer_path(), 256), 256, group_pieces=500
    )
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"), expected_pieces(odd_texts, 256)
    )
    assert max(get_sequence_lengths(packed_df)) == 256
    sequences = dict(
        collect_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    for ids, sequence_id, offset in collect_tuples(
        packed_df.select("ids", "sequence_id", "offset")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_special_characters_match_reference_tokenizer(spark, name):
    texts = [
        "it's  'S\u0301 \u0301e J\u030c ΟΔΟΣ İ x\xa0y \x1c\x85 12,5\r\n<|endoftext|> <|ENDOFTEXT|>",
        "Word word. word, WORD!! word'. '. .'s Éa, éa ß. ÿ µ. ª × a.b., 日本語。 🙂. \x00",
    ]
    pieces_df = tokenize_documents(
        create_documents_df(spark, texts), tokenizer_path(name), 16
    )
    assert_same_rows(pieces_df, expected_pieces(dict(enumerate(texts)), 16, name))


def test_empty_table(no_docs):
    assert pack_pieces(queries.tokenize_with_checksums(no_docs), 2048).isEmpty()


def test_query_packs_all_pieces_near_optimally(spark, sample_dir, sample_texts):
    packed_df = queries.packed_sequences(spark, sample_dir)
    expected = [(*row, crc32(ids)) for *row, ids in expected_pieces(sample_texts, 2048)]
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048 + 1
