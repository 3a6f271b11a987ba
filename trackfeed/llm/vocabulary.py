"""Tokenization for the shape model: frequent words get their own token, others a word-shape token.

A small vocabulary makes the model score writing style rather than topic. Word shapes preserve the
features that distinguish junk from prose: capitalization, trailing symbols and length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm.arrays import Batches, iter_chunks, ngram_columns, is_run_start
from trackfeed.llm.corpus import stored
from trackfeed.llm.words import Words

TOKEN_DTYPE = np.dtype("<u2")

_START, _END, _SAME_AGAIN, _FIRST_SHAPE = range(4)
_CASE_PREDICATES = ("utf8_is_lower", "utf8_is_title", "utf8_is_upper")
# Suffix classes (last two characters): alphanumeric, clause punctuation, sentence end, one symbol.
_SUFFIX_PATTERNS = (
    r"[\pL\pM\pN]$",
    r"[\pL\pM\pN][,;:]$",
    r"[\pL\pM\pN][.?!]$",
    r"[\pL\pM\pN].$",
)
_LENGTH_LIMITS = (3, 9, 20)
_FIRST_WORD_ID = _FIRST_SHAPE + (len(_CASE_PREDICATES) + 1) * (
    len(_SUFFIX_PATTERNS) + 1
) * (len(_LENGTH_LIMITS) + 1)
_MIN_WORD_COUNT = 5


def frequent_words(texts: DataFrame, size: int) -> list[str]:
    """Return the ``size`` most frequent words in ``texts``, excluding rare and overlong words."""
    counts = texts.select("text").mapInArrow(_count_words, "word string, uses long")
    totals = counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    top_words = (
        totals.filter(F.col("uses") >= _MIN_WORD_COUNT)
        .orderBy(F.desc("uses"), "word")
        .limit(size)
    )
    return [
        word
        for _, word in sorted(
            (-count, word) for word, count in stored(top_words).collect()
        )
    ]


def _count_words(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = Words(chunk["text"])
        frequencies = np.bincount(words.codes, minlength=len(words.distinct))
        counts = pa.record_batch({"word": words.distinct, "uses": frequencies})
        yield counts.filter(
            pc.less_equal(pc.utf8_length(words.distinct), _LENGTH_LIMITS[-1])
        )


def token_count(vocabulary: list[str]) -> int:
    """Return the number of token ids for this vocabulary, including special and shape tokens."""
    return _FIRST_WORD_ID + len(vocabulary)


def _tokenize(texts: pa.Array, vocabulary: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token ids and the word count of each text.

    Shapes hide repetition, so an immediately repeated out-of-vocabulary word gets a special token.
    """
    words = Words(texts)
    vocab_indices = pc.index_in(
        words.distinct, pa.array(vocabulary, words.distinct.type)
    )
    token_lookup = pc.coalesce(
        pc.add(vocab_indices, _FIRST_WORD_ID),
        _FIRST_SHAPE + _word_shapes(words.distinct),
    )
    row_indices = np.arange(len(texts))
    tokens = token_lookup.to_numpy().astype(TOKEN_DTYPE).take(words.codes)
    tokens[
        (tokens < _FIRST_WORD_ID) & ~is_run_start(words.codes, words.each(row_indices))
    ] = _SAME_AGAIN
    return tokens, words.counts


def ngrams(
    texts: pa.Array, vocabulary: list[str], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and last ``order`` tokens for each word and end-of-text marker."""
    tokens, counts = _tokenize(texts, vocabulary)
    token_ngrams = np.stack(ngram_columns(tokens, counts, order, _START, _END)).T
    return np.repeat(np.arange(len(texts)), counts + 1), token_ngrams


def _word_shapes(words: pa.Array) -> np.ndarray:
    def find_first_match(conditions: list[pa.Array]) -> np.ndarray:
        masks = [condition.to_numpy(zero_copy_only=False) for condition in conditions]
        return np.select(masks, range(len(masks)), len(masks))

    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    suffix_lookup = find_first_match(
        [
            pc.match_substring_regex(suffixes.dictionary, pattern)
            for pattern in _SUFFIX_PATTERNS
        ]
    )
    suffix_class = suffix_lookup[suffixes.indices.to_numpy()]
    case_class = np.full(len(words), len(_CASE_PREDICATES))
    for case_id, predicate in enumerate(_CASE_PREDICATES):
        unclassified = np.flatnonzero(case_class == len(_CASE_PREDICATES))
        is_match = pc.call_function(
            predicate, [words.take(unclassified) if case_id else words]
        )
        case_class[unclassified[is_match.to_numpy(zero_copy_only=False)]] = case_id
    length_bucket = np.searchsorted(_LENGTH_LIMITS, pc.utf8_length(words).to_numpy())
    return (case_class * (len(_SUFFIX_PATTERNS) + 1) + suffix_class) * (
        len(_LENGTH_LIMITS) + 1
    ) + length_bucket
