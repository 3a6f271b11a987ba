"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from functools import partial
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from trackfeed.llm.arrays import Batches, iter_chunks
from trackfeed.llm.corpus import split_into_byte_blocks, prepare_texts
from trackfeed.llm.words import Words

TOKEN_ID_DTYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 600_000
_WORDS_PER_CALL = 2000
# Matches a word of Latin letters (unaffected by Unicode normalization) and trailing punctuation.
_PLAIN_WORD = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!-&(-/:;?]*)$"
_PROBE_TEXT = (
    " It's  a\tTest,\r\nof 12 WORDS: Née\x0bO'Neil ?!\x0c<a b>\n\nÉtéß*** end. "
)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, separator_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``separator_id`` and split it every ``max_tokens`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` token offset, its ``length``,
    and its ``ids`` as little-endian 32-bit integers. ``tokenizer_path`` points to a ``tokenizers``
    JSON file, which only needs to exist on the driver. A null or empty text yields only the
    separator. See :mod:`trackfeed.llm` for other edge cases.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    texts = prepare_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    encoded = texts.mapInArrow(
        partial(_encode, definition=definition), "doc_id long, ids binary"
    )
    ids = F.concat("ids", F.lit(np.array(separator_id, TOKEN_ID_DTYPE).tobytes()))
    return split_into_byte_blocks(
        encoded, ids, max_tokens * TOKEN_ID_DTYPE.itemsize
    ).selectExpr(
        "doc_id",
        f"int(origin DIV {max_tokens * TOKEN_ID_DTYPE.itemsize}) AS piece",
        f"origin DIV {TOKEN_ID_DTYPE.itemsize} AS start",
        f"length(block) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "block AS ids",
    )


def _encode(batches: Batches, definition: Broadcast) -> Batches:
    # Spark gives each task one core, so the tokenizer must not start threads of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Per-word encoding is much faster, and is correct for tokenizers that lowercase and discard
    # whitespace. Check for this by comparing both encoders on a probe with all special tokens.
    special_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = pa.array([_PROBE_TEXT + " ".join(special_tokens)])
    encode_by_word = _WordEncoder(tokenizer)
    encode_full_text = partial(_encode_whole, tokenizer)
    encode = (
        encode_by_word
        if encode_by_word(probe) == encode_full_text(probe)
        else encode_full_text
    )
    for chunk in iter_chunks(batches):
        yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": encode(chunk["text"])})


def _encode_whole(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings],
        pa.binary(),
    )


class _WordEncoder:
    """Per-word encoder that lowercases plain words and passes them directly to the BPE model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        bpe_tokenizer = Tokenizer(tokenizer.model)
        bpe_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._stems = _CachedTokenizer(bpe_tokenizer)
        self._others = _CachedTokenizer(tokenizer)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = Words(texts)
        stems, punctuation = pc.extract_regex(words.distinct, _PLAIN_WORD).flatten()
        ids = pc.binary_join_element_wise(
            self._stems.ids_of(pc.utf8_lower(stems.fill_null(""))),
            self._others.ids_of(pc.coalesce(punctuation, words.distinct)),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.bounds, ids.take(words.codes)), b""
        )


class _CachedTokenizer:
    """Tokenizer wrapper with a bounded cache to avoid re-encoding frequent words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[str, bytes] = {}

    def ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be seen first.
            self._known = dict(islice(self._known.items(), _WORD_CACHE_SIZE // 2))
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cache_misses = [word for word in distinct_words if word not in self._known]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            self._learn(cache_misses[start : start + _WORDS_PER_CALL])
        return pa.array(list(map(self._known.get, distinct_words)), pa.binary()).take(
            encoded.indices
        )

    def _learn(self, words: list[str]) -> None:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
            * TOKEN_ID_DTYPE.itemsize
        )
        self._known.update(
            zip(words, (ids[a:b] for a, b in pairwise(offsets.tolist())))
        )
