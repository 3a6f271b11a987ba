"""Exact deduplication by deterministic block encoding, using only DataFrame operations.

Blocks are dictionary-encoded, so each distinct block gets a unique integer ID (its ``name``).
Encoding adjacent pairs of IDs in the same way halves each text until one ID remains, which two
texts share if and only if they are equal; see Karp, Miller and Rosenberg, "Rapid identification of
repeated patterns in strings, trees and arrays" (1972). Hashes only assign values to sort buckets,
so a collision cannot merge two texts, and no shuffle key is longer than one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackfeed.llm.corpus import (
    split_into_byte_blocks,
    stored,
    stored_meanwhile,
    prepare_texts,
)
from trackfeed.operators.joins import hot_key_salt_counts, salted_join

BLOCK_BYTES = 2048

_SORT_BUCKETS = 2**24


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the highest ID per group.

    Returns one row per document with ``doc_id``, its group's ``keep_id`` and ``group_size``, and a
    ``kept`` flag. Null and empty texts form one group, and duplicate rows count once. See
    :mod:`trackfeed.llm` for other edge cases.
    """
    content_ids = assign_content_ids(docs, block_bytes)
    groups = content_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return salted_join(content_ids, groups, ["level", "name"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"
    )


def assign_content_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign each ``doc_id`` a (``level``, ``name``) pair, shared exactly when texts are equal.

    Pairs are only comparable within a single call.
    """
    data = ascii_lower(F.col("text")).cast("binary")
    blocks = split_into_byte_blocks(
        prepare_texts(docs), data, block_bytes
    ).withColumnRenamed("origin", "place")
    with stored_meanwhile(blocks) as blocks:
        levels = [_dictionary_encode(blocks, ["block"])]
    max_blocks = levels[0].agg(F.max(F.size("names"))).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_dictionary_encode(_adjacent_pairs(levels[-1]), ["head", "tail"]))
    ids_by_level = [
        encoded_docs.filter("size(names) = 1").selectExpr(
            "doc_id", f"{level} AS level", "names[0] AS name"
        )
        for level, encoded_docs in enumerate(levels)
    ]
    return reduce(DataFrame.unionByName, ids_by_level)


def _adjacent_pairs(encoded_docs: DataFrame) -> DataFrame:
    """Pair adjacent IDs in documents with more than one, padding odd lengths with reserved ID 0."""
    return (
        encoded_docs.filter("size(names) > 1")
        .selectExpr("*", "explode(sequence(0, size(names) - 1, 2)) AS place")
        .selectExpr(
            "doc_id",
            "place",
            "names[place] AS head",
            "coalesce(get(names, place + 1), 0) AS tail",
        )
    )


def _dictionary_encode(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Encode values as integer IDs and collect them per ``doc_id`` as ``names``, sorted by ``place``.

    An ID combines the value's sort bucket with its dense rank in that bucket. Hot buckets are
    salted (the ``lane`` column) to mitigate skew. Their distinct values are replicated to every
    salt, so ranks are consistent across salts.
    """
    rows = rows.withColumn(
        "bucket", F.pmod(F.xxhash64(*value_columns), F.lit(_SORT_BUCKETS))
    )
    num_salts = hot_key_salt_counts(rows, ["bucket"])
    if num_salts is None:
        salted = rows.withColumn("lane", F.lit(0))
    else:
        hot_values = (
            rows.filter(num_salts > 1).select("bucket", *value_columns).distinct()
        )
        replicated = hot_values.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        salted = rows.withColumn(
            "lane", F.pmod(F.xxhash64("doc_id", "place"), num_salts)
        )
        salted = salted.unionByName(replicated, allowMissingColumns=True)
    rank = F.dense_rank().over(
        Window.partitionBy("bucket", "lane").orderBy(*value_columns)
    )
    value_id = rank.cast("long") * _SORT_BUCKETS + F.col("bucket")
    encoded = salted.select("doc_id", "place", value_id.alias("name")).filter(
        "doc_id IS NOT NULL"
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    return stored(encoded.groupBy("doc_id").agg(ordered_ids.alias("names")))
