"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the directory containing
the ``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns,
regardless of their names. Every stage drops rows with a null ``doc_id``, deduplicates on ``doc_id``
by keeping the row with the maximum text value, treats null text as empty, processes long texts
without truncation, and returns an empty table for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.llm.corpus import filter_documents_by_id, stored
from trackfeed.llm.decontamination import detect_contamination
from trackfeed.llm.exact_dedup import find_exact_duplicates
from trackfeed.llm.near_dedup import near_duplicate_groups
from trackfeed.llm.packing import pack_pieces
from trackfeed.llm.quality import classify_quality
from trackfeed.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    table,
    trusted_ids,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or low similarity to trusted documents in the same language."""
    return filter_documents_by_id(
        docs, classify_quality(docs, trusted_ids(spark, sf_dir)).filter("keep")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the highest ID."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group. Documents with no words are all kept."""
    return filter_documents_by_id(
        docs, near_duplicate_groups(docs).filter("doc_id = component_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with no words are kept."""
    contamination_df = detect_contamination(docs, table(spark, sf_dir, "benchmark"))
    return filter_documents_by_id(docs, contamination_df.filter("NOT contaminated"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token IDs and sequence position. Empty text yields one separator token."""
    return pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
