"""Queries that run the corpus operators on a directory of Parquet tables with production settings.

Texts and token ids are returned as digests to keep results small and easy to compare.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.llm.corpus import prepare_texts
from trackfeed.llm.decontamination import detect_contamination
from trackfeed.llm.exact_dedup import ascii_lower, find_exact_duplicates
from trackfeed.llm.near_dedup import near_duplicate_groups
from trackfeed.llm.packing import pack_pieces
from trackfeed.llm.quality import classify_quality
from trackfeed.llm.sharding import assign_shards
from trackfeed.llm.substrings import remove_repeated_passages
from trackfeed.llm.suffix_array import remove_repeats
from trackfeed.llm.token_ids import tokenize_documents
from trackfeed.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

SEQUENCE_TOKENS = 2048
SHARDS = 16
TOKENIZER = "word_bpe_49k.json"
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality and not labelled as toxic."""
    labels = table(spark, data_dir, "labels")
    return labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit a sequence and add an ``ids_crc32`` checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    pieces = tokenize_documents(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and flag the documents to keep."""
    return classify_quality(
        table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into training sequences of at most 2,048 tokens."""
    pieces = tokenize_with_checksums(table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word windows seen earlier in the corpus and summarize each remaining text."""
    return remove_repeated_passages(
        table(spark, data_dir, "documents"), window=20
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(r.host) DESC, length(r.path) DESC) = 1
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page."""
    return classify_urls(table(spark, data_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 75% of the shingles of any benchmark item."""
    return detect_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


EXACT_COPIES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and identify the document to keep in each group."""
    docs = table(spark, data_dir, "documents")
    digest = F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256")
    return find_exact_duplicates(docs).join(
        prepare_texts(docs).select("doc_id", digest), "doc_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeats of at least 400 bytes and summarize each remaining text."""
    return remove_repeats(
        table(spark, data_dir, "documents"), min_bytes=400
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size."""
    docs = table(spark, data_dir, "documents")
    checksums = prepare_texts(docs).selectExpr("doc_id", "crc32(text) AS text_crc32")
    assignments = (
        assign_shards(docs, SHARDS)
        .join(checksums, "doc_id")
        .withColumn("law", F.lit("bytes"))
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
