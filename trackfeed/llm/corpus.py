"""Helpers for normalizing and materializing the document tables that the operators consume."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.session import using_settings
from trackfeed.storage import materialize, materialized

_SMALL_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}
_STEP_SETTINGS = {
    # A materialized step is never recomputed, so delete its shuffle files without waiting for GC.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_BATCH_SETTINGS,
}


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that executor loss recomputes at most one step."""
    with using_settings(rows.sparkSession, _STEP_SETTINGS):
        return materialize(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result like :func:`stored`, freeing its storage on exit."""
    with ExitStack() as stack:
        with using_settings(rows.sparkSession, _STEP_SETTINGS):
            materialized_rows = stack.enter_context(materialized(rows))
        yield materialized_rows


def collect_as_arrow(summary: DataFrame) -> pa.Table:
    """Collect a small ``summary`` of a large corpus, using the batch size of :func:`stored`."""
    with using_settings(summary.sparkSession, _SMALL_BATCH_SETTINGS):
        return summary.toArrow()


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Keep the row with the greatest ``content`` for each ``key``, dropping null keys.

    Runs one job on the keys alone first, so a table without duplicates is not shuffled.
    """
    rows = rows.filter(F.isnotnull(key))
    if rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1").count() == 0:
        return rows
    packed_rows = rows.select(key, content, F.struct("*").alias("row"))
    sort_key = F.struct(content, F.col("row").cast("string"))
    return (
        packed_rows.groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per document: bigint ``doc_id``, non-null ``text`` and ``extra_columns``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_key(docs).select(
        F.col("doc_id").cast("long"), text, *extra_columns
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total UTF-8 size of the texts in bytes. Triggers one Spark job."""
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def filter_documents_by_id(docs: DataFrame, ids_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``ids_to_keep``, preserving all columns."""
    ids = ids_to_keep.select("doc_id").alias("kept")
    return (
        deduplicate_by_key(docs)
        .alias("docs")
        .join(ids, F.expr("docs.doc_id = kept.doc_id"), "semi")
    )


def split_into_byte_blocks(
    rows: DataFrame, data: Column, size: int, overlap: int = 0
) -> DataFrame:
    """Split each document's binary ``data`` into rows of ``doc_id``, ``origin`` and ``block``.

    A block starts every ``size`` bytes, at offset ``origin``, and overlaps the next block by
    ``overlap`` bytes. Empty data produces one empty block.
    """
    last_offset = F.greatest(F.length("data") - overlap - 1, F.lit(0))
    offset = F.explode(F.sequence(F.lit(0), last_offset, F.lit(size))).alias("origin")
    block = F.substring("data", F.col("origin") + 1, F.lit(size + overlap)).alias(
        "block"
    )
    binary_docs = rows.select("doc_id", data.alias("data"))
    return binary_docs.select("*", offset).select("doc_id", "origin", block)
