"""Streaming ingestion of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfeed.feeds.exports import read_records
from trackfeed.operators.dedup import keep_first
from trackfeed.operators.joins import join_on, lookup_join
from trackfeed.operators.narrowing import prefilter_by_keys
from trackfeed.schemas import CSV_FILE_LOG
from trackfeed.sources.batch_folder import BatchFolder
from trackfeed.sources.csv_files import (
    CHUNK_BYTES,
    compute_file_digests,
    load_file_texts,
)
from trackfeed.streaming.runs import StreamConfig, computed_once


def start_csv_landing(
    files_df: DataFrame,
    record_sink: BatchFolder,
    file_log: BatchFolder,
    config: StreamConfig,
    chunk_bytes: int = CHUNK_BYTES,
) -> StreamingQuery:
    """Append the records of each new file, deduplicating files by content.

    ``files_df`` has ``file_id``, ``landed_at`` and ``csv_text``; see ``read_csv_stream``. The file
    log stores each file's SHA-256 digest and is the stream's only state. A batch reads only earlier
    batches' log entries and writes its own last, so replays are idempotent for both outputs.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = file_log.read(batch_df.sparkSession, CSV_FILE_LOG, before=batch_id)
        digests_df = compute_file_digests(batch_df)
        with computed_once(digests_df), computed_once(
            _mark_duplicate_files(digests_df, history_df)
        ) as entries_df:
            duplicates_df = entries_df.filter("duplicate_of IS NOT NULL").select(
                "file_id"
            )
            new_files_df = lookup_join(
                batch_df, duplicates_df, ["file_id"], "left_anti"
            )
            loaded_df = record_sink.write(
                read_records(load_file_texts(new_files_df, chunk_bytes)), batch_id
            )
            counts_df = loaded_df.groupBy("file_id").agg(
                F.count("*").alias("records_loaded")
            )
            log_df = entries_df.join(counts_df, "file_id", "left").fillna(
                {"records_loaded": 0}
            )
            file_log.write(log_df.select(*CSV_FILE_LOG.names), batch_id)

    return config.start(files_df, process_batch)


def _mark_duplicate_files(digests_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Add ``duplicate_of``. Already logged files have a null ``landed_at``, so they sort first."""
    existing_df = prefilter_by_keys(
        history_df.filter("duplicate_of IS NULL"), digests_df, ["digest"]
    )
    candidates_df = digests_df.unionByName(
        existing_df.select("file_id", "digest"), allowMissingColumns=True
    )
    originals_df = keep_first(candidates_df, ["digest"], ["landed_at", "file_id"])
    joined_df = join_on(
        digests_df, originals_df.selectExpr("digest", "file_id AS original"), ["digest"]
    )
    return joined_df.selectExpr(
        "file_id", "digest", "nullif(original, file_id) AS duplicate_of"
    )
