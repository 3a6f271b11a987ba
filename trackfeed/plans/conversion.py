"""File-based conversion, export and enrichment jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.exports import read_records, read_uniform_records
from trackfeed.operators.cleaning import nullify_tokens
from trackfeed.operators.joins import enrich
from trackfeed.operators.sets import union_with_label
from trackfeed.schemas import CSV_RECORD
from trackfeed.session import run_concurrently
from trackfeed.sources.csv_files import CHUNK_BYTES, read_csv_texts
from trackfeed.sources.files import read_folder, store_folder
from trackfeed.sources.versioned import overwrite_versioned, read_versioned

CONVERSION_FORMATS = ("parquet", "orc", "json", "tsv")
EXPORT_FORMATS = ("parquet", "orc", "json", "csv", "tsv")


def export_formats(
    df: DataFrame, folder: str, formats: Sequence[str] = EXPORT_FORMATS
) -> DataFrame:
    """Overwrite one subfolder per format with ``df``; return their union with a ``format`` column.

    ``df`` is computed once: the remaining formats are written concurrently from the first output.
    """
    first_df = store_folder(df, f"{folder}/{formats[0]}", formats[0])
    writes = (
        partial(store_folder, first_df, f"{folder}/{fmt}", fmt) for fmt in formats[1:]
    )
    output_dfs = [first_df, *run_concurrently(df.sparkSession, *writes)]
    return union_with_label("format", **dict(zip(formats, output_dfs, strict=True)))


def convert_csv(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Convert landed CSV exports to Parquet, ORC, JSON Lines and TSV."""
    return export_formats(
        _read_landed_records(spark, input_folder), output_folder, CONVERSION_FORMATS
    )


def convert_csv_to_versioned(
    spark: SparkSession, input_folder: str, table_folder: str
) -> DataFrame:
    """Commit the records of landed CSV exports as the next version of a table, and return it."""
    overwrite_versioned(_read_landed_records(spark, input_folder), table_folder)
    return read_versioned(spark, table_folder)


def enrich_csv(
    spark: SparkSession,
    data_folder: str,
    lookup_folder: str,
    key: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Join two CSV datasets on ``key``, reading all values as strings and empty strings as null.

    Files larger than ``piece_bytes`` are split across tasks, even if they contain quoted newlines.
    """
    data_df, lookup_df = (
        _read_string_columns(spark, f, piece_bytes)
        for f in (data_folder, lookup_folder)
    )
    return enrich(data_df, lookup_df, key)


def _read_string_columns(
    spark: SparkSession, folder: str, piece_bytes: int
) -> DataFrame:
    columns = [
        name.removeprefix("\ufeff")
        for name in read_folder(spark, folder, "csv").columns
    ]
    records_df = read_uniform_records(
        read_csv_texts(spark, folder, piece_bytes), columns
    )
    return nullify_tokens(records_df, tokens=[""])


def _read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_records(read_csv_texts(spark, folder)).select(*CSV_RECORD.names)
