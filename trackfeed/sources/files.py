"""Read and write folders of Parquet, ORC, JSON Lines, CSV or TSV files with lossless round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackfeed.storage import generate_unique_name

# Spark's text formats truncate timestamps to milliseconds by default.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_RFC_4180_OPTIONS = {
    "header": "true",
    "escape": '"',
    # This option defaults to NUL, which would drop NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SEPARATORS = {"csv": ",", "tsv": "\t"}
# Multiline CSV files are not splittable (one task reads each file), so keep them small.
_MAX_ROWS_PER_DELIMITED_FILE = 1_000_000


def write_folder(rows: DataFrame, folder: str, file_format: str = "parquet") -> None:
    """Overwrite the folder with ``rows``. Formats other than CSV, TSV and JSON use Spark defaults."""
    writer = rows.write.mode("overwrite")
    if file_format in _SEPARATORS:
        writer = writer.options(
            **_RFC_4180_OPTIONS,
            **_TIMESTAMP_FORMAT_OPTIONS,
            sep=_SEPARATORS[file_format],
        )
        writer.option("maxRecordsPerFile", _MAX_ROWS_PER_DELIMITED_FILE).csv(folder)
    elif file_format == "json":
        writer.options(**_TIMESTAMP_FORMAT_OPTIONS).json(folder)
    else:
        writer.format(file_format).save(folder)


def read_folder(
    spark: SparkSession,
    folder: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read files that share a schema. Without ``schema``, CSV and TSV columns are read as strings.

    A delimited file with a mismatched header fails the read instead of populating the wrong
    columns. Use :mod:`trackfeed.sources.csv_files` for folders with mixed headers.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    if file_format not in _SEPARATORS:
        return reader.format(file_format).load(folder)
    # Unquoted empty fields are null regardless of nullValue. Setting it to a unique sentinel
    # prevents quoted empty strings from being read as null too.
    return reader.options(
        **_RFC_4180_OPTIONS,
        sep=_SEPARATORS[file_format],
        multiLine=True,
        enforceSchema=False,
        nullValue=generate_unique_name("null"),
    ).csv(folder)


def delimited_table_options() -> dict[str, str]:
    """Return CSV table options for a lossless round trip, using a unique sentinel for null."""
    return {
        **_RFC_4180_OPTIONS,
        **_TIMESTAMP_FORMAT_OPTIONS,
        "multiLine": "true",
        "nullValue": generate_unique_name("null"),
    }


def store_folder(
    rows: DataFrame, folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the folder with ``rows`` and read them back."""
    write_folder(rows, folder, file_format)
    return read_folder(rows.sparkSession, folder, file_format, rows.schema)
