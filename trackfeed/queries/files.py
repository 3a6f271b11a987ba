"""Jobs that read, validate and convert CSV exports and other file formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.exports import check_headers, read_records
from trackfeed.plans import conversion
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table
from trackfeed.sources.files import write_folder


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exports into one schema, tracking source files and flagging bad field counts."""
    return read_records(
        read_snapshot_table(spark, data_dir, "csv_exports").select(
            "file_id", "csv_text"
        )
    )


def check_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each export's header differs from the expected columns."""
    return check_headers(
        read_snapshot_table(spark, data_dir, "csv_exports").select(
            "file_id", "csv_text"
        )
    )


def convert_csv_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to four formats and read the records back from each."""
    sandbox = Sandbox(spark, data_dir)
    return conversion.convert_csv(
        spark, sandbox.csv_folder(), sandbox.path("converted")
    )


def convert_csv_versioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV exports to a versioned table with a commit log and read it back."""
    sandbox = Sandbox(spark, data_dir)
    return conversion.convert_csv_to_versioned(
        spark, sandbox.csv_folder(), sandbox.path("records")
    )


ARRIVALS_PER_FORMAT_SQL = """
SELECT unnest(['parquet', 'orc', 'json', 'csv', 'tsv']) AS format, * FROM arrivals
"""


def round_trip_typed_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``arrivals`` to five formats and read each back with the original types."""
    sandbox = Sandbox(spark, data_dir)
    return conversion.export_formats(sandbox.read("arrivals"), sandbox.path("exported"))


FEED_WITH_LINES_SQL = """
SELECT nullif(COLUMNS(*), '') FROM (
    SELECT line, id::VARCHAR AS id, timedetails, status, reason, delay_time, route,
        line_code, transport_mode, operator_name, district
    FROM status_feed JOIN line_lookup USING (line) WHERE line <> ''
)
"""


def enrich_csv_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed and the line lookup as CSV files, then join them on ``line``."""
    sandbox = Sandbox(spark, data_dir)
    write_folder(
        sandbox.read("status_feed").drop("landed_at"), sandbox.path("feed"), "csv"
    )
    write_folder(sandbox.read("line_lookup"), sandbox.path("lookup"), "csv")
    return conversion.enrich_csv(
        spark, sandbox.path("feed"), sandbox.path("lookup"), "line"
    )
