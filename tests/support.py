"""Helpers for building test data, simulating job failures and comparing results."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from itertools import product
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from trackfeed.cli.parser import build_parser, run_job
from trackfeed.queries.sandbox import SNAPSHOT_TABLES
from trackfeed.sources.catalog import read_table
from trackfeed.sources.tables import append_rows
from trackfeed.storage import create_local_dataframe

NOON = datetime(2025, 1, 1, 12)


class SimulatedFailure(Exception):
    """Raised in place of a write to simulate a job failing at that point."""


@contextmanager
def dying_at(target, last_act=None):
    """Patch ``target`` to raise ``SimulatedFailure`` and assert that the block raises it.

    If provided, ``last_act`` is called with the same arguments just before the failure.
    """

    def raise_failure(*args, **kwargs):
        if last_act:
            last_act(*args, **kwargs)
        raise SimulatedFailure

    with patch(target, raise_failure), pytest.raises(SimulatedFailure):
        yield


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples and a schema given as a StructType or DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_dataframe(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_catalog_table(sandbox, name, rows, schema):
    """Append tuples to a catalog table and return its fully qualified name."""
    append_rows(create_df(sandbox.spark, rows, schema).coalesce(1), sandbox.table(name))
    return sandbox.table(name)


def report(route, status="Halted", time="01/01/2025 12:00"):
    """Return the six fields of a status report."""
    return time, "Red", status, None, "5", route


def make_feed_row(route, landed_at=NOON, **overrides):
    """Build a raw status feed row."""
    return 1, *report(route, **overrides), landed_at


def make_special_character_history():
    """Build target table rows covering every pair of characters that text formats must escape."""
    texts = [None, "", *map("".join, product('\r\n\x01"\\,\t Né', repeat=2))]
    loaded_at = NOON.replace(microsecond=123456)
    return [(2**62 + n, *[text] * 6, loaded_at) for n, text in enumerate(texts)]


def list_table_files(spark, table, partition=""):
    """Return a table's file paths, optionally filtered to those containing ``partition``."""
    return {path for path in read_table(spark, table).inputFiles() if partition in path}


def make_throttled_stream(stream, quota):
    """Wrap the stream with a fake client that accepts only the last ``quota`` records per request."""

    class ThrottlingClient:
        def __init__(self):
            self.recorder = stream.connect()
            self.close = self.recorder.close

        def put_records(self, *, StreamName, Records):
            num_throttled = max(len(Records) - quota, 0)
            response = self.recorder.put_records(
                StreamName=StreamName, Records=Records[num_throttled:]
            )
            return {
                "Records": [{"ErrorCode": "Throttled"}] * num_throttled
                + response["Records"]
            }

    return replace(stream, connect=ThrottlingClient, pause_seconds=0.001)


def run_command(spark, job, **options):
    """Run a job through the CLI parser, passing the options as flags."""
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    run_job(spark, build_parser().parse_args([job, *flags]))


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_tuples(df):
    """Collect all rows of a DataFrame as tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def read_snapshot_rows(data_dir, table):
    """Read all rows of a snapshot table as dicts."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def duckdb_result(data_dir, sql, tables=SNAPSHOT_TABLES):
    """Run a DuckDB query against a snapshot and return the column names and rows."""
    import duckdb

    with duckdb.connect() as connection:
        for table in tables:
            connection.sql(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def duckdb_rows(data_dir, sql):
    return duckdb_result(data_dir, sql)[1]


def assert_same_rows(actual, expected):
    """Assert that DataFrames or lists of tuples are equal as multisets.

    Floats are compared to 12 significant digits.
    """

    def to_multiset(rows):
        rows = collect_tuples(rows) if hasattr(rows, "toArrow") else rows
        return Counter(
            tuple(
                float(f"{value:.12g}") if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        )

    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    surplus = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert not (
        surplus or missing
    ), f"surplus {surplus[:3]!r:.900}, missing {missing[:3]!r:.900}"
