"""Compare the CSV, JSON and graph queries with pure-Python reference implementations."""

import json
from unittest.mock import patch

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    duckdb_rows,
    read_snapshot_rows,
    make_throttled_stream,
    collect_tuples,
)
from trackfeed.feeds.exports import PUBLISHED_COLUMNS
from trackfeed.queries import audits, files, polls, publishing, reports, streams
from trackfeed.queries.sql_parts import CLEAN_FEED, REPORT
from trackfeed.sources.record_stream import read_recorded, recorded_stream

REFERENCE_IMPLEMENTATIONS = {
    files.read_csv_by_header: (brute_force.csv_records, "csv_exports"),
    files.check_csv_headers: (brute_force.header_checks, "csv_exports"),
    streams.stream_csv_landing: (brute_force.file_log, "csv_exports"),
    polls.load_arrival_polls: (brute_force.poll_predictions, "arrival_polls"),
    polls.validate_polls: (brute_force.poll_verdicts, "arrival_polls"),
    polls.infer_arrival_schema: (brute_force.field_types, "arrival_polls"),
    polls.diff_snapshots: (brute_force.snapshot_changes, "arrival_polls"),
    streams.publish_arrival_snapshots: (brute_force.poll_messages, "arrival_polls"),
    streams.stream_poll_outages: (brute_force.outages, "arrival_polls"),
    streams.stream_topic_to_table: (brute_force.decoded_messages, "arrival_topic"),
    reports.station_travel_times: (brute_force.travel_times, "arrivals"),
}


def export_values(data_dir):
    return [
        row[2:-1]
        for row in brute_force.csv_records(read_snapshot_rows(data_dir, "csv_exports"))
    ]


@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, data_dir, query):
    reference_fn, table = REFERENCE_IMPLEMENTATIONS[query]
    expected = list(reference_fn(read_snapshot_rows(data_dir, table)))
    assert expected
    assert_same_rows(query(spark, data_dir), expected)


def test_csv_conversion_preserves_all_records_in_every_format(spark, data_dir):
    formats = ("parquet", "orc", "json", "tsv")
    expected = [
        (name, *values) for values in export_values(data_dir) for name in formats
    ]
    assert_same_rows(files.convert_csv_formats(spark, data_dir), expected)


def test_versioned_table_contains_all_records(spark, data_dir):
    assert_same_rows(
        files.convert_csv_versioned_table(spark, data_dir), export_values(data_dir)
    )


def test_published_csv_records_match_reference(spark, data_dir):
    published_rows = collect_tuples(publishing.publish_csv_records(spark, data_dir))
    assert_same_rows(
        [(file_id, key, *values) for file_id, key, _, *values in published_rows],
        brute_force.published_csv_records(read_snapshot_rows(data_dir, "csv_exports")),
    )
    for _, key, payload, *values in published_rows:
        assert list(json.loads(payload).items()) == list(
            zip(PUBLISHED_COLUMNS, [key, *values])
        )


def test_throttled_publishing_delivers_every_row(spark, data_dir):
    folders = []

    def create_throttled_stream(spark, name, folder):
        folders.append(folder)
        return make_throttled_stream(recorded_stream(spark, name, folder), quota=200)

    with patch.object(publishing, "recorded_stream", create_throttled_stream):
        receipts_df = publishing.publish_with_throttled_retries(spark, data_dir)
    expected_keys = [
        (str(row["record_id"]),)
        for row in read_snapshot_rows(data_dir, "status_history")
    ]
    for df in (receipts_df, read_recorded(spark, *folders)):
        assert_same_rows(df.select("partition_key"), expected_keys)
    assert {(1,), (2,)} <= set(collect_tuples(receipts_df.select("attempts")))


def test_resend_groups_match_reference(spark, data_dir):
    rows = duckdb_rows(
        data_dir, f"SELECT id, {REPORT} FROM {CLEAN_FEED} WHERE id IS NOT NULL"
    )
    expected = brute_force.resend_groups(rows)
    assert max(size for *_, size in expected) > 2
    assert_same_rows(audits.link_resent_records(spark, data_dir), expected)
