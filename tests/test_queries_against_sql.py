"""Compare query results with equivalent SQL run in DuckDB."""

import json
from datetime import datetime, timezone

import pytest

from tests.support import assert_same_rows, duckdb_rows, collect_tuples
from trackfeed.queries import (
    files,
    loads,
    publishing,
    reports,
    rows,
    streams,
)


def query_name(query):
    return query.__name__


def get_max_record_id(data_dir):
    return duckdb_rows(
        data_dir, "SELECT coalesce(max(record_id), 0) FROM status_history"
    )[0][0]


def utc_now():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def run_and_verify_load(spark, data_dir, query, sql):
    """Run a load, verify its reports and ingestion timestamp, and return the sorted record IDs."""
    started_at = utc_now()
    loaded_rows = collect_tuples(query(spark, data_dir))
    assert_same_rows([row[1:7] for row in loaded_rows], duckdb_rows(data_dir, sql))
    ingestion_times = {row[7] for row in loaded_rows}
    assert len(ingestion_times) == 1
    assert started_at <= min(ingestion_times) <= max(ingestion_times) <= utc_now()
    return sorted(row[0] for row in loaded_rows)


@pytest.mark.parametrize(
    "query", [loads.incremental_load, streams.stream_incremental_load]
)
def test_incremental_load_continues_ids_from_high_water_mark(spark, data_dir, query):
    ids = run_and_verify_load(spark, data_dir, query, loads.NEW_REPORTS_SQL)
    max_id = get_max_record_id(data_dir)
    assert ids == list(range(max_id + 1, max_id + len(ids) + 1))


def test_initial_load_starts_ids_at_one(spark, data_dir):
    ids = run_and_verify_load(
        spark, data_dir, loads.incremental_first_load, loads.DISTINCT_REPORTS_SQL
    )
    assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize(
    "query, sql",
    [
        pytest.param(
            loads.full_refresh, loads.REFRESHED_REPORTS_SQL, id="full_refresh"
        ),
        pytest.param(loads.append_load, loads.ROUTED_REPORTS_SQL, id="append_load"),
    ],
)
def test_full_loads_assign_unique_ids_above_high_water_mark(
    spark, data_dir, query, sql
):
    ids = run_and_verify_load(spark, data_dir, query, sql)
    assert len(set(ids)) == len(ids)
    assert ids[0] > get_max_record_id(data_dir)


def test_published_new_rows_get_ids_in_lexicographic_order(spark, data_dir):
    new_rows = duckdb_rows(
        data_dir, f"FROM ({loads.NEW_REPORTS_SQL}) ORDER BY ALL NULLS FIRST"
    )
    numbered_rows = enumerate(new_rows, get_max_record_id(data_dir) + 1)
    published_rows = collect_tuples(
        publishing.load_and_publish_new_rows(spark, data_dir)
    )
    assert_same_rows(
        [(record_id, key, *values) for record_id, key, _, *values in published_rows],
        [
            (record_id, str(record_id), *report[:4])
            for record_id, report in numbered_rows
        ],
    )
    for _, key, payload, *values in published_rows:
        assert list(json.loads(payload).values()) == [key, *values]
