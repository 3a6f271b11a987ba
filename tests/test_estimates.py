"""Tests that sketch-based estimates stay within their documented error bounds."""

import math
from pathlib import Path

import pytest

from tests.odd_snapshot import write_snapshot
from tests.support import NOON, duckdb_rows, collect_tuples
from trackfeed.feeds.status import TIMED_COLUMNS
from trackfeed.operators.sketches import build_bloom_filter, row_hash
from trackfeed.queries import estimates
from trackfeed.queries.sandbox import read_snapshot_table
from trackfeed.queries.sql_parts import (
    PREPARED_SYNC_FEED,
    TIMED_REPORT_COLUMNS,
    strip_quotes_sql,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a snapshot whose cardinality is too high for any sketch to represent exactly."""
    reasons = [f"rare {n}" for n in range(90_000)]
    reasons += ["common"] * 9_101 + ["just frequent"] * 500 + ["just too rare"] * 399

    def make_reports(event_time, route_ids):
        return [
            (event_time, "Red", None, None, None, str(route_id))
            for route_id in route_ids
        ]

    return write_snapshot(
        tmp_path_factory.mktemp("crowded"),
        status_feed=[
            (1, "t", "Red", None, reason, None, None, NOON) for reason in reasons
        ],
        sync_feed=make_reports("01/01/2025 12:00", range(90_000)),
        db_status=make_reports(NOON, range(30_000, 100_000)),
        mirror_status=make_reports(NOON, range(30_000, 80_000)),
        arrivals=[
            (None,) * 10 + (2**60 + n * 7919 % 60_000, None, None)
            for n in range(60_000)
        ],
    )


@pytest.fixture(params=["sample", "odd", "crowded", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def get_timed_report_sets(data_dir):
    sources = {
        "feed": PREPARED_SYNC_FEED,
        "database": "db_status",
        "mirror": "mirror_status",
    }
    return {
        name: set(
            duckdb_rows(
                data_dir,
                f"SELECT {TIMED_REPORT_COLUMNS} FROM {relation} WHERE event_time IS NOT NULL",
            )
        )
        for name, relation in sources.items()
    }


def test_distinct_reports(spark, data_dir):
    exact = duckdb_rows(
        data_dir,
        "SELECT line, count(*), count(DISTINCT (timedetails, status, reason, delay_time, route))"
        " FROM status_feed GROUP BY line",
    )
    result = collect_tuples(estimates.approx_distinct_reports(spark, data_dir))
    estimated = {row[0]: row[1:] for row in result}
    assert len(estimated) == len(exact)
    for line, row_count, distinct_count in exact:
        assert estimated[line][0] == row_count
        assert estimated[line][1] == pytest.approx(distinct_count, rel=0.05, abs=2)


def test_wait_quantiles(spark, data_dir):
    sql = (
        "SELECT line_name, list(time_to_station ORDER BY time_to_station) FROM arrivals"
        " WHERE time_to_station >= 0 GROUP BY 1"
    )
    waits_by_line = dict(duckdb_rows(data_dir, sql))
    estimated = collect_tuples(estimates.approx_wait_quantiles(spark, data_dir))
    assert len(estimated) == len(waits_by_line)
    for line, n, *quantiles in estimated:
        assert n == len(waits_by_line[line])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.005) * n)
            max_rank = math.ceil((probability + 0.005) * n)
            assert value in waits_by_line[line][max(min_rank - 1, 0) : max_rank]


def test_frequent_reasons(spark, data_dir):
    sql = (
        f"SELECT {strip_quotes_sql('reason')} AS text, count(*) FROM status_feed"
        " WHERE text NOT IN ('', 'N/A', 'NaN') GROUP BY 1"
    )
    exact_counts = dict(duckdb_rows(data_dir, sql))
    total = sum(exact_counts.values())
    estimated = dict(collect_tuples(estimates.approx_frequent_reasons(spark, data_dir)))
    assert {
        reason for reason, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimated)
    for reason, count in estimated.items():
        assert exact_counts[reason] >= 0.004 * total
        assert abs(count - exact_counts[reason]) <= 0.001 * total


def test_new_row_screen_has_no_false_negatives(spark, data_dir):
    report_sets = get_timed_report_sets(data_dir)
    screened = collect_tuples(estimates.approx_new_row_screen(spark, data_dir))
    assert len(screened) == len(report_sets["feed"])
    assert {row[:6] for row in screened} == report_sets["feed"]
    flagged = {row[:6] for row in screened if row[6]}
    assert report_sets["feed"] & report_sets["database"] <= flagged
    assert (
        len(flagged - report_sets["database"])
        <= 0.005 * len(report_sets["feed"] - report_sets["database"]) + 5
    )


def test_bloom_filter_uses_at_most_four_bytes_per_row(spark, crowded_dir, tmp_path):
    stored_df = read_snapshot_table(spark, crowded_dir, "db_status")
    build_bloom_filter(stored_df, TIMED_COLUMNS).write.parquet(str(tmp_path / "filter"))
    size_bytes = sum(file.stat().st_size for file in Path(tmp_path, "filter").iterdir())
    assert size_bytes <= 4 * stored_df.count()


def test_store_overlap(spark, data_dir):
    report_sets = get_timed_report_sets(data_dir)
    estimated = collect_tuples(estimates.approx_store_overlap(spark, data_dir))
    pairs = [("feed", "database"), ("feed", "mirror"), ("database", "mirror")]
    assert [row[:2] for row in estimated] == pairs
    for left, right, left_count, right_count, overlap_count in estimated:
        assert left_count == pytest.approx(len(report_sets[left]), rel=0.05, abs=2)
        assert right_count == pytest.approx(len(report_sets[right]), rel=0.05, abs=2)
        tolerance = max(2, 0.05 * len(report_sets[left] | report_sets[right]))
        assert (
            abs(overlap_count - len(report_sets[left] & report_sets[right]))
            <= tolerance
        )
        assert 0 <= overlap_count <= min(left_count, right_count)


def test_row_hash_distinguishes_null_positions(spark):
    rows = [("a", None), (None, "a"), ("", "a"), ("a", ""), (None, None), ("", "")]
    hashes_df = spark.createDataFrame(rows, "x string, y string").select(
        row_hash(["x", "y"])
    )
    assert hashes_df.distinct().count() == len(rows)
