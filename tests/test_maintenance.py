"""Tests that in-place maintenance jobs rewrite only affected data and recover from failures."""

from collections import Counter
from datetime import date, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.odd_snapshot import write_snapshot
from tests.support import (
    NOON,
    assert_same_rows,
    dying_at,
    make_feed_row,
    list_table_files,
    create_df,
    report,
    create_catalog_table,
    collect_tuples,
)
from trackfeed.feeds.status import with_event_date
from trackfeed.operators.conform import SchemaMismatch
from trackfeed.operators.joins import fits_broadcast
from trackfeed.plans import compaction, loads, maintenance, merges
from trackfeed.plans.archive import archive_reports
from trackfeed.queries import maintenance as queries
from trackfeed.queries.sandbox import Sandbox
from trackfeed.schemas import STATUS_FEED, STATUS_HISTORY, SYNC_FEED, TIMED_REPORT
from trackfeed.sources.catalog import read_table, table_files
from trackfeed.sources.tables import append_rows, overwrite_table

INSERT_PATCH_TARGET = "trackfeed.sources.tables._insert"
NEXT_NOON = NOON + timedelta(days=1)
VALID_ROWS = [(1, *report("A", "Delay"), NOON), (2, *report("B", "Delay"), NEXT_NOON)]


def simulate_failed_overwrite(spark, table):
    """Return a callback that simulates an overwrite failing after it deletes the old files."""
    return lambda *args, **kwargs: spark.sql(f"TRUNCATE TABLE {table}")


def by_route(box, rows):
    append_rows(
        create_df(box.spark, rows, STATUS_HISTORY), box.table("by_route"), ["route"]
    )
    return box.table("by_route")


@pytest.mark.parametrize(
    "job, surplus",
    [
        (maintenance.purge_junk, (3, *report("A", time="timedetails"), NOON)),
        (maintenance.repair_repeats, (3, *report("'A'"), NEXT_NOON)),
    ],
)
def test_interrupted_rewrite_recovers_without_data_loss(spark, box, job, surplus):
    table = create_catalog_table(box, "history", [*VALID_ROWS, surplus], STATUS_HISTORY)
    with dying_at(INSERT_PATCH_TARGET, simulate_failed_overwrite(spark, table)):
        job(spark, table)
    job(spark, table)
    assert_same_rows(read_table(spark, table), VALID_ROWS)


def test_pending_rewrite_is_not_replayed_on_restored_table(spark, box):
    invalid_row = (3, *report("A", time=None), NOON)
    table = create_catalog_table(
        box, "history", [VALID_ROWS[0], invalid_row], STATUS_HISTORY
    )
    with dying_at(INSERT_PATCH_TARGET):
        maintenance.purge_junk(spark, table)
    spark.sql(f"DROP TABLE {table}")
    create_df(spark, VALID_ROWS * 3, STATUS_HISTORY).write.saveAsTable(table)
    assert_same_rows(maintenance.purge_junk(spark, table), VALID_ROWS * 3)


@pytest.mark.parametrize(
    "query", [queries.purge_target_junk, queries.roll_back_last_load]
)
def test_delete_queries_skip_unaffected_partitions_and_recover_from_failure(
    spark, tmp_path, query
):
    row_to_delete = (3, *report("C", time=None), NEXT_NOON + timedelta(microseconds=1))
    data_dir = write_snapshot(tmp_path, status_history=[*VALID_ROWS, row_to_delete])
    table = Sandbox(spark, data_dir).history_by_load_date()
    unaffected_files = list_table_files(spark, table, "=2025-01-01")
    with patch.object(Sandbox, "history_by_load_date", lambda _: table):
        with dying_at(
            INSERT_PATCH_TARGET,
            simulate_failed_overwrite(
                spark, f"{table} PARTITION (load_date = '2025-01-02')"
            ),
        ):
            query(spark, data_dir)
        assert_same_rows(query(spark, data_dir), VALID_ROWS)
    assert (
        unaffected_files
        and list_table_files(spark, table, "=2025-01-01") == unaffected_files
    )


def test_merge_above_broadcast_threshold_skips_unaffected_partitions(spark, box):
    table = box.table("board")
    initial_df = spark.range(3).selectExpr("string(id) AS id", "0 AS v", "id AS day")
    append_rows(initial_df, table, ["day"])
    unaffected_files = list_table_files(spark, table) - list_table_files(
        spark, table, "day=2"
    )
    updates_df = spark.range(2, 800_000).selectExpr(
        "string(id) AS id", "1 AS v", "9L AS day"
    )
    assert not fits_broadcast(updates_df.select("id"))
    merges.merge_latest(updates_df, table, ["id"], ["v"], "day")
    assert len(unaffected_files) == 2 and unaffected_files < list_table_files(
        spark, table
    )
    counts_df = read_table(spark, table).groupBy("day", "v").count()
    assert_same_rows(counts_df, [(0, 0, 1), (1, 0, 1), (2, 1, 1), (9, 1, 799_997)])


@pytest.mark.parametrize(
    "step", [INSERT_PATCH_TARGET, "trackfeed.plans.archive.delete_rows"]
)
def test_next_load_completes_interrupted_archival(spark, box, step):
    recent_row = (5, *report("C", time="02/01/2025 12:00"), NOON)
    old_row = (9, *report("B", "Delay"), NOON)
    target = create_catalog_table(box, "history", VALID_ROWS[:1], STATUS_HISTORY)
    archive = box.table("archive")
    archive_reports(spark, target, archive, NEXT_NOON.date())
    create_catalog_table(
        box, "history", [recent_row, old_row, old_row, VALID_ROWS[0]], STATUS_HISTORY
    )
    with dying_at(
        step,
        (
            simulate_failed_overwrite(spark, archive)
            if step == INSERT_PATCH_TARGET
            else None
        ),
    ):
        archive_reports(spark, target, archive, NEXT_NOON.date())

    source = create_catalog_table(
        box, "feed", [make_feed_row(route) for route in "ABD"], STATUS_FEED
    )
    loaded_df = loads.incremental_load(spark, source, target, archive)
    assert collect_tuples(loaded_df.select("record_id", "route")) == [(10, "D")]
    assert_same_rows(read_table(spark, target).select("record_id"), [(5,), (10,)])
    assert_same_rows(
        read_table(spark, archive, STATUS_HISTORY), [VALID_ROWS[0], old_row] * 2
    )


def test_purge_rewrites_only_partitions_with_invalid_rows(spark, box):
    table = by_route(box, [*VALID_ROWS, (3, *report("B", time=None), NOON)])
    unaffected_files = list_table_files(spark, table, "route=A")
    assert_same_rows(
        maintenance.purge_junk(spark, table).select(*STATUS_HISTORY.names), VALID_ROWS
    )
    assert list_table_files(spark, table, "route=A") == unaffected_files

    files_after_purge = list_table_files(spark, table)
    maintenance.purge_junk(spark, table)
    assert list_table_files(spark, table) == files_after_purge


def test_purge_empties_partitions_with_no_valid_rows(spark, box):
    invalid_rows = [
        (3, *report(route, time=None), NOON) for route in (None, "it's a/b\\")
    ]
    table = by_route(box, VALID_ROWS + invalid_rows)
    unaffected_files = list_table_files(spark, table, "route=A") | list_table_files(
        spark, table, "route=B"
    )
    assert_same_rows(
        maintenance.purge_junk(spark, table).select(*STATUS_HISTORY.names), VALID_ROWS
    )
    assert unaffected_files <= list_table_files(spark, table)


def test_load_rollback_is_idempotent(spark, box):
    table = create_catalog_table(box, "history", VALID_ROWS, STATUS_HISTORY)
    for _ in range(2):
        assert (
            collect_tuples(maintenance.roll_back_load(spark, table, NEXT_NOON))
            == VALID_ROWS[:1]
        )


def test_overwrite_drops_partitions_missing_from_input(spark, box):
    result_df = overwrite_table(
        create_df(spark, VALID_ROWS[:1], STATUS_HISTORY), by_route(box, VALID_ROWS)
    )
    assert collect_tuples(result_df) == VALID_ROWS[:1]


def test_restate_days_skips_unaffected_partitions(spark, box):
    existing_rows = [
        report("old", time=event_time) for event_time in (NOON, NEXT_NOON, None)
    ]
    target = box.table("by_day")
    append_rows(
        with_event_date(create_df(spark, existing_rows, TIMED_REPORT)),
        target,
        ["event_date"],
    )
    unaffected_files = list_table_files(spark, target) - list_table_files(
        spark, target, "=2025-01-01"
    )
    source = create_catalog_table(box, "feed", [report("new")], SYNC_FEED)

    for since in (date(2025, 1, 1), date(2025, 1, 1), date(2030, 1, 1)):
        restated_df = maintenance.restate_days(spark, source, target, since)
        assert_same_rows(
            restated_df.drop("event_date"),
            [report("new", time=NOON), *existing_rows[1:]],
        )
    assert len(unaffected_files) == 2 and unaffected_files < list_table_files(
        spark, target
    )


def test_restate_days_rejects_table_not_partitioned_by_day(spark, box):
    target = box.table("flat")
    append_rows(
        with_event_date(create_df(spark, [report("old", time=NOON)], TIMED_REPORT)),
        target,
    )
    with pytest.raises(SchemaMismatch, match="partitioned"):
        maintenance.restate_days(
            spark, box.source_table("sync_feed"), target, date(2025, 1, 1)
        )


class TestCompaction:
    FILE_BYTES = 100_000

    @pytest.fixture
    def table(self, spark, box):
        day_col = F.when(F.col("id") >= 10, F.lit(date(2025, 1, 1)))
        df = spark.range(30_000).select(
            "id", F.xxhash64("id").alias("noise"), day_col.alias("day")
        )
        df.repartition(8).write.saveAsTable(box.table("scattered"), partitionBy="day")
        return box.table("scattered")

    def test_limits_file_count_based_on_target_file_size(self, spark, table):
        max_files_expr = F.ceil(F.sum("length") / self.FILE_BYTES)
        max_files = dict(
            collect_tuples(table_files(spark, table).groupBy("day").agg(max_files_expr))
        )
        expected_rows = collect_tuples(spark.table(table))

        assert_same_rows(
            compaction.compact_files(spark, table, self.FILE_BYTES), expected_rows
        )
        file_counts = Counter(
            day for (day,) in collect_tuples(table_files(spark, table).select("day"))
        )
        assert (
            file_counts[None] == 1
            and 1 < file_counts[date(2025, 1, 1)] <= max_files[date(2025, 1, 1)] < 8
        )

        compacted_files = list_table_files(spark, table)
        compaction.compact_files(spark, table, self.FILE_BYTES)
        assert list_table_files(spark, table) == compacted_files

    def test_recovers_from_failure(self, spark, table):
        expected_rows = collect_tuples(spark.table(table))
        with dying_at(INSERT_PATCH_TARGET, simulate_failed_overwrite(spark, table)):
            compaction.compact_files(spark, table)
        assert_same_rows(compaction.compact_files(spark, table), expected_rows)
        assert len(list_table_files(spark, table)) == 2


def test_compaction_repeats_while_total_size_shrinks(spark, box):
    table = box.table("repetitive")
    spark.range(0, 20_000, 1, 20).select(F.lit("same").alias("text")).write.saveAsTable(
        table
    )
    target_file_bytes = table_files(spark, table).agg(F.sum("length")).first()[0] // 4
    assert compaction.compact_files(spark, table, target_file_bytes).count() == 20_000
    assert len(list_table_files(spark, table)) == 1


def test_compacts_unpartitioned_table(spark, box):
    for row in VALID_ROWS:
        table = create_catalog_table(box, "history", [row], STATUS_HISTORY)
    assert_same_rows(compaction.compact_files(spark, table), VALID_ROWS)
    assert len(list_table_files(spark, table)) == 1


def test_merge_current_status_recovers_on_retry(spark, box):
    table = box.table("current")
    initial_rows = [report("A", time=NOON), report("B", time=NEXT_NOON)]
    merges.merge_current_status(create_df(spark, initial_rows, TIMED_REPORT), table)
    updates_df = create_df(
        spark, [report(route, "Works", NEXT_NOON) for route in "ABC"], TIMED_REPORT
    )
    with dying_at(INSERT_PATCH_TARGET, simulate_failed_overwrite(spark, table)):
        merges.merge_current_status(updates_df, table)
    merged_df = merges.merge_current_status(updates_df, table)

    expected_rows = [("A", "Works"), ("B", "Halted"), ("C", "Works")]
    assert_same_rows(read_table(spark, table).select("route", "status"), expected_rows)
    assert_same_rows(merged_df.drop("action"), read_table(spark, table))
