"""Tests for load jobs: target validation, idempotency and recovery from a failure at any write."""

from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.errors import AnalysisException
from pyspark.sql.conf import RuntimeConfig

from tests.support import (
    NOON,
    assert_same_rows,
    make_special_character_history,
    dying_at,
    make_feed_row,
    create_df,
    report,
    create_catalog_table,
    collect_tuples,
)
from trackfeed.operators.conform import SchemaMismatch
from trackfeed.plans import loads, publishing, star
from trackfeed.plans.backfill import backfill_by_landing_day
from trackfeed.schemas import STATUS_FEED, STATUS_HISTORY, build_schema
from trackfeed.sources.catalog import (
    get_partition_columns,
    read_table,
    get_table_detail,
)
from trackfeed.sources.record_stream import read_recorded, recorded_stream
from trackfeed.storage import get_shared_root

INSERT_PATCH_TARGET = "trackfeed.sources.tables._insert"
OLD_ROW = (40, *report("A", "Delay"), NOON)
NEW_ROUTES = "BCDEF"


@pytest.fixture
def source(box):
    return create_catalog_table(
        box, "feed", [make_feed_row(route) for route in "ABCDEFF"], STATUS_FEED
    )


@pytest.fixture
def target(box):
    return create_catalog_table(box, "history", [OLD_ROW], STATUS_HISTORY)


def insert_some(rows, name, overwrite=False):
    """Insert a subset of the rows to simulate a write that fails mid-commit."""
    partial_df = rows.filter("route IN ('C', 'F')").dropDuplicates(["route"])
    partial_df.select(*rows.sparkSession.table(name).columns).write.insertInto(
        name, overwrite
    )


def collect_sorted_column(spark, table, name):
    return sorted(
        value for (value,) in collect_tuples(read_table(spark, table).select(name))
    )


def assert_loaded_once(spark, target):
    assert collect_sorted_column(spark, target, "route") == list("A" + NEW_ROUTES)
    assert collect_sorted_column(spark, target, "record_id") == list(range(40, 46))


def test_incremental_load_is_idempotent(spark, source, target):
    assert loads.incremental_load(spark, source, target).count() == len(NEW_ROUTES)
    assert loads.incremental_load(spark, source, target).isEmpty()
    assert_loaded_once(spark, target)
    assert OLD_ROW in collect_tuples(spark.table(target))


@pytest.mark.parametrize(
    "step, last_act",
    [
        pytest.param(
            "trackfeed.sources.journal.write_note", None, id="before_the_note"
        ),
        pytest.param(INSERT_PATCH_TARGET, insert_some, id="during_the_insert"),
        pytest.param(
            "trackfeed.sources.journal.Journal.finish", None, id="after_the_insert"
        ),
    ],
)
def test_incremental_load_recovers_from_failure(spark, source, target, step, last_act):
    with dying_at(step, last_act):
        loads.incremental_load(spark, source, target)
    loads.incremental_load(spark, source, target)
    assert_loaded_once(spark, target)


def test_task_output_from_aborted_write_is_not_committed(spark, box, source, target):
    table_dir = Path(box.path("warehouse/history"))
    orphan_file = (
        table_dir / "_temporary/0/task_202501010000_0001_m_000000/part-00000.parquet"
    )
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(next(table_dir.glob("*.parquet")).read_bytes())
    loads.incremental_load(spark, source, target)
    assert_loaded_once(spark, target)


def test_pending_write_is_not_replayed_on_recreated_table(spark, box, source, target):
    with dying_at(INSERT_PATCH_TARGET):
        loads.incremental_load(spark, source, target)
    spark.sql(f"DROP TABLE {target}")
    for _ in range(2):
        create_catalog_table(box, "history", [OLD_ROW], STATUS_HISTORY)
    assert collect_tuples(spark.table(target)) == [OLD_ROW] * 2


def test_load_uses_target_column_order(spark, box, source):
    target = create_catalog_table(
        box, "reversed", [OLD_ROW[::-1]], build_schema(*STATUS_HISTORY[::-1])
    )
    assert loads.incremental_load(spark, source, target).columns == STATUS_HISTORY.names
    assert_loaded_once(spark, target)


def test_target_schema_mismatch_raises_before_writing(spark, box, source):
    target = create_catalog_table(
        box, "other", [(1, "x")], "order_id bigint, route string"
    )
    with pytest.raises(SchemaMismatch, match="order_id"):
        loads.incremental_load(spark, source, target)
    assert collect_tuples(spark.table(target)) == [(1, "x")]


def test_catalog_error_is_not_treated_as_initial_load(spark, source, target):
    catalog_error = AnalysisException("the catalog does not answer")
    with patch("pyspark.sql.Catalog.tableExists", side_effect=catalog_error):
        with pytest.raises(AnalysisException):
            loads.incremental_load(spark, source, target)
    assert collect_tuples(spark.table(target)) == [OLD_ROW]


@pytest.mark.parametrize("last_act", [None, insert_some])
def test_restarted_append_writes_each_row_exactly_once(
    spark, box, source, target, last_act
):
    with dying_at(INSERT_PATCH_TARGET, last_act):
        loads.append_load(spark, box.database, "feed", "history")
    appended_rows = collect_tuples(
        loads.append_load(spark, box.database, "feed", "history")
    )
    assert sorted(row[6] for row in appended_rows) == list("ABCDEFF")
    assert len({row[0] for row in appended_rows if row[0] > 40}) == len(appended_rows)
    assert len({row[7] for row in appended_rows}) == 1
    assert_same_rows(read_table(spark, target), [OLD_ROW, *appended_rows])


def test_completed_append_is_not_treated_as_interrupted(spark, box, source, target):
    for _ in range(2):
        assert loads.append_load(spark, box.database, "feed", "history").count() == 7
    assert len(set(collect_sorted_column(spark, target, "record_id"))) == 15


@pytest.mark.parametrize("landed_at", [NOON, None])
@pytest.mark.parametrize(
    "step, last_act",
    [
        (INSERT_PATCH_TARGET, insert_some),
        ("trackfeed.sources.journal.Journal.finish", None),
    ],
)
def test_restarted_daily_append_preserves_duplicates_from_earlier_loads(
    spark, box, step, last_act, landed_at
):
    def append_routes(routes):
        rows = [make_feed_row(route, landed_at) for route in routes]
        loads.append_by_day(create_df(spark, rows, STATUS_FEED), box.table("by_day"))

    append_routes("AC")
    with dying_at(step, last_act):
        append_routes("ACFF")
    append_routes("ACFFG")
    assert collect_sorted_column(spark, box.table("by_day"), "route") == list("AACCFFG")


def test_restarted_full_refresh_assigns_ids_above_previous_max(spark, source, target):
    with dying_at(
        INSERT_PATCH_TARGET,
        lambda *args, **kwargs: spark.sql(f"TRUNCATE TABLE {target}"),
    ):
        loads.full_refresh(spark, source, target, ["timedetails"])
    loads.full_refresh(spark, source, target, ["timedetails"])
    assert collect_sorted_column(spark, target, "route") == list("ABCDEFF")
    assert collect_sorted_column(spark, target, "record_id")[0] > 40


def test_restart_between_append_and_send_publishes_the_same_ids(
    spark, box, source, target
):
    stream = recorded_stream(spark, "reports", box.path("stream"))
    with dying_at("trackfeed.sources.record_stream.RecordStream.send"):
        publishing.load_and_publish(spark, source, target, stream, box.path("receipts"))
    for _ in range(2):
        publishing.load_and_publish(spark, source, target, stream, box.path("receipts"))
    assert_loaded_once(spark, target)
    published_df = read_recorded(spark, box.path("stream")).select("partition_key")
    assert_same_rows(published_df, [(str(record_id),) for record_id in range(41, 46)])


@pytest.mark.parametrize(
    "storage, partition_by", [("text", []), ("orc", ["load_date"])]
)
def test_new_target_preserves_format_partitioning_and_values(
    spark, box, source, storage, partition_by
):
    target = box.table("created")
    rows = make_special_character_history()
    assert loads.create_target(spark, target, "hive", storage, partition_by) == "spark"
    create_catalog_table(box, "created", rows, STATUS_HISTORY)
    loaded_rows = collect_tuples(
        loads.incremental_load(spark, source, target, storage="json")
    )
    assert len(loaded_rows) == 6
    assert_same_rows(read_table(spark, target, STATUS_HISTORY), rows + loaded_rows)
    assert get_partition_columns(spark, target) == partition_by
    assert get_table_detail(spark, target, "Provider") == storage.replace("text", "csv")


@pytest.mark.parametrize(
    "step, last_act",
    [(INSERT_PATCH_TARGET, insert_some), ("trackfeed.plans.star.append_rows", None)],
)
def test_star_schema_load_preserves_surrogate_keys_after_failure(
    spark, box, source, step, last_act
):
    feed_df = spark.table(source)
    tables = list(map(box.table, ("facts", "routes", "reasons")))
    star.load_star_schema(feed_df.filter("route = 'D'"), *tables)
    with dying_at(step, last_act):
        star.load_star_schema(feed_df, *tables)
    star.load_star_schema(feed_df, *tables)
    facts_df = star.read_star_schema(spark, *tables).select(
        "route_key", "reason_key", "route"
    )
    assert_same_rows(
        facts_df, [(key, 1, route) for key, route in enumerate("DABCEF", 1)]
    )


def test_shared_root_falls_back_to_warehouse_dir(spark):
    settings = {"spark.sql.warehouse.dir": "file:/shared/warehouse"}
    with patch.object(RuntimeConfig, "get", lambda _, key, *default: settings.get(key)):
        with patch.object(
            SparkContext, "getCheckpointDir", return_value="file:/saved/one-run"
        ):
            assert get_shared_root(spark) == "file:/saved/trackfeed"
        with patch.object(SparkContext, "getCheckpointDir", return_value=None):
            assert get_shared_root(spark) == "file:/shared/warehouse/trackfeed"


class TestBackfill:
    LOG = [
        (date(2025, 1, 1), 4, 1, 1, 1, 1, 41, 41),
        (date(2025, 1, 2), 1, 0, 0, 1, 0, None, None),
        (date(2025, 1, 3), 4, 0, 0, 0, 4, 42, 45),
    ]

    @pytest.fixture
    def backfill(self, spark, box, target):
        rows = [
            make_feed_row(route, NOON + timedelta(day_offset))
            for day_offset, routes in enumerate([[*"ABB", None], "B", "CDEF"])
            for route in routes
        ]
        source = create_catalog_table(box, "feed", rows, STATUS_FEED)
        log_table = box.table("log")
        return lambda **options: backfill_by_landing_day(
            spark, source, target, log_table, **options
        )

    def test_defers_days_on_or_after_cutoff(self, spark, backfill, target):
        assert_same_rows(
            backfill(before=date(2025, 1, 3), days_per_load=1), self.LOG[:2]
        )
        assert_same_rows(backfill(), self.LOG)
        assert_loaded_once(spark, target)

    @pytest.mark.parametrize(
        "step, last_act",
        [
            (INSERT_PATCH_TARGET, insert_some),
            ("trackfeed.plans.backfill.append_rows", None),
        ],
    )
    def test_recovers_from_failure(self, spark, backfill, target, step, last_act):
        with dying_at(step, last_act):
            backfill()
        assert_same_rows(backfill(), self.LOG)
        assert_loaded_once(spark, target)
        assert read_table(spark, target).filter("route = 'B'").first().record_id == 41
