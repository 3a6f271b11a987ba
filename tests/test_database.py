"""Tests for database table reads and writes, and sync recovery after a failure."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import NOON, assert_same_rows, create_df, report, collect_tuples
from trackfeed.operators.narrowing import time_spans
from trackfeed.schemas import SYNC_FEED, TIMED_REPORT
from trackfeed.session import using_settings
from trackfeed.sources.catalog import read_table
from trackfeed.sources.database import SETTINGS_PREFIX, Database, DatabaseTable
from trackfeed.sources.tables import append_rows

MIRROR_WRITE_PATCH_TARGET = "trackfeed.plans.sync.append_rows"


def make_timed_reports(routes):
    return [report(route, time=NOON) for route in routes]


def create_database_table(box, rows):
    return box.database_table(create_df(box.spark, rows, TIMED_REPORT))


def content(table):
    return table.read(TIMED_REPORT, "event_time")


def mirror_one_row(df, mirror_table):
    append_rows(df.filter("route = 'C'"), mirror_table)


def test_task_retry_does_not_append_duplicates(spark, box):
    original_jdbc = DataFrameWriter.jdbc
    retried_writes = []

    def write_first_append_twice(writer, url, table_name, mode, options):
        original_jdbc(writer, url, table_name, mode, options)
        if mode == "append" and not retried_writes:
            retried_writes.append(original_jdbc(writer, url, table_name, mode, options))

    with create_database_table(box, make_timed_reports("A")) as table:
        with patch.object(DataFrameWriter, "jdbc", write_first_append_twice):
            table.append(create_df(spark, make_timed_reports("BC"), TIMED_REPORT))
        assert retried_writes
        assert_same_rows(content(table), make_timed_reports("ABC"))


def test_failed_transaction_rolls_back(box):
    with create_database_table(box, make_timed_reports("A")) as table:
        with pytest.raises(Exception, match="NO_SUCH_TABLE"):
            table.execute(f"DELETE FROM {table.name}", "DELETE FROM no_such_table")
        assert table.count() == 1


def test_jdbc_partitions_are_balanced_with_outlier_and_null_timestamps(spark, box):
    event_times = [NOON + timedelta(minutes=10 * i) for i in range(300)]
    event_times += [datetime(1901, 1, 1), datetime(2999, 1, 1)] + [None] * 100
    rows = [report("A", time=event_time) for event_time in event_times]
    with create_database_table(box, rows) as table:
        for connections in (1, 4):
            database = Database(table.database.url, connections=connections)
            result_df = content(DatabaseTable(spark, database, table.name))
            assert_same_rows(result_df, rows)
            partition_sizes = [
                size
                for _, size in collect_tuples(
                    result_df.groupBy(F.spark_partition_id()).count()
                )
            ]
            assert (
                len(partition_sizes) == connections
                and max(partition_sizes) < 1.1 * len(rows) / connections
            )


def test_outlier_date_does_not_widen_read_range(spark, box):
    days = [NOON + timedelta(days=i) for i in range(10)]
    incoming_df = create_df(
        spark, [report("A", time=t) for t in (*days[:2], days[9], None)], TIMED_REPORT
    )
    spans = time_spans(incoming_df.select("event_time"))
    assert spans == [(days[0], days[1]), (days[9], days[9])]
    with create_database_table(box, [report("A", time=day) for day in days]) as table:
        assert_same_rows(
            table.read(TIMED_REPORT, "event_time", spans), incoming_df.dropna(thresh=5)
        )


def test_connection_settings_are_read_from_session_and_omitted_from_repr(spark):
    # The URL and password are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.invalid/x",
        "password": "made-up",
        "connections": "9",
    }
    with using_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.from_settings(spark)
    assert database == Database(settings["url"], {"password": "made-up"}, 9)
    assert "made-up" not in repr(database) and "db.invalid" not in repr(database)
    assert Database.from_settings(spark) is None
