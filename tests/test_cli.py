"""Tests that every job is available through the CLI."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from tests.support import (
    NOON,
    make_feed_row,
    create_df,
    report,
    run_command,
    create_catalog_table,
    collect_tuples,
)
from trackfeed.cli import endpoints
from trackfeed.cli.parser import JOBS
from trackfeed.schemas import CSV_FILE_LOG, STATUS_FEED, SYNC_FEED, TIMED_REPORT
from trackfeed.session import using_settings
from trackfeed.sources.catalog import read_table
from trackfeed.sources.database import SETTINGS_PREFIX
from trackfeed.sources.topics import KafkaTopic


def test_help_lists_every_job():
    result = subprocess.run(
        [sys.executable, "-m", "trackfeed", "--help"],
        cwd=Path(__file__).parents[1],
        env={**os.environ, "COLUMNS": "200"},
        capture_output=True,
        text=True,
        check=True,
    )
    assert set(JOBS) <= set(result.stdout.split())


def test_options_support_types_and_defaults(spark, box):
    source = create_catalog_table(box, "feed", [make_feed_row("A")], STATUS_FEED)
    tables = {
        "source": source,
        "target": box.table("history"),
        "log_table": box.table("log"),
    }
    for cutoff, expected_count in {"2025-01-01": 0, "2025-01-02": 1}.items():
        run_command(spark, "backfill", **tables, before=cutoff)
        assert read_table(spark, box.table("log")).count() == expected_count
    with pytest.raises(SystemExit):
        run_command(spark, "backfill", source=source)


def test_report_is_saved_as_table(spark, box):
    source = create_catalog_table(box, "feed", [make_feed_row("A")], STATUS_FEED)
    run_command(spark, "daily-line-report", source=source, output=box.table("daily"))
    assert collect_tuples(spark.table(box.table("daily"))) == [
        (NOON.date(), "Red", 1, 1, 1.0, 5.0)
    ]


def test_sync_reads_database_url_from_spark_config(spark, box):
    source = create_catalog_table(box, "feed", [report("A")], SYNC_FEED)
    options = {
        "source": source,
        "mirror": box.table("mirror"),
        "quarantine": box.path("rejects"),
    }
    with box.database_table(create_df(spark, [], TIMED_REPORT)) as table:
        with pytest.raises(ValueError, match=SETTINGS_PREFIX):
            run_command(spark, "sync", table=table.name, **options)
        with using_settings(spark, {f"{SETTINGS_PREFIX}url": table.database.url}):
            run_command(spark, "sync", table=table.name, **options)
        assert table.count() == 1


def test_resolves_kafka_and_kinesis_uris(spark):
    # The broker addresses and stream name are placeholders.
    with using_settings(
        spark, {f"{endpoints.KAFKA_SETTINGS_PREFIX}security.protocol": "SSL"}
    ):
        topic = endpoints.resolve_topic(spark, "kafka://a.invalid:1,b.invalid:2/calls")
    options = {"kafka.security.protocol": "SSL"}
    assert topic == KafkaTopic("a.invalid:1,b.invalid:2", "calls", options)
    assert endpoints.record_stream(spark, "kinesis://reports ").name == "reports"
    with pytest.raises(ValueError, match="topic"):
        endpoints.resolve_topic(spark, "kafka://a.invalid:1")
