"""Sketch-based approximate queries. When a sketch is persisted, the estimate uses it alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.status import prepare_sync_feed
from trackfeed.plans import estimates
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table
from trackfeed.sources.files import store_folder


def approx_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reports per line."""
    sandbox = Sandbox(spark, data_dir)
    sketches = estimates.daily_report_sketches(sandbox.read("status_feed"))
    return estimates.estimate_distinct_reports(
        store_folder(sketches, sandbox.path("sketches"))
    )


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of predicted wait times per line."""
    return estimates.wait_quantiles(read_snapshot_table(spark, data_dir, "arrivals"))


def approx_frequent_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reasons that appear in at least 0.5% of the rows that have a reason."""
    return estimates.frequent_reasons(
        read_snapshot_table(spark, data_dir, "status_feed")
    )


def approx_new_row_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each distinct sync feed report with ``maybe_loaded``; false means definitely new."""
    sandbox = Sandbox(spark, data_dir)
    reports = prepare_sync_feed(sandbox.read("sync_feed"))
    return estimates.screen_new_reports(
        reports, sandbox.read("db_status"), sandbox.path("bloom_filter")
    )


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many reports the sync feed, the database and the mirror have in common."""
    sandbox = Sandbox(spark, data_dir)
    stores = {
        "feed": prepare_sync_feed(sandbox.read("sync_feed")),
        "database": sandbox.read("db_status"),
        "mirror": sandbox.read("mirror_status"),
    }
    sketches = store_folder(
        estimates.build_store_sketches(**stores), sandbox.path("sketches")
    )
    return estimates.estimate_store_overlap(sketches, list(stores))
