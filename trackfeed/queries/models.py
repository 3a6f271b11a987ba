"""Machine learning jobs that train on snapshot rows before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.status import prepare_sync_feed
from trackfeed.models import arrivals, causes, delays, statuses
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table

CUTOFF = date(2025, 1, 13)


def predict_next_delay(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that a route's next report is a delay, from ``cutoff`` onward."""
    sandbox = Sandbox(spark, data_dir)
    reports_df = prepare_sync_feed(sandbox.read("sync_feed"))
    return delays.predict_next_delay(
        reports_df, cutoff, sandbox.path("model")
    ).predictions


def impute_delay_minutes(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict delay minutes for reports that lack a valid delay or fall on or after ``cutoff``."""
    sandbox = Sandbox(spark, data_dir)
    reports_df = prepare_sync_feed(sandbox.read("sync_feed"))
    return delays.impute_delay_minutes(
        reports_df, cutoff, sandbox.path("model")
    ).predictions


def restore_collapsed_status(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the detailed disruption status from each reason text."""
    sandbox = Sandbox(spark, data_dir)
    reports_df = prepare_sync_feed(sandbox.read("sync_feed"))
    history_df = sandbox.read("status_history")
    return statuses.restore_statuses(
        reports_df, history_df, cutoff, sandbox.path("model")
    ).predictions


def correct_arrival_estimates(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the drift in seconds of each arrival estimate from ``cutoff`` onward."""
    sandbox = Sandbox(spark, data_dir)
    return arrivals.predict_arrival_slip(
        sandbox.read("arrivals"), cutoff, sandbox.path("model")
    ).predictions


def group_delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each disruption reason text to its underlying cause."""
    return causes.group_causes(read_snapshot_table(spark, data_dir, "status_feed"))
