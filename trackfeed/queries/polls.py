"""Batch jobs that process polled arrival snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackfeed.feeds.predictions import judge_polls
from trackfeed.operators.partitioning import ensure_parallelism
from trackfeed.plans import polls
from trackfeed.queries.sandbox import Sandbox, read_snapshot_table


def load_arrival_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all predictions from the polled snapshots into a typed table."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("predictions")
    quarantine_path = sandbox.path("quarantine")
    return polls.load_polls(
        _read_poll_responses(spark, data_dir), target, quarantine_path
    )


def validate_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each poll response and report its missing and duplicate IDs."""
    return judge_polls(_read_poll_responses(spark, data_dir)).select(
        "poll_id", "verdict", "elements", "missing_ids", "repeated_ids"
    )


def infer_arrival_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the response fields and types, and report when each field first appeared."""
    return polls.infer_fields(_read_poll_responses(spark, data_dir))


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of predictions added, updated or removed between consecutive polls."""
    return polls.diff_snapshots(_read_poll_responses(spark, data_dir))


def _read_poll_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_snapshot_table(spark, data_dir, "arrival_polls"))
