"""Reporting tables derived from the status feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.feeds.status import (
    DELAY,
    GOOD_SERVICE,
    QUOTED_COLUMNS,
    TIMED_COLUMNS,
    is_delayed,
    prepare_sync_feed,
    parse_timed_reports,
)
from trackfeed.functions.text import whole_number
from trackfeed.operators.cleaning import require_not_null, strip_quotes
from trackfeed.operators.joins import asof_join
from trackfeed.operators.sequences import sessionize, build_validity_periods
from trackfeed.operators.sets import count_by_source

EPISODE_MAX_GAP = timedelta(minutes=60)
_ROUTE_KEY = ("line", "route")


def daily_line_report(feed: DataFrame) -> DataFrame:
    """Aggregate distinct report counts and delay statistics by day and line."""
    delay_minutes = F.when(is_delayed(), whole_number("delay_time"))
    return (
        parse_timed_reports(feed)
        .select(*TIMED_COLUMNS)
        .distinct()
        .groupBy(F.to_date("event_time").alias("event_date"), "line")
        .agg(
            F.count("*").alias("reports"),
            F.count_if(is_delayed()).alias("delayed"),
            (F.count_if(is_delayed()) / F.count("*")).alias("delayed_share"),
            F.avg(delay_minutes).alias("mean_delay_minutes"),
        )
    )


def delay_episodes(feed: DataFrame, pause: timedelta = EPISODE_MAX_GAP) -> DataFrame:
    """Sessionize delay reports by route; a gap longer than ``pause`` starts a new episode."""
    delays = parse_timed_reports(feed).filter(is_delayed())
    delays = delays.withColumn("worst_delay_minutes", whole_number("delay_time"))
    episodes = sessionize(
        delays, _ROUTE_KEY, "event_time", "worst_delay_minutes", pause
    )
    return episodes.withColumnRenamed("points", "reports")


def validity_periods(reports: DataFrame) -> DataFrame:
    """Collapse timestamped reports into one validity period per route status change."""
    status_events = (
        require_not_null(reports, ["event_time", *_ROUTE_KEY, "status"])
        .groupBy(*_ROUTE_KEY, "event_time")
        .agg(F.max("status").alias("status"))
    )
    periods = build_validity_periods(
        status_events, _ROUTE_KEY, "event_time", "status", timedelta(hours=6)
    )
    return periods.withColumnRenamed("points", "reports")


def unify_sources(status_feed: DataFrame, sync_feed: DataFrame) -> DataFrame:
    """Return the distinct timestamped reports from both feeds, with a row count per feed."""
    unquoted_df = strip_quotes(status_feed, QUOTED_COLUMNS)
    counts = count_by_source(
        TIMED_COLUMNS,
        feed_rows=prepare_sync_feed(
            unquoted_df.withColumnRenamed("timedetails", "time_text")
        ),
        sync_rows=prepare_sync_feed(sync_feed),
    )
    return require_not_null(counts, ["event_time"])


def with_line_status(arrivals: DataFrame, feed: DataFrame) -> DataFrame:
    """Add the latest ``status_time`` and ``line_status`` as of each prediction's timestamp."""
    status_history = (
        require_not_null(parse_timed_reports(feed), ["line", "status"])
        .groupBy(
            F.col("line").alias("line_name"), F.col("event_time").alias("status_time")
        )
        .agg(
            F.when(F.bool_or(is_delayed()), DELAY)
            .otherwise(GOOD_SERVICE)
            .alias("line_status")
        )
    )
    return asof_join(
        arrivals, status_history, "line_name", "predicted_at", "status_time"
    )
