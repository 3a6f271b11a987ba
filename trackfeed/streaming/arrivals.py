"""Streaming jobs for polled snapshots and typed arrival predictions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfeed.feeds.predictions import has_valid_body, build_poll_messages
from trackfeed.functions.times import seconds_between, time_bucket
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.sequences import with_previous
from trackfeed.plans.merges import merge_latest
from trackfeed.schemas import LONG, TIMESTAMP_NTZ, build_schema
from trackfeed.sources.batch_folder import BatchFolder
from trackfeed.sources.tables import prepare_target_table
from trackfeed.sources.topics import Topic
from trackfeed.streaming.runs import StreamConfig, computed_once
from trackfeed.streaming.state import KeyedStateTable, deduplicate_stream_keys

MAX_POLL_GAP = timedelta(seconds=30)

# Arrival board value columns, in the sort order used to select the latest prediction.
BOARD_VALUE_COLUMNS = (
    "predicted_at",
    "expected_arrival",
    "time_to_station",
    "line_name",
    "station_name",
    "platform_name",
)

_POLL_STATE_SCHEMA = build_schema(
    run_id=LONG, polled_at=TIMESTAMP_NTZ, poll_id=LONG, failed_since=LONG
)


def start_publishing(
    polls_df: DataFrame, topic: Topic, config: StreamConfig
) -> StreamingQuery:
    """Publish each prediction from valid polls as a keyed JSON message."""
    return config.start(build_poll_messages(polls_df), topic.publish)


def start_dedup(
    df: DataFrame, sink: BatchFolder, config: StreamConfig
) -> StreamingQuery:
    """Deduplicate on all columns. State never expires, as duplicates can be arbitrarily late."""
    return config.start(deduplicate_stream_keys(df, df.columns), sink.write, "update")


def start_board(
    arrivals_df: DataFrame, table: str, config: StreamConfig
) -> StreamingQuery:
    """Upsert the latest prediction per arrival into a table partitioned by first-seen date."""
    predictions_df = require_not_null(arrivals_df, ["id", "predicted_at"]).select(
        "id", *BOARD_VALUE_COLUMNS, F.to_date("predicted_at").alias("first_seen_on")
    )
    prepare_target_table(
        arrivals_df.sparkSession, table, predictions_df.schema, ["first_seen_on"]
    )
    return config.start(
        predictions_df,
        lambda batch_df, _: merge_latest(
            batch_df, table, ["id"], BOARD_VALUE_COLUMNS, "first_seen_on"
        ),
    )


def start_outage_alerts(
    polls_df: DataFrame,
    alert_sink: BatchFolder,
    state_table: str,
    config: StreamConfig,
    max_gap: timedelta = MAX_POLL_GAP,
) -> StreamingQuery:
    """Alert when consecutive valid polls in a run are more than ``max_gap`` apart.

    Polls must arrive in event-time order. ``state_table`` stores one row per polling run.
    """
    poll_state = KeyedStateTable(state_table, _POLL_STATE_SCHEMA, ["run_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with computed_once(batch_df):
            state_df = poll_state.recall(batch_df, batch_id)
            with computed_once(
                _build_poll_intervals(batch_df, state_df)
            ) as intervals_df:
                alert_sink.write(_detect_outages(intervals_df, max_gap), batch_id)
                open_intervals_df = intervals_df.filter("silent_until IS NULL").select(
                    "*", "since.*"
                )
                poll_state.remember(
                    open_intervals_df, F.to_date("polled_at"), state_df, batch_id
                )

    poll_status_df = polls_df.select(
        "run_id", "polled_at", "poll_id", has_valid_body().alias("usable")
    )
    return config.start(poll_status_df, process_batch)


def _build_poll_intervals(polls_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Build an interval from each valid poll (``since``) to the next, if any, counting failures."""
    polls_df = polls_df.withColumn("failed_since", F.lit(0))
    polls_df = polls_df.unionByName(state_df.withColumn("usable", F.lit(True)))
    polls_df = polls_df.withColumn(
        "this", F.when(F.col("usable"), F.struct("polled_at", "poll_id"))
    )
    bucket = time_bucket("polled_at", timedelta(minutes=30))
    # Every poll contributes to the preceding interval; a valid poll also starts a new one.
    stack_expr = """stack(2,
        previous, if(usable, 0L, 1L), if(usable, polled_at, NULL),
        this, failed_since, NULL
    ) AS (since, failed, recovered_at)"""
    return (
        with_previous(
            polls_df, ["run_id"], ["polled_at", "poll_id"], F.col("this"), bucket
        )
        .selectExpr("run_id", stack_expr)
        .filter("since IS NOT NULL")
        .groupBy("run_id", "since")
        .agg(
            F.sum("failed").alias("failed_since"),
            F.max("recovered_at").alias("silent_until"),
        )
    )


def _detect_outages(intervals_df: DataFrame, max_gap: timedelta) -> DataFrame:
    gap = seconds_between("since.polled_at", "silent_until").cast("double")
    return intervals_df.filter(gap > max_gap.total_seconds()).select(
        "run_id",
        F.col("since.polled_at").alias("silent_from"),
        "silent_until",
        gap.alias("gap_seconds"),
        F.col("failed_since").alias("failed_polls"),
    )
