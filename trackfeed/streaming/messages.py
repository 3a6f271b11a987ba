"""Streaming consumers of the predictions topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackfeed.feeds.predictions import decode_messages
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.dedup import keep_last
from trackfeed.operators.joins import join_on, salted_join
from trackfeed.operators.narrowing import in_list_filter
from trackfeed.operators.sequences import with_previous
from trackfeed.plans.topics import MESSAGE_COLUMNS
from trackfeed.schemas import ARRIVALS, LONG, STRING, build_schema
from trackfeed.sources.catalog import read_table, recover_partitions
from trackfeed.sources.tables import append_rows, prepare_target_table
from trackfeed.sources.topics import Topic
from trackfeed.streaming.runs import StreamConfig, computed_once
from trackfeed.streaming.state import KeyedStateTable

_POSITION_COLUMNS = ("shard_id", "msg_offset")
_KEY_COLUMNS = ("shard_id", "msg_key")
_MESSAGE_STATE_SCHEMA = build_schema(
    shard_id=LONG, msg_key=STRING, msg_offset=LONG, msg_value=STRING
)
_OFFSET_BLOCK_BITS = 14

DECODED_COLUMNS = (*_POSITION_COLUMNS, "msg_key", *ARRIVALS.names)


def start_table_load(
    messages_df: DataFrame, table: str, dead_letter_table: str, config: StreamConfig
) -> StreamingQuery:
    """Write each message once: decoded to ``table``, or raw to ``dead_letter_table`` if malformed.

    Both tables are partitioned by ``appended_on``. Duplicates share that date, so each batch is
    deduplicated against the partitions for its own dates and the stream needs no state.
    """
    dated_df = require_not_null(messages_df, ["msg_value"]).withColumn(
        "appended_on", F.to_date("appended_at")
    )

    def route_by_table(decoded_df: DataFrame) -> dict[str, DataFrame]:
        return {
            table: decoded_df.filter("decodable").select(
                *DECODED_COLUMNS, "appended_on"
            ),
            dead_letter_table: decoded_df.filter("NOT decodable").select(
                *dated_df.columns
            ),
        }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        partition_filter = in_list_filter(batch_df.select("appended_on"))
        if partition_filter is None:
            return
        with computed_once(decode_messages(batch_df.distinct())) as decoded_df:
            for name, df in route_by_table(decoded_df).items():
                existing_df = (
                    read_table(batch_df.sparkSession, name)
                    .filter(partition_filter)
                    .select(*_POSITION_COLUMNS)
                )
                append_rows(
                    join_on(df, existing_df, _POSITION_COLUMNS, "left_anti"),
                    name,
                    ["appended_on"],
                )

    for name, df in route_by_table(decode_messages(dated_df)).items():
        prepare_target_table(messages_df.sparkSession, name, df.schema, ["appended_on"])
        recover_partitions(messages_df.sparkSession, name)
    return config.start(dated_df, process_batch)


def start_change_feed(
    messages_df: DataFrame, topic: Topic, state_table: str, config: StreamConfig
) -> StreamingQuery:
    """Forward only messages that have a null key or change the previous value for their key.

    Each shard must arrive in offset order. ``state_table`` stores the latest message per key.
    """
    message_state = KeyedStateTable(state_table, _MESSAGE_STATE_SCHEMA, _KEY_COLUMNS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = message_state.recall(batch_df, batch_id)
        with computed_once(_filter_new_messages(batch_df, state_df)) as new_df:
            topic.publish(
                _filter_changed_messages(new_df),
                batch_id,
                "msg_key",
                "msg_value",
                _POSITION_COLUMNS,
            )
            latest_df = keep_last(
                new_df.select(*MESSAGE_COLUMNS), _KEY_COLUMNS, ["msg_offset"]
            )
            message_state.remember(
                latest_df, F.to_date("appended_at"), state_df, batch_id
            )

    return config.start(messages_df, process_batch)


def _filter_new_messages(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Return distinct, unprocessed messages, with their key's stored value in ``remembered``."""
    last_seen_df = state_df.selectExpr(
        *_KEY_COLUMNS, "msg_offset AS seen_to", "struct(msg_value) AS remembered"
    )
    joined_df = salted_join(
        batch_df.distinct(),
        last_seen_df,
        _KEY_COLUMNS,
        "left",
        nulls_match=True,
        counted_on=batch_df,
    )
    return joined_df.filter("seen_to IS NULL OR msg_offset > seen_to")


def _filter_changed_messages(new_df: DataFrame) -> DataFrame:
    offset_block = F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    return (
        with_previous(
            new_df, _KEY_COLUMNS, ["msg_offset"], F.struct("msg_value"), offset_block
        )
        .filter(
            "msg_key IS NULL OR NOT struct(msg_value) <=> coalesce(previous, remembered)"
        )
        .select(*MESSAGE_COLUMNS)
    )
