"""Test that streaming results are unaffected by micro-batch boundaries and restarts."""

from datetime import date
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.support import (
    SimulatedFailure,
    assert_same_rows,
    duckdb_rows,
    list_table_files,
    create_df,
    read_snapshot_rows,
    collect_tuples,
)
from trackfeed.operators.sets import find_new_rows
from trackfeed.queries import loads, streams
from trackfeed.queries.sandbox import Sandbox
from trackfeed.schemas import (
    ARRIVAL_POLLS,
    CSV_FILE_LOG,
    LONG,
    STATUS_FEED,
    STRING,
    build_schema,
)
from trackfeed.session import using_settings
from trackfeed.sources.catalog import read_table
from trackfeed.streaming.arrivals import start_dedup
from trackfeed.streaming.exports import start_csv_landing
from trackfeed.streaming.polling import ArrivalsService, start_polling
from trackfeed.streaming.runs import BATCH_BYTES_SETTING, StreamConfig
from trackfeed.streaming.state import KeyedStateTable

NUM_BATCHES = 3


def run_with_failure_and_replay(spark, data_dir, query, table):
    """Run a query in micro-batches, failing the second after its writes to force a replay."""
    processed_batch_ids = []
    original_start = StreamConfig.start

    def start_and_restart(config, stream_df, process_batch, *mode):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise SimulatedFailure

        streaming_query = original_start(
            config, stream_df, process_and_fail_once, *mode
        )
        try:
            streaming_query.awaitTermination()
        except StreamingQueryException:
            return original_start(config, stream_df, process_and_fail_once, *mode)
        return streaming_query

    def stream_unordered_batches(box, name, start_job):
        box.read(name).repartition(NUM_BATCHES).write.parquet(box.path("landing"))
        reader = spark.readStream.schema(box.read(name).schema).option(
            "maxFilesPerTrigger", 1
        )
        config = StreamConfig(box.path("checkpoint"), interval=None)
        start_job(reader.parquet(box.path("landing")), config).awaitTermination()

    batch_bytes = Path(data_dir, f"{table}.parquet").stat().st_size // NUM_BATCHES + 1
    with (
        using_settings(spark, {BATCH_BYTES_SETTING: str(batch_bytes)}),
        patch.object(Sandbox, "stream", stream_unordered_batches),
        patch.object(StreamConfig, "start", start_and_restart),
    ):
        result_df = query(spark, data_dir)
    assert processed_batch_ids[:3] == [0, 1, 1]
    return result_df


def test_streaming_load_keeps_ids_contiguous_after_replay(spark, odd_dir):
    rows = collect_tuples(
        run_with_failure_and_replay(
            spark, odd_dir, streams.stream_incremental_load, "status_feed"
        )
    )
    assert_same_rows(
        [row[1:7] for row in rows], duckdb_rows(odd_dir, loads.NEW_REPORTS_SQL)
    )
    max_id = max(
        row["record_id"] for row in read_snapshot_rows(odd_dir, "status_history")
    )
    assert sorted(row[0] for row in rows) == list(
        range(max_id + 1, max_id + len(rows) + 1)
    )
    assert len({row[7] for row in rows}) == NUM_BATCHES


def test_state_table_overwrites_only_affected_partitions_and_supports_replay(
    spark, box
):
    schema = build_schema(key=STRING, value=LONG)
    table = box.table("memory")
    state = KeyedStateTable(table, schema, ["key"])
    for batch_id, key in [(0, "a"), (1, None), (2, "b"), (3, "b"), (3, "b")]:
        batch_df = create_df(spark, [(key, batch_id)], schema)
        partition_date = F.lit(date(2025, 1, 1 + batch_id))
        state.remember(
            batch_df, partition_date, state.recall(batch_df, batch_id), batch_id
        )
        if batch_id == 1:
            original_files = list_table_files(spark, table)
    keys_df = create_df(spark, [("a", 0), ("b", 0), (None, 0)], schema)
    assert_same_rows(state.recall(keys_df, 4), [("a", 0), (None, 1), ("b", 3)])
    assert_same_rows(state.recall(keys_df, 3), [("a", 0), (None, 1), ("b", 2)])
    assert len(original_files) == 2 and original_files < list_table_files(spark, table)
    with patch("trackfeed.streaming.state.running_stream", lambda _: "other"):
        with pytest.raises(ValueError, match="another checkpoint"):
            state.recall(keys_df, 0)


def test_polling_writes_one_row_per_line_even_if_request_fails(spark, box, tmp_path):
    (tmp_path / "Red & Green.json").write_text('[{"id": "7"}]')
    service = ArrivalsService(tmp_path.as_uri() + "/{line}.json")
    lines_df = create_df(
        spark, [("Red & Green",), ("Red & Green",), ("Down",), (None,)], "line string"
    )
    for _ in range(2):
        config = StreamConfig(box.path("checkpoint"), interval=None)
        start_polling(lines_df, service, box.path("landing"), config).awaitTermination()

    polls_df = spark.read.parquet(box.path("landing"))
    assert polls_df.schema == ARRIVAL_POLLS
    expected = [("Red & Green", '[{"id": "7"}]'), ("Down", None)] * 2
    assert_same_rows(polls_df.select("line_name", "body"), expected)
    assert [
        polls_df.select(name).distinct().count() for name in ("poll_id", "run_id")
    ] == [4, 2]
