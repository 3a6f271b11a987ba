"""Manage streaming state across micro-batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackfeed.operators.joins import join_on
from trackfeed.operators.narrowing import prefilter_by_keys
from trackfeed.plans.merges import merge_latest
from trackfeed.schemas import DATE, LONG, build_schema
from trackfeed.sources.batch_folder import running_stream
from trackfeed.sources.catalog import get_or_set_table_property
from trackfeed.sources.tables import prepare_target_table
from trackfeed.streaming.runs import computed_once


def deduplicate_stream_keys(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each distinct key only in the first micro-batch containing it; requires update mode.

    ``dropDuplicates`` would shuffle every duplicate to the task that owns the key, whereas partial
    aggregation combines duplicates before the shuffle. A key is new if all of its rows have the
    same batch timestamp.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(F.expr("min(_batch_time) = max(_batch_time) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def open_state_table(
    spark: SparkSession, table: str, schema: StructType, partition: str
) -> DataFrame:
    """Load the state table and verify that it belongs to the running stream.

    Another stream's table is rejected because batch IDs are not comparable across checkpoints.
    """
    state_df = prepare_target_table(spark, table, schema, [partition])
    stream_id = running_stream(spark)
    if (
        get_or_set_table_property(spark, table, "trackfeed.stream", stream_id)
        != stream_id
    ):
        raise ValueError(f"{table} is the memory of a stream with another checkpoint")
    return state_df


@dataclass(frozen=True)
class KeyedStateTable:
    """A catalog table storing the latest row per key, for ordered per-key processing.

    Spark's stateful processing APIs send all rows for a key to one Python task. Storing state in a
    table allows a batch to be processed with window functions that split a hot key. The table is
    partitioned by the date each key was first seen, and a batch overwrites only the partitions
    containing its keys. Each key also retains its ``previous`` row, so a replayed batch reads the
    same state as the original attempt.
    """

    table: str
    schema: StructType
    keys: Sequence[str]

    def recall(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Load state from earlier batches for the keys in ``batch_df``; may include other keys."""
        key_fields = (self.schema[key] for key in self.keys)
        value_schema = self._values()
        state_schema = build_schema(
            *key_fields,
            latest=value_schema,
            previous=value_schema,
            batch_id=LONG,
            first_seen_on=DATE,
        )
        state_df = open_state_table(
            batch_df.sparkSession, self.table, state_schema, "first_seen_on"
        )
        candidates_df = (
            prefilter_by_keys(state_df, batch_df, self.keys)
            if batch_id
            else state_df.limit(0)
        )
        prior_state_df = candidates_df.selectExpr(
            "*", f"if(batch_id < {batch_id}, latest, previous) AS earlier"
        )
        return prior_state_df.filter("earlier IS NOT NULL").select(
            *self.keys, "earlier.*"
        )

    def remember(
        self,
        updates_df: DataFrame,
        first_seen_on: Column,
        prior_state_df: DataFrame,
        batch_id: int,
    ) -> None:
        """Upsert one row per changed key, writing new keys to the ``first_seen_on`` partition."""
        value_struct = F.struct(*self._values().names)
        latest_df = updates_df.select(
            *self.keys,
            value_struct.alias("latest"),
            first_seen_on.alias("first_seen_on"),
        )
        previous_df = prior_state_df.select(*self.keys, value_struct.alias("previous"))
        changed_df = join_on(
            latest_df, previous_df, self.keys, "left", nulls_match=True
        )
        with computed_once(
            changed_df.withColumn("batch_id", F.lit(batch_id).cast(LONG))
        ) as changed_df:
            merge_latest(
                changed_df, self.table, self.keys, ["batch_id"], "first_seen_on"
            )

    def _values(self) -> StructType:
        return build_schema(
            *(field for field in self.schema if field.name not in self.keys)
        )
