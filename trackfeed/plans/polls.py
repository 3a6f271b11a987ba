"""Batch jobs that process a backlog of polled arrival snapshots."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from trackfeed.feeds.predictions import (
    has_valid_body,
    judge_polls,
    parse_poll_predictions,
)
from trackfeed.functions.json import parse_objects
from trackfeed.functions.times import time_bucket
from trackfeed.operators.sequences import with_previous
from trackfeed.schemas import STRING, build_schema
from trackfeed.session import run_concurrently
from trackfeed.sources.files import write_folder
from trackfeed.sources.tables import overwrite_table
from trackfeed.storage import materialize

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def load_polls(polls: DataFrame, target: str, quarantine_path: str) -> DataFrame:
    """Overwrite ``target`` with parsed predictions; write invalid polls to ``quarantine_path``."""
    invalid_df = judge_polls(polls.filter(~has_valid_body())).select(
        *polls.columns, "verdict"
    )
    _, written_df = run_concurrently(
        polls.sparkSession,
        lambda: write_folder(invalid_df, quarantine_path),
        lambda: overwrite_table(parse_poll_predictions(polls), target),
    )
    return written_df


def infer_fields(polls: DataFrame) -> DataFrame:
    """Return the inferred type, counts and first-seen time of each top-level JSON field."""
    # Parsed as text, the string "7" and the number 7 are indistinguishable. Prefix every JSON
    # string, including keys, with "s" so that a value's first character identifies its type.
    tagged_body = F.regexp_replace("body", _JSON_STRING, '"s$1"')
    value_type_sql = r"""CASE
        WHEN value IS NULL THEN NULL
        WHEN value LIKE 's%' THEN 'string'
        WHEN value LIKE '{%' THEN 'struct'
        WHEN value LIKE '[%' THEN 'array'
        WHEN value IN ('true', 'false') THEN 'boolean'
        WHEN value RLIKE '^-?[0-9]+$' THEN 'bigint'
        ELSE 'double'
    END AS kind"""
    common_type_sql = """CASE
        WHEN count(kind) = 1 THEN max(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS inferred_type"""
    return (
        polls.select("polled_at", tagged_body.alias("tagged"))
        .select(
            "polled_at",
            parse_objects("tagged", MapType(STRING, STRING)).alias("objects"),
        )
        .select("polled_at", F.explode_outer("objects").alias("fields"))
        .select("polled_at", F.explode("fields"))
        .groupBy("key", F.expr(value_type_sql))
        .agg(F.count("*").alias("objects"), F.min("polled_at").alias("first_seen"))
        .groupBy(F.expr("substr(key, 2) AS field_name"))
        .agg(
            F.expr(common_type_sql),
            F.sum("objects").alias("objects"),
            F.expr("sum(if(kind IS NULL, objects, 0)) AS nulls"),
            F.min("first_seen").alias("first_seen"),
        )
    )


def diff_snapshots(polls: DataFrame) -> DataFrame:
    """Return predictions 'added', 'removed' or 'moved' between consecutive valid polls in a run."""
    predictions = parse_objects(
        "body", build_schema(id=STRING, expectedArrival=STRING)
    ).alias("calls")
    snapshots = materialize(polls.select("poll_id", "run_id", "polled_at", predictions))
    snapshot_pairs = with_previous(
        snapshots.filter("calls IS NOT NULL"),
        ["run_id"],
        ["polled_at", "poll_id"],
        F.col("calls"),
        time_bucket("polled_at", timedelta(minutes=30)),
    )
    change_type_sql = """CASE
        WHEN NOT was_listed THEN 'added'
        WHEN NOT is_listed THEN 'removed'
        WHEN NOT old_expected <=> new_expected THEN 'moved'
    END AS change"""
    return (
        snapshot_pairs.filter("NOT calls <=> previous")
        .selectExpr(
            "poll_id", "stack(2, true, previous, false, calls) AS (is_old, side)"
        )
        .selectExpr("poll_id", "is_old", "inline(side)")
        .filter("id IS NOT NULL")
        .groupBy("poll_id", "id")
        .agg(
            F.expr("bool_or(is_old) AS was_listed"),
            F.expr("bool_or(NOT is_old) AS is_listed"),
            F.expr("max(if(is_old, expectedArrival, NULL)) AS old_expected"),
            F.expr("max(if(is_old, NULL, expectedArrival)) AS new_expected"),
        )
        .selectExpr("poll_id", "id", change_type_sql, "old_expected", "new_expected")
        .filter("change IS NOT NULL")
    )
