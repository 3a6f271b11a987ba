"""Jobs that load the raw status feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.functions.times import time_literal
from trackfeed.operators.sets import union_with_label
from trackfeed.plans import backfill, loads, star
from trackfeed.queries.sandbox import Sandbox
from trackfeed.queries.sql_parts import (
    CLEAN_FEED,
    RECODED_STATUS_SQL,
    REPORT,
    parse_report_time_sql,
    null_safe_equal_sql,
    strip_quotes_sql,
)
from trackfeed.schemas import DATE, STATUS_HISTORY, build_schema
from trackfeed.sources.catalog import read_table
from trackfeed.sources.layouts import HIVE
from trackfeed.sources.tables import append_rows

SECOND_LOAD_FROM = date(2025, 1, 6)
SECOND_APPEND_FROM = date(2024, 12, 25)

DISTINCT_REPORTS_SQL = f"""
SELECT DISTINCT {REPORT} FROM (SELECT * REPLACE ({RECODED_STATUS_SQL}) FROM {CLEAN_FEED})
"""

NEW_REPORTS_SQL = f"""
{DISTINCT_REPORTS_SQL}
EXCEPT SELECT {REPORT} FROM (SELECT * REPLACE ({RECODED_STATUS_SQL}) FROM status_history)
"""


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load into ``status_history`` and return the new reports as stored."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    target = sandbox.target_table("status_history")
    return loads.incremental_load(spark, source, target)


def incremental_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load with no existing target and return the table it creates."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    target = sandbox.table("status_history")
    return loads.incremental_load(spark, source, target)


REFRESHED_REPORTS_SQL = f"""
SELECT {REPORT} FROM status_feed
WHERE route IS NOT NULL AND timedetails IS NOT NULL
    AND timedetails NOT IN (SELECT junk_text FROM junk_literals)
"""


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``status_history`` from the full feed, excluding rows matching ``junk_literals``."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    target = sandbox.target_table("status_history")
    return loads.full_refresh(spark, source, target, sandbox.read("junk_literals"))


ROUTED_REPORTS_SQL = f"""
SELECT timedetails, line, status, reason, delay_time, {strip_quotes_sql("route")} AS route
FROM status_feed WHERE route IS NOT NULL
"""


def append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the full feed to ``status_history`` and return the appended rows as stored."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.source_table("status_feed")
    sandbox.target_table("status_history")
    return loads.append_load(spark, sandbox.database, "status_feed", "status_history")


REPORTS_BY_DAY_SQL = f"""
SELECT *, ({parse_report_time_sql("timedetails")})::DATE AS event_date FROM {CLEAN_FEED}
"""


def append_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed in two batches to a table partitioned by report date and read it back."""
    sandbox = Sandbox(spark, data_dir)
    feed_df = sandbox.read("status_feed")
    target = sandbox.table("status_by_day")
    is_first_batch = F.col("landed_at") < time_literal(SECOND_LOAD_FROM)
    loads.append_by_day(feed_df.filter(is_first_batch), target)
    loads.append_by_day(feed_df.filter(~is_first_batch), target)
    return read_table(spark, target)


HISTORY_PER_STORAGE_SQL = """
SELECT unnest(['text', 'orc']) AS storage, *, ingestion_timestamp::DATE AS load_date
FROM status_history
"""


def create_hive_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create delimited text and ORC targets, append two batches to each and read them back.

    The ORC table is partitioned by load date. Both are Hive tables if the session has a Hive
    catalog; the format used is logged.
    """
    sandbox = Sandbox(spark, data_dir)
    history_df = sandbox.read("status_history")
    dfs_by_format = {}
    is_first_batch = F.col("ingestion_timestamp") < time_literal(SECOND_APPEND_FROM)
    for storage_format, partition_by in {"text": [], "orc": ["load_date"]}.items():
        target = sandbox.table(f"history_as_{storage_format}")
        loads.create_target(spark, target, HIVE, storage_format, partition_by)
        for batch_filter in (is_first_batch, ~is_first_batch):
            append_rows(history_df.filter(batch_filter), target, partition_by)
        schema = build_schema(*STATUS_HISTORY, **dict.fromkeys(partition_by, DATE))
        dfs_by_format[storage_format] = read_table(spark, target, schema)
    dfs_by_format["text"] = dfs_by_format["text"].withColumn(
        "load_date", F.to_date("ingestion_timestamp")
    )
    return union_with_label("storage", **dfs_by_format)


_DIMENSION_SQL = """(
    SELECT {0}, row_number() OVER (ORDER BY min(is_second), {1}) AS member FROM cleaned GROUP BY {0}
)"""
FACTS_WITH_KEYS_SQL = f"""
WITH cleaned AS (SELECT *, landed_at >= '{SECOND_LOAD_FROM}' AS is_second FROM {CLEAN_FEED})
SELECT a.member AS route_key, b.member AS reason_key, f.*
FROM (SELECT DISTINCT {REPORT} FROM cleaned) f
JOIN {_DIMENSION_SQL.format("line, route", "line NULLS FIRST, route")} a
    ON {null_safe_equal_sql("line, route", "f", "a")}
JOIN {_DIMENSION_SQL.format("reason", "reason NULLS FIRST")} b ON {null_safe_equal_sql("reason", "f", "b")}
"""


def load_facts_and_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in two batches and return the facts with route and reason keys."""
    sandbox = Sandbox(spark, data_dir)
    feed_df = sandbox.read("status_feed")
    tables = list(map(sandbox.table, ("facts", "routes", "reasons")))
    is_first_batch = F.col("landed_at") < time_literal(SECOND_LOAD_FROM)
    for batch_filter in (is_first_batch, ~is_first_batch):
        star.load_star_schema(feed_df.filter(batch_filter), *tables)
    return star.read_star_schema(spark, *tables)


REJECTED_ROWS_SQL = f"""
SELECT * FROM (
    SELECT *, CASE
        WHEN route IS NULL THEN 'route_null'
        WHEN timedetails IS NULL THEN 'time_null'
        WHEN regexp_full_match({strip_quotes_sql("timedetails")}, ' *') THEN 'time_blank'
        WHEN contains(lower(timedetails), 'timedetails') THEN 'header_text'
    END AS rule FROM status_feed
) WHERE rule IS NOT NULL
"""


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return each with the validation rule it failed."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    return loads.quarantine_rejects(
        spark, source, sandbox.path("accepted"), sandbox.path("rejected")
    )


LOAD_LOG_SQL = f"""
WITH cleaned AS (SELECT * REPLACE ({RECODED_STATUS_SQL}), landed_at::DATE AS landing_date FROM {CLEAN_FEED}),
daily AS (SELECT landing_date, {REPORT}, count(*) AS copies FROM cleaned GROUP BY ALL),
first_days AS (
    SELECT min(landing_date) AS landing_date
    FROM daily d SEMI JOIN ({NEW_REPORTS_SQL}) n ON {null_safe_equal_sql(REPORT, "d", "n")}
    GROUP BY {REPORT}
),
days AS (
    SELECT landing_date, sum(raw) AS rows_read, sum(copies) AS kept, sum(report) AS reports,
        sum(first) AS appended
    FROM (
        SELECT landed_at::DATE AS landing_date, 1 AS raw, 0 AS copies, 0 AS report, 0 AS first
        FROM status_feed
        UNION ALL SELECT landing_date, 0, copies, 1, 0 FROM daily
        UNION ALL SELECT landing_date, 0, 0, 0, 1 FROM first_days
    ) GROUP BY ALL
),
numbered AS (
    SELECT *, (SELECT coalesce(max(record_id), 0) FROM status_history)
        + sum(appended) OVER (ORDER BY landing_date) AS reached
    FROM days
)
SELECT landing_date, rows_read::BIGINT AS rows_read, (rows_read - kept)::BIGINT AS rejected,
    (kept - reports)::BIGINT AS repeated, (reports - appended)::BIGINT AS already_loaded,
    appended::BIGINT AS appended,
    if(appended > 0, reached - appended + 1, NULL)::BIGINT AS first_id,
    if(appended > 0, reached, NULL)::BIGINT AS last_id
FROM numbered
"""


def backfill_by_landing_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``status_history`` for each landing date in the feed and return the load log."""
    sandbox = Sandbox(spark, data_dir)
    source = sandbox.source_table("status_feed")
    target = sandbox.target_table("status_history")
    return backfill.backfill_by_landing_day(
        spark, source, target, sandbox.table("load_log")
    )
