"""Maintenance jobs that modify warehouse tables in place."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.feeds.status import prepare_sync_feed, with_event_date
from trackfeed.operators.sets import union_with_label
from trackfeed.plans import archive, compaction, maintenance, merges
from trackfeed.queries.sandbox import Sandbox
from trackfeed.queries.sql_parts import (
    PREPARED_SYNC_FEED,
    RECODED_STATUS_SQL,
    REPORT,
    TIMED_REPORT_COLUMNS,
    UNQUOTED_COLUMNS_SQL,
    parse_report_time_sql,
    strip_quotes_sql,
)
from trackfeed.schemas import STATUS_HISTORY
from trackfeed.sources.catalog import read_table
from trackfeed.sources.tables import append_rows

RESTATE_FROM = date(2025, 1, 1)
ARCHIVE_CUTOFFS = (date(2024, 12, 23), date(2024, 12, 30))
SMALL_FILES_PER_DAY = 3

HIGH_WATER_MARKS_SQL = """
SELECT *, mark < 2147483647 AS fits_int FROM (
    SELECT 'status_feed' AS table_name, true AS table_exists, count(*) AS row_count,
        coalesce(max(id), 0) AS mark
    FROM status_feed
    UNION ALL
    SELECT 'status_history', true, count(*), coalesce(max(record_id), 0) FROM status_history
    UNION ALL
    SELECT 'status_archive', false, 0, 0
)
"""


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID high-water marks of the feed, the history and a nonexistent archive table."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.source_table("status_feed")
    sandbox.source_table("status_history")
    id_columns = {
        "status_feed": "id",
        "status_history": "record_id",
        "status_archive": "record_id",
    }
    return maintenance.high_water_marks(spark, id_columns, sandbox.database)


PURGED_HISTORY_SQL = "FROM status_history WHERE timedetails <> 'timedetails'"


def purge_target_junk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``status_history`` after deleting header rows and rows without a report time."""
    target = Sandbox(spark, data_dir).history_by_load_date()
    return maintenance.purge_junk(spark, target).select(*STATUS_HISTORY.names)


EARLIER_LOADS_SQL = """
FROM status_history
WHERE ingestion_timestamp < (SELECT max(ingestion_timestamp) FROM status_history)
"""


def roll_back_last_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest load of ``status_history`` and return the remaining rows."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.history_by_load_date()
    if (
        latest_load_time := sandbox.read("status_history")
        .agg(F.max("ingestion_timestamp"))
        .first()[0]
    ):
        maintenance.roll_back_load(spark, target, latest_load_time)
    return read_table(spark, target, STATUS_HISTORY)


ARCHIVED_HISTORY_SQL = f"""
SELECT if(report_date < '{ARCHIVE_CUTOFFS[-1]}', 'archive', 'target') AS store, * FROM (
    SELECT *, coalesce({parse_report_time_sql(strip_quotes_sql("timedetails"))}, ingestion_timestamp)::DATE
        AS report_date
    FROM status_history
)
"""


def archive_old_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``status_history`` at two weekly cutoffs and return retained and archived rows."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.history_by_load_date()
    archive_table = sandbox.table("status_archive")
    for cutoff in ARCHIVE_CUTOFFS:
        archive.archive_reports(spark, target, archive_table, cutoff)
    retained_df = read_table(spark, target, STATUS_HISTORY)
    retained_df = retained_df.withColumn("report_date", archive.report_date())
    return union_with_label(
        "store", target=retained_df, archive=read_table(spark, archive_table)
    )


REPAIRED_HISTORY_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY {REPORT}) - 1 AS removed
FROM (SELECT * REPLACE ({RECODED_STATUS_SQL}) FROM (SELECT * REPLACE ({UNQUOTED_COLUMNS_SQL}) FROM status_history))
QUALIFY row_number() OVER (PARTITION BY {REPORT} ORDER BY ingestion_timestamp, record_id) = 1
"""


def repair_target_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the reports in ``status_history``."""
    target = Sandbox(spark, data_dir).target_table("status_history")
    return maintenance.repair_repeats(spark, target)


RESTATED_MIRROR_SQL = f"""
WITH batch AS (
    SELECT *, event_time::DATE AS event_date FROM {PREPARED_SYNC_FEED}
    WHERE event_time >= '{RESTATE_FROM}'
)
FROM batch
UNION ALL
FROM (SELECT {TIMED_REPORT_COLUMNS}, event_time::DATE AS event_date FROM mirror_status)
ANTI JOIN batch USING (event_date)
"""


def overwrite_touched_days(
    spark: SparkSession, data_dir: str, start_date: date = RESTATE_FROM
) -> DataFrame:
    """Overwrite the mirror's daily partitions that the feed covers from ``start_date`` onward."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("mirror_by_day")
    append_rows(with_event_date(sandbox.read("mirror_status")), target, ["event_date"])
    return maintenance.restate_days(
        spark, sandbox.source_table("sync_feed"), target, start_date
    )


HISTORY_BY_LOAD_DATE_SQL = (
    "SELECT *, ingestion_timestamp::DATE AS load_date FROM status_history"
)


def compact_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``status_history`` as several small files per load date, then compact them."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("history_by_day")
    history_df = sandbox.read("status_history").withColumn(
        "load_date", F.to_date("ingestion_timestamp")
    )
    avg_rows_per_day = (
        history_df.groupBy("load_date").count().agg(F.avg("count")).first()[0] or 0
    )
    history_df.hint("rebalance", "load_date").write.saveAsTable(
        target,
        "parquet",
        partitionBy="load_date",
        maxRecordsPerFile=math.ceil(avg_rows_per_day / SMALL_FILES_PER_DAY),
    )
    return compaction.compact_files(spark, target)


_LATEST_PER_ROUTE_SQL = """
    SELECT line, route, event_time, status, reason, delay_time FROM {}
    WHERE event_time IS NOT NULL AND line IS NOT NULL AND route IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY line, route ORDER BY event_time DESC, status DESC NULLS LAST,
            reason DESC NULLS LAST, delay_time DESC NULLS LAST
    ) = 1
"""
CURRENT_STATUS_SQL = f"""
WITH old AS ({_LATEST_PER_ROUTE_SQL.format("db_status")}),
offered AS ({_LATEST_PER_ROUTE_SQL.format(PREPARED_SYNC_FEED)}),
changes AS (
    SELECT offered.*, if(old.line IS NULL, 'inserted', 'updated') AS action
    FROM offered LEFT JOIN old ON offered.line = old.line AND offered.route = old.route
    WHERE old.line IS NULL OR offered.event_time > old.event_time
)
FROM changes UNION ALL SELECT *, 'kept' FROM old ANTI JOIN changes USING (line, route)
"""


def upsert_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each route's current status from the database, then upsert from the sync feed."""
    sandbox = Sandbox(spark, data_dir)
    target = sandbox.table("current_status")
    append_rows(merges.current_status(sandbox.read("db_status")), target)
    return merges.merge_current_status(
        prepare_sync_feed(sandbox.read("sync_feed")), target
    )
