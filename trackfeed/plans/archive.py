"""Move old reports from the target table to an archive partitioned by report date.

No transaction spans both tables, so the new contents of the archive partitions are staged first.
The partition overwrite and the target delete are both idempotent, so recovery simply replays them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.functions.text import unquoted
from trackfeed.functions.times import parse_report_time, time_literal
from trackfeed.operators.narrowing import in_list_filter
from trackfeed.plans.maintenance import delete_rows
from trackfeed.schemas import STATUS_ARCHIVE, STATUS_HISTORY
from trackfeed.sources.journal import PendingChange
from trackfeed.sources.tables import (
    ID_COLUMN,
    LOAD_TIME_COLUMN,
    LoadBatch,
    prepare_target_table,
    overwrite_partitions,
    get_table_journal,
)

_PARTITION_COLUMNS = ["report_date"]


def report_date() -> Column:
    """Return a report's event date, falling back to its load date if the time cannot be parsed."""
    return F.to_date(
        F.coalesce(parse_report_time(unquoted("timedetails")), LOAD_TIME_COLUMN)
    )


def archive_reports(
    spark: SparkSession, target: str, archive: str, cutoff: date
) -> None:
    """Move target rows with a report date before ``cutoff`` to the archive, unchanged."""
    archive_df = open_archive(spark, target, archive)
    target_df = prepare_target_table(spark, target, STATUS_HISTORY)
    expired_df = target_df.withColumn("report_date", report_date()).filter(
        F.col("report_date") < cutoff
    )
    date_filter = in_list_filter(expired_df.select(*_PARTITION_COLUMNS))
    if date_filter is None:
        return
    next_batch = LoadBatch.following(target, target_df)
    journal = get_table_journal(spark, target, "archive")
    metadata = {
        "cutoff": str(cutoff),
        "mark": next_batch.mark,
        "began_at": next_batch.loaded_at,
    }
    _move_to_archive(
        journal.begin(
            archive_df.filter(date_filter).union(expired_df),
            archive=archive,
            **metadata,
        ),
        target,
    )
    journal.finish()


def open_archive(spark: SparkSession, target: str, archive: str) -> DataFrame:
    """Complete any interrupted move from ``target``, then return the archive table."""
    journal = get_table_journal(spark, target, "archive")
    if pending_change := journal.pending():
        _move_to_archive(pending_change, target)
        journal.finish()
    return prepare_target_table(spark, archive, STATUS_ARCHIVE, _PARTITION_COLUMNS)


def _move_to_archive(change: PendingChange, target: str) -> None:
    metadata = change.notes
    overwrite_partitions(change.rows, metadata["archive"], _PARTITION_COLUMNS)
    # Rows loaded between an interruption and the restart were not staged, so must not be deleted.
    is_newer = F.col(LOAD_TIME_COLUMN) > time_literal(metadata["began_at"])
    loaded_after_staging = (
        is_newer & (F.col(ID_COLUMN) > metadata["mark"])
    ).eqNullSafe(True)
    is_expired = report_date() < date.fromisoformat(metadata["cutoff"])
    delete_rows(change.spark, target, is_expired & ~loaded_after_staging)
