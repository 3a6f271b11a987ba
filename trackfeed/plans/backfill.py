"""Backfill missed incremental loads, with a load log that accounts for every row read.

The result matches running one load per landing day in ascending order. Because a report is new only
on the first day it lands, many days can be deduplicated against the target in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trackfeed.feeds.status import (
    REPORT_COLUMNS,
    clean_feed,
    binarize_status,
    feed_rejection_rules,
)
from trackfeed.functions.times import time_literal
from trackfeed.operators.cleaning import first_failed_rule
from trackfeed.operators.narrowing import collect_bounded
from trackfeed.operators.sets import find_new_rows
from trackfeed.schemas import LOAD_LOG, STATUS_FEED, STATUS_HISTORY
from trackfeed.sources.catalog import read_table
from trackfeed.sources.journal import Journal
from trackfeed.sources.tables import (
    LoadBatch,
    append_rows,
    prepare_target_table,
    get_table_journal,
)
from trackfeed.storage import create_local_dataframe, materialize

# A report's landing days are stored as a bitmask in a positive 64-bit integer.
MAX_DAYS_PER_LOAD = 63


def backfill_by_landing_day(
    spark: SparkSession,
    source: str,
    target: str,
    log_table: str,
    before: date | None = None,
    days_per_load: int = MAX_DAYS_PER_LOAD,
) -> DataFrame:
    """Load the landing days missing from the load log and return the full log.

    Logged days are never reprocessed, so use ``before`` to exclude days still receiving data.
    Progress is checkpointed every ``days_per_load`` days.
    """
    if not 0 < days_per_load <= MAX_DAYS_PER_LOAD:
        raise ValueError(
            f"days_per_load must be 1 to {MAX_DAYS_PER_LOAD}, not {days_per_load}"
        )
    journal = get_table_journal(spark, target, "backfill")
    _recover_interrupted_load(spark, journal, target, log_table)

    feed = read_table(spark, source, STATUS_FEED).withColumn(
        "landing_date", F.to_date("landed_at")
    )
    if before:
        feed = feed.filter(F.col("landed_at") < time_literal(before))
    days = _pending_days(feed, prepare_target_table(spark, log_table, LOAD_LOG))
    for start in range(0, len(days), days_per_load):
        _load_days(
            feed, days[start : start + days_per_load], target, log_table, journal
        )
    return read_table(spark, log_table, LOAD_LOG)


def _recover_interrupted_load(
    spark: SparkSession, journal: Journal, target: str, log_table: str
) -> None:
    if pending_change := journal.pending():
        prepare_target_table(spark, target, STATUS_HISTORY)
        if LoadBatch(**pending_change.notes).has_rows(spark):
            log_df = prepare_target_table(spark, log_table, LOAD_LOG)
            append_rows(
                find_new_rows(pending_change.rows, log_df, ["landing_date"]), log_table
            )
        journal.finish()


def _pending_days(feed: DataFrame, log_df: DataFrame) -> list[Row]:
    """Return the read and rejected row counts of each unlogged landing day, in ascending order."""
    daily_counts_df = feed.groupBy("landing_date").agg(
        F.count("*").alias("rows_read"),
        F.count(first_failed_rule(feed_rejection_rules())).alias("rejected"),
    )
    return sorted(
        collect_bounded(daily_counts_df.join(log_df, "landing_date", "left_anti"))
    )


def _load_days(
    feed: DataFrame, days: Sequence[Row], target: str, log_table: str, journal: Journal
) -> None:
    spark = feed.sparkSession
    target_df = prepare_target_table(spark, target, STATUS_HISTORY)
    batch = LoadBatch.following(target, target_df)
    bitmasks_df = materialize(
        _report_day_bitmasks(feed, [day.landing_date for day in days], target_df)
    )
    log_df = create_local_dataframe(
        spark, _build_log_entries(bitmasks_df, days, batch.mark), LOAD_LOG
    ).hint("rebalance")

    change = journal.begin(log_df, **asdict(batch))
    batch.append(
        bitmasks_df.filter("new_on > 0"), order_by=["new_on"], columns=REPORT_COLUMNS
    )
    append_rows(change.rows, log_table)
    journal.finish()


def _report_day_bitmasks(
    feed: DataFrame, dates: Sequence[date], target_df: DataFrame
) -> DataFrame:
    """Return one row per report with ``seen_on``, a bitmask of the ``dates`` on which it landed.

    ``new_on`` is the lowest set bit, or 0 if the report is already in the target.
    """
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    start = time_literal(dates[0])
    end = time_literal(f"{dates[-1]} {time.max}")
    landed_df = (
        clean_feed(feed.filter(F.col("landed_at").between(start, end)))
        .withColumn(
            "place",
            F.expr(f"int(array_position(array({date_literals}), landing_date))"),
        )
        .filter("place > 0")
        .selectExpr(*REPORT_COLUMNS, "shiftleft(1L, place - 1) AS day")
    )
    return (
        binarize_status(
            landed_df.unionByName(target_df.selectExpr(*REPORT_COLUMNS, "0L AS day"))
        )
        .groupBy(*REPORT_COLUMNS)
        .agg(F.bit_or("day").alias("seen_on"), F.min("day").alias("new_on"))
        .filter("seen_on > 0")
    )


def _build_log_entries(
    bitmasks_df: DataFrame, days: Sequence[Row], high_water_mark: int
) -> list[dict]:
    totals_df = (
        bitmasks_df.groupBy("seen_on", "new_on")
        .count()
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(days) - 1))))
        .filter("getbit(seen_on, place) = 1")
        .groupBy("place")
        .agg(F.sum("count"), F.expr("sum(count * getbit(new_on, place))"))
    )
    counts_by_day = {day_index: counts for day_index, *counts in totals_df.collect()}
    entries = []
    for day_index, day in enumerate(days):
        num_reports, num_appended = counts_by_day.get(day_index, (0, 0))
        entries.append(
            {
                **day.asDict(),
                "repeated": day.rows_read - day.rejected - num_reports,
                "already_loaded": num_reports - num_appended,
                "appended": num_appended,
                "first_id": high_water_mark + 1 if num_appended else None,
                "last_id": high_water_mark + num_appended if num_appended else None,
            }
        )
        high_water_mark += num_appended
    return entries
