"""Load the raw status feed into warehouse tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackfeed.feeds.status import (
    REPORT_COLUMNS,
    clean_feed,
    binarize_status,
    prune_to_report_times,
    split_feed,
)
from trackfeed.functions.times import parse_report_time, time_literal
from trackfeed.operators.cleaning import (
    drop_matching_values,
    require_not_null,
    strip_quotes,
)
from trackfeed.operators.ids import assign_sparse_ids, high_water_mark
from trackfeed.operators.narrowing import is_much_smaller
from trackfeed.operators.sets import except_distinct, except_all, find_new_rows
from trackfeed.plans.archive import open_archive
from trackfeed.schemas import (
    DATE,
    STATUS_FEED,
    STATUS_HISTORY,
    STATUS_REPORT,
    build_schema,
)
from trackfeed.session import run_concurrently
from trackfeed.sources.catalog import read_table, recover_partitions
from trackfeed.sources.files import store_folder, write_folder
from trackfeed.sources.layouts import SPARK, create_table
from trackfeed.sources.tables import (
    FILE_COLUMN,
    ID_COLUMN,
    LOAD_DATE_COLUMN,
    LoadBatch,
    append_rows,
    prepare_target_table,
    overwrite_table,
    get_table_journal,
)
from trackfeed.storage import materialize


def create_target(
    spark: SparkSession,
    target: str,
    table_format: str = SPARK,
    storage: str | None = None,
    partition_by: Sequence[str] = (),
) -> str | None:
    """Create the target table and return its table format, or None if it already exists.

    ``table_format`` is 'spark' or, if the session has a Hive catalog, 'hive'. ``storage`` is
    'text' or a file format. ``partition_by`` may include ``load_date``, the date a row was loaded,
    so that purges and rollbacks rewrite only the affected partitions.
    """
    if spark.catalog.tableExists(target):
        return None
    derived_columns = (
        {LOAD_DATE_COLUMN: DATE} if LOAD_DATE_COLUMN in partition_by else {}
    )
    schema = build_schema(*STATUS_HISTORY, **derived_columns)
    return create_table(spark, target, schema, partition_by, table_format, storage)


def incremental_load(
    spark: SparkSession,
    source: str,
    target: str,
    archive: str | None = None,
    table_format: str = SPARK,
    storage: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append source reports that are not yet in the target and return the written rows.

    New rows get sequential ids after the target's maximum id. Rows moved to ``archive`` still count
    for deduplication and id assignment. A missing target is created with :func:`create_target`.
    """
    create_target(spark, target, table_format, storage, partition_by)
    load = load_new_reports(
        read_table(spark, source, STATUS_REPORT), target, archive=archive
    )
    return load.stored_rows(spark, STATUS_HISTORY)


def load_new_reports(
    feed: DataFrame,
    target: str,
    previous_load: LoadBatch | None = None,
    archive: str | None = None,
    is_batch: bool = False,
) -> LoadBatch:
    """Like :func:`incremental_load`, but take the raw rows from a DataFrame.

    If ``previous_load`` is given, the maximum id is found without scanning older rows.
    """
    spark = feed.sparkSession
    archived_df = open_archive(spark, target, archive) if archive else None
    existing_df = prepare_target_table(spark, target, STATUS_HISTORY)
    if archived_df is not None:
        existing_df = existing_df.union(archived_df.select(*existing_df.columns))
    load = LoadBatch.following(
        target, existing_df, previous_load.mark if previous_load else None
    )
    load.append(find_new_reports(feed, existing_df, is_batch))
    return load


def find_new_reports(
    feed: DataFrame, existing_df: DataFrame, is_batch: bool = False
) -> DataFrame:
    """Return the distinct cleaned reports in ``feed`` that are not in ``existing_df``.

    Statuses are binarized on both sides before comparing. Otherwise a report stored as 'Delay'
    would look new each time the feed resent it as 'Halted'. For a streaming micro-batch, or any
    feed much smaller than the table, the scan is pruned to the feed's report dates.
    """
    reports = binarize_status(clean_feed(feed)).select(*REPORT_COLUMNS)
    if is_batch or is_much_smaller(feed, existing_df):
        existing_df = prune_to_report_times(existing_df, reports)
    return except_distinct(reports, binarize_status(existing_df))


def append_load(
    spark: SparkSession,
    database: str,
    source: str,
    target: str,
    table_format: str = SPARK,
    storage: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append source rows with a non-null route, stripping its quotes, and return the written rows.

    Ids are sparse, so the job runs in a single pass without a shuffle. A restart skips the rows the
    interrupted run already wrote and appends the rest with that run's load timestamp.
    """
    create_target(spark, f"{database}.{target}", table_format, storage, partition_by)
    feed = read_table(spark, f"{database}.{source}", STATUS_REPORT)
    rows = strip_quotes(require_not_null(feed, ["route"]), ["route"])
    with resumable_load(spark, f"{database}.{target}", "append") as (load, is_resumed):
        max_id = load.mark
        if is_resumed:
            remaining_df = except_all(rows, load.stored_rows(spark)).drop("absent")
            rows = materialize(remaining_df)
            max_id = high_water_mark(read_table(spark, load.table), ID_COLUMN)
        append_rows(load.stamp(assign_sparse_ids(rows, ID_COLUMN, max_id)), load.table)
    return load.stored_rows(spark, STATUS_HISTORY)


@contextmanager
def resumable_load(
    spark: SparkSession, target: str, job: str
) -> Iterator[tuple[LoadBatch, bool]]:
    """Yield the load batch for ``job`` and whether it already has rows in the target.

    An interrupted load is resumed if it wrote any rows; otherwise a new load is started.
    The load stays pending in the journal until the block exits without an error.
    """
    existing_df = prepare_target_table(spark, target, STATUS_HISTORY)
    journal = get_table_journal(spark, target, job)
    pending_run = journal.pending()
    if pending_run and LoadBatch(**pending_run.notes).has_rows(spark):
        yield LoadBatch(**pending_run.notes), True
    else:
        load = LoadBatch.following(target, existing_df)
        journal.begin(**asdict(load))
        yield load, False
    journal.finish()


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    invalid_times: DataFrame | Sequence[str],
    table_format: str = SPARK,
    storage: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the target with source rows that have a route and a time not in ``invalid_times``.

    New ids are sparse and exceed the old ones, so the job runs in a single pass without a shuffle.
    """
    create_target(spark, target, table_format, storage, partition_by)
    feed = require_not_null(
        read_table(spark, source, STATUS_REPORT), ["route", "timedetails"]
    )
    valid_df = drop_matching_values(feed, "timedetails", invalid_times)
    load = LoadBatch.following(
        target, prepare_target_table(spark, target, STATUS_HISTORY)
    )
    # Journal the high-water mark, since an interrupted overwrite has already truncated the target.
    journal = get_table_journal(spark, target, "refresh")
    pending_run = journal.pending()
    max_id = max(load.mark, pending_run.notes["mark"]) if pending_run else load.mark
    journal.begin(mark=max_id)
    written_df = overwrite_table(
        load.stamp(assign_sparse_ids(valid_df, ID_COLUMN, max_id)), target
    )
    journal.finish()
    return written_df


def append_by_day(feed: DataFrame, target: str) -> None:
    """Append cleaned rows, including late-arriving ones, to the partition for their report date.

    Rows have no load identifier, so the job first journals the existing files that could contain
    identical rows. A restart, with the same feed or one that has grown, treats rows in any other
    file as the interrupted run's output and appends the rest. After a successful run, the next call
    appends all of its rows without deduplicating.
    """
    spark = feed.sparkSession
    rows = clean_feed(feed).withColumn(
        "event_date", F.to_date(parse_report_time("timedetails"))
    )
    existing_df = prepare_target_table(spark, target, rows.schema, ["event_date"])
    journal = get_table_journal(spark, target, "by-day")
    if pending_run := journal.pending():
        recover_partitions(spark, target)
        recent_df = _landed_since(
            read_table(spark, target, rows.schema), pending_run.notes["since"]
        )
        written_df = find_new_rows(
            materialize(recent_df), pending_run.rows, [FILE_COLUMN]
        )
        rows = except_all(rows, written_df).drop("absent")
    else:
        since = feed.agg(F.min("landed_at").cast("string")).first()[0]
        journal.begin(
            _landed_since(existing_df, since).select(FILE_COLUMN).distinct(),
            since=since,
        )
    append_rows(rows, target, ["event_date"])
    journal.finish()


def _landed_since(df: DataFrame, since: str | None) -> DataFrame:
    """Drop rows that landed before ``since``, skipping older files, and add the input file name."""
    if since:
        df = df.filter(
            F.isnull("landed_at") | (F.col("landed_at") >= time_literal(since))
        )
    return df.withColumn(FILE_COLUMN, F.input_file_name())


def quarantine_rejects(
    spark: SparkSession, source: str, accepted_folder: str, rejected_folder: str
) -> DataFrame:
    """Write accepted and rejected raw rows separately; return the rejects with the failed rule."""
    accepted_df, rejected_df = split_feed(read_table(spark, source, STATUS_FEED))
    _, quarantined_df = run_concurrently(
        spark,
        lambda: write_folder(accepted_df, accepted_folder),
        lambda: store_folder(rejected_df, rejected_folder),
    )
    return quarantined_df
