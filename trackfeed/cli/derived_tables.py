"""Commands that read catalog tables and overwrite an ``output`` table: reports, audits, models."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackfeed import schemas
from trackfeed.feeds.exports import check_headers
from trackfeed.feeds.predictions import judge_polls
from trackfeed.feeds.status import prepare_sync_feed, recover_times, type_feed
from trackfeed.models import arrivals, causes, delays, statuses
from trackfeed.plans import (
    audits,
    estimates,
    maintenance,
    network,
    polls,
    publishing,
    reports,
    topics,
)
from trackfeed.sources.catalog import read_table
from trackfeed.sources.csv_files import read_csv_texts
from trackfeed.sources.files import store_folder
from trackfeed.sources.tables import overwrite_table


def make_derived_table_job(
    transform: Callable[[DataFrame], DataFrame], schema: StructType
) -> Callable:
    """Build a job that reads a table with ``schema``, applies ``transform`` and writes the result."""

    def job(spark: SparkSession, source: str, output: str) -> None:
        overwrite_table(transform(read_table(spark, source, schema)), output)

    job.__doc__ = inspect.getdoc(transform)
    return job


def profile_columns(
    spark: SparkSession, source: str, columns: list[str], output: str
) -> None:
    """Count the nulls, blanks, null tokens, quoted and distinct values of text columns."""
    overwrite_table(audits.profile_columns(read_table(spark, source), columns), output)


def audit_ids(
    spark: SparkSession, source: str, output: str, column: str = "record_id"
) -> None:
    """List gaps and duplicates in a table's ID column."""
    overwrite_table(audits.audit_ids(read_table(spark, source), column), output)


def unmatched_keys(
    spark: SparkSession, source: str, lookup: str, key: str, output: str
) -> None:
    """List the join keys for which a lookup join would drop or duplicate rows."""
    join_inputs = (read_table(spark, table) for table in (source, lookup))
    overwrite_table(audits.find_unmatched_keys(*join_inputs, key), output)


def reconcile(
    spark: SparkSession, source: str, extract: str, mirror: str, output: str
) -> None:
    """Reconcile the sync feed, a database extract and the mirror by day."""
    stored_dfs = (_read_stored_reports(spark, table) for table in (extract, mirror))
    overwrite_table(
        audits.reconcile(_read_timed_reports(spark, source), *stored_dfs), output
    )


def high_water_marks(
    spark: SparkSession, tables: list[str], output: str, column: str = "record_id"
) -> None:
    """Report whether each table exists, its row count and its maximum ID."""
    overwrite_table(
        maintenance.high_water_marks(spark, dict.fromkeys(tables, column)), output
    )


def check_exports(spark: SparkSession, input_folder: str, output: str) -> None:
    """Validate the header of each CSV export in the input folder."""
    overwrite_table(
        check_headers(read_csv_texts(spark, input_folder)).distinct(), output
    )


def shard_loads(
    spark: SparkSession, source: str, key: str, output: str, shards: int = 16
) -> None:
    """Show how a partition key would distribute a table's rows across a stream's shards."""
    overwrite_table(
        publishing.shard_distribution(read_table(spark, source).select(key), shards),
        output,
    )


def distinct_reports(
    spark: SparkSession, source: str, summary_folder: str, output: str
) -> None:
    """Store a sketch per line and landing date, and estimate distinct reports per line."""
    sketches = estimates.daily_report_sketches(
        read_table(spark, source, schemas.STATUS_FEED)
    )
    overwrite_table(
        estimates.estimate_distinct_reports(store_folder(sketches, summary_folder)),
        output,
    )


def screen_new_reports(
    spark: SparkSession, source: str, extract: str, summary_folder: str, output: str
) -> None:
    """Flag sync feed reports that are definitely absent from a database extract."""
    incoming = _read_timed_reports(spark, source)
    existing = _read_stored_reports(spark, extract)
    overwrite_table(
        estimates.screen_new_reports(incoming, existing, summary_folder), output
    )


def store_overlap(
    spark: SparkSession,
    source: str,
    extract: str,
    mirror: str,
    summary_folder: str,
    output: str,
) -> None:
    """Estimate how many reports the sync feed, a database extract and the mirror share."""
    stores = {
        "feed": _read_timed_reports(spark, source),
        "database": _read_stored_reports(spark, extract),
        "mirror": _read_stored_reports(spark, mirror),
    }
    sketches = store_folder(estimates.build_store_sketches(**stores), summary_folder)
    overwrite_table(estimates.estimate_store_overlap(sketches, list(stores)), output)


def unify_sources(
    spark: SparkSession, status_feed: str, sync_feed: str, output: str
) -> None:
    """Combine both status feeds into one typed, deduplicated table."""
    status_df = read_table(spark, status_feed, schemas.STATUS_FEED)
    sync_df = read_table(spark, sync_feed, schemas.SYNC_FEED)
    overwrite_table(reports.unify_sources(status_df, sync_df), output)


def attach_line_status(
    spark: SparkSession, source: str, status_feed: str, output: str
) -> None:
    """Enrich each arrival prediction with the last reported status of its line."""
    predictions = read_table(spark, source, schemas.ARRIVALS)
    feed = read_table(spark, status_feed, schemas.STATUS_FEED)
    overwrite_table(reports.with_line_status(predictions, feed), output)


def predict_next_delay(
    spark: SparkSession, source: str, cutoff: date, model_folder: str, output: str
) -> None:
    """Train on the sync feed to predict the probability that a route's next report is a delay."""
    run = delays.predict_next_delay(
        _read_timed_reports(spark, source), cutoff, model_folder
    )
    overwrite_table(run.predictions, output)


def impute_delay_minutes(
    spark: SparkSession, source: str, cutoff: date, model_folder: str, output: str
) -> None:
    """Train on the sync feed to impute a report's delay in minutes."""
    run = delays.impute_delay_minutes(
        _read_timed_reports(spark, source), cutoff, model_folder
    )
    overwrite_table(run.predictions, output)


def restore_statuses(
    spark: SparkSession,
    source: str,
    history: str,
    cutoff: date,
    model_folder: str,
    output: str,
) -> None:
    """Train on the sync feed to infer the detailed status of a stored 'Delay' from its reason."""
    history_df = read_table(spark, history, schemas.STATUS_HISTORY)
    run = statuses.restore_statuses(
        _read_timed_reports(spark, source), history_df, cutoff, model_folder
    )
    overwrite_table(run.predictions, output)


def correct_estimates(
    spark: SparkSession, source: str, cutoff: date, model_folder: str, output: str
) -> None:
    """Train on archived predictions to predict the remaining slip of an arrival estimate."""
    predictions = read_table(spark, source, schemas.ARRIVALS)
    run = arrivals.predict_arrival_slip(predictions, cutoff, model_folder)
    overwrite_table(run.predictions, output)


def _read_timed_reports(spark: SparkSession, sync_feed: str) -> DataFrame:
    return prepare_sync_feed(read_table(spark, sync_feed, schemas.SYNC_FEED))


def _read_stored_reports(spark: SparkSession, table: str) -> DataFrame:
    return read_table(spark, table, schemas.TIMED_REPORT)


DERIVED_TABLE_JOBS = {
    "type-feed": make_derived_table_job(type_feed, schemas.STATUS_FEED),
    "recover-times": make_derived_table_job(recover_times, schemas.SYNC_FEED),
    "daily-line-report": make_derived_table_job(
        reports.daily_line_report, schemas.STATUS_FEED
    ),
    "delay-episodes": make_derived_table_job(
        reports.delay_episodes, schemas.STATUS_FEED
    ),
    "validity-periods": make_derived_table_job(
        reports.validity_periods, schemas.TIMED_REPORT
    ),
    "unify-sources": unify_sources,
    "attach-line-status": attach_line_status,
    "platform-headways": make_derived_table_job(
        network.platform_headways, schemas.ARRIVALS
    ),
    "travel-times": make_derived_table_job(network.travel_times, schemas.ARRIVALS),
    "wait-quantiles": make_derived_table_job(
        estimates.wait_quantiles, schemas.ARRIVALS
    ),
    "frequent-reasons": make_derived_table_job(
        estimates.frequent_reasons, schemas.STATUS_FEED
    ),
    "distinct-reports": distinct_reports,
    "screen-new-reports": screen_new_reports,
    "store-overlap": store_overlap,
    "high-water-marks": high_water_marks,
    "check-exports": check_exports,
    "shard-loads": shard_loads,
    "validate-polls": make_derived_table_job(judge_polls, schemas.ARRIVAL_POLLS),
    "infer-poll-fields": make_derived_table_job(
        polls.infer_fields, schemas.ARRIVAL_POLLS
    ),
    "diff-snapshots": make_derived_table_job(
        polls.diff_snapshots, schemas.ARRIVAL_POLLS
    ),
    "compact-topic": make_derived_table_job(
        topics.compact_messages, schemas.TOPIC_MESSAGES
    ),
    "audit-topic": make_derived_table_job(
        topics.audit_delivery, schemas.TOPIC_MESSAGES
    ),
    "audit-loads": make_derived_table_job(audits.audit_loads, schemas.STATUS_HISTORY),
    "audit-ids": audit_ids,
    "feed-lateness": make_derived_table_job(audits.feed_lateness, schemas.STATUS_FEED),
    "link-resends": make_derived_table_job(audits.link_resends, schemas.STATUS_FEED),
    "profile-columns": profile_columns,
    "unmatched-keys": unmatched_keys,
    "reconcile": reconcile,
    "group-causes": make_derived_table_job(causes.group_causes, schemas.STATUS_FEED),
    "predict-next-delay": predict_next_delay,
    "impute-delay-minutes": impute_delay_minutes,
    "restore-statuses": restore_statuses,
    "correct-estimates": correct_estimates,
}
