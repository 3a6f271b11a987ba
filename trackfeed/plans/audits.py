"""Read-only data quality checks on feeds and stores. Each returns its findings as a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.feeds.status import (
    DELAY,
    GOOD_SERVICE,
    QUOTED_COLUMNS,
    REPORT_COLUMNS,
    TIMED_COLUMNS,
    clean_feed,
    binarize_status,
    feed_rejection_rules,
    with_event_time,
)
from trackfeed.functions.text import NULL_TOKENS, is_blank, unquoted
from trackfeed.functions.times import seconds_between
from trackfeed.operators.cleaning import (
    first_failed_rule,
    nullify_tokens,
    require_not_null,
    strip_quotes,
)
from trackfeed.operators.graphs import connected_components
from trackfeed.operators.joins import salted_join
from trackfeed.operators.sequences import find_id_gaps
from trackfeed.operators.sets import count_by_source

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile string columns: null, blank, null-token, quoted and distinct counts, and max length.

    All columns are profiled in one scan, and each check runs once per distinct value.
    """
    value = F.col("value")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    zero_counts_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(columns))).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            count_where(value.isNull()).alias("nulls"),
            count_where(is_blank(value)).alias("blanks"),
            count_where(value.isin(*NULL_TOKENS)).alias("tokens"),
            count_where(unquoted(value) != value).alias("quoted"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Count rows per event date that landed early, within an hour, within a day or later."""
    lag = F.col("lag")
    return (
        with_event_time(strip_quotes(feed, ["timedetails"]))
        .withColumn(
            "lag", F.floor(seconds_between("event_time", "landed_at")).cast("long")
        )
        .filter("event_time IS NOT NULL")
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(lag < 0).alias("early"),
            F.count_if(lag.between(0, _SECONDS_PER_HOUR)).alias("within_hour"),
            F.count_if(lag.between(_SECONDS_PER_HOUR + 1, _SECONDS_PER_DAY)).alias(
                "within_day"
            ),
            F.count_if(lag > _SECONDS_PER_DAY).alias("later"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def find_unmatched_keys(
    feed: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Find keys that would drop or duplicate rows in a lookup join, plus unused lookup keys."""
    problem = (
        F.when(F.isnull(join_key), "no_key")
        .when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("feed_rows") == 0, "unused")
        .when(F.col("lookup_rows") > 1, "repeated")
    )
    feed, lookup_df = (nullify_tokens(df, [join_key], [""]) for df in (feed, lookup_df))
    counts_df = count_by_source([join_key], feed_rows=feed, lookup_rows=lookup_df)
    return counts_df.withColumn("problem", problem).filter("problem IS NOT NULL")


def audit_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per missing id range ('gap') and per duplicate id ('reused')."""
    reused_df = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(id_col).alias("first_id"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter("row_count > 1")
        .selectExpr(
            "'reused' AS kind", "first_id", "first_id AS last_id", "* EXCEPT (first_id)"
        )
    )
    gaps_df = find_id_gaps(
        require_not_null(df, [id_col]).select(id_col).distinct(), id_col
    )
    return reused_df.unionByName(
        gaps_df.selectExpr(
            "'gap' AS kind", "*", "0L AS row_count", "0L AS distinct_rows"
        )
    )


def audit_loads(history: DataFrame) -> DataFrame:
    """Summarize the id range and data quality violations of each load into a status table.

    ``junk`` rows fail a cleaning rule, ``quoted`` rows have leftover quotes, ``raw_statuses`` were
    not recoded, and ``reloaded`` rows duplicate a report from the same or an earlier load.
    """
    has_quotes = F.greatest(*(unquoted(name) != F.col(name) for name in QUOTED_COLUMNS))
    loads_df = history.groupBy("ingestion_timestamp").agg(
        F.count("*").alias("row_count"),
        F.min("record_id").alias("first_id"),
        F.max("record_id").alias("last_id"),
        F.count(first_failed_rule(feed_rejection_rules())).alias("junk"),
        F.count_if(has_quotes).alias("quoted"),
        F.count_if(~F.col("status").isin(GOOD_SERVICE, DELAY)).alias("raw_statuses"),
    )
    new_counts_df = (
        binarize_status(strip_quotes(history, QUOTED_COLUMNS))
        .groupBy(*REPORT_COLUMNS)
        .agg(F.min("ingestion_timestamp").alias("ingestion_timestamp"))
        .groupBy("ingestion_timestamp")
        .agg(F.count("*").alias("new_reports"))
    )
    return loads_df.join(new_counts_df, "ingestion_timestamp", "left").select(
        *loads_df.columns, F.expr("row_count - coalesce(new_reports, 0) AS reloaded")
    )


def reconcile(
    feed: DataFrame, database_df: DataFrame, mirror_df: DataFrame
) -> DataFrame:
    """Count each store's distinct rows and the feed/db and db/mirror mismatches per event date."""
    conditions = {
        "feed_rows": "feed > 0",
        "db_rows": "db > 0",
        "mirror_rows": "mirror > 0",
        "missing_in_db": "feed > 0 AND db = 0",
        "only_in_db": "db > 0 AND feed = 0",
        "missing_in_mirror": "db > 0 AND mirror = 0",
        "only_in_mirror": "mirror > 0 AND db = 0",
    }
    total_mismatches = "missing_in_db + only_in_db + missing_in_mirror + only_in_mirror"
    return (
        count_by_source(TIMED_COLUMNS, feed=feed, db=database_df, mirror=mirror_df)
        .groupBy(F.to_date("event_time").alias("event_date"))
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
        .withColumn("in_sync", F.expr(f"{total_mismatches} = 0"))
    )


def link_resends(feed: DataFrame) -> DataFrame:
    """Assign ``group_id`` and ``group_size`` to source ids linked transitively by duplicate reports.

    Each id is linked only to its report's minimum id, which avoids generating all pairs.
    """
    reports_df = require_not_null(clean_feed(feed), ["id"]).select(
        "id", *REPORT_COLUMNS
    )
    resent_df = (
        reports_df.groupBy(*REPORT_COLUMNS)
        .agg(F.min("id").alias("least_id"), F.max("id").alias("greatest_id"))
        .filter("least_id < greatest_id")
    )
    edges_df = salted_join(
        reports_df, resent_df, REPORT_COLUMNS, nulls_match=True
    ).select("id", "least_id")
    components_df = connected_components(edges_df).toDF("id", "group_id")
    sizes_df = components_df.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    groups_df = (
        reports_df.selectExpr("id", "id AS group_id")
        .unionByName(components_df)
        .groupBy("id")
        .agg(F.min("group_id").alias("group_id"))
    )
    joined_df = salted_join(
        groups_df, sizes_df, ["group_id"], "left", counted_on=components_df
    )
    return joined_df.fillna({"group_size": 1})
