"""Load the feed into a star schema: a fact table with route and reason dimensions.

Each step appends only missing rows, and dimensions are loaded first. Rerunning an interrupted load
therefore completes it, and facts never reference a missing dimension key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackfeed.feeds.status import REPORT_COLUMNS, clean_feed, prune_to_report_times
from trackfeed.operators.joins import lookup_join
from trackfeed.operators.sets import except_distinct
from trackfeed.schemas import REASON_DIMENSION, REPORT_FACTS, ROUTE_DIMENSION
from trackfeed.sources.catalog import read_table
from trackfeed.sources.tables import (
    append_with_sequential_ids,
    append_rows,
    prepare_target_table,
)
from trackfeed.storage import materialize


def load_star_schema(
    feed: DataFrame, fact_table: str, route_table: str, reason_table: str
) -> None:
    """Append new reports to ``fact_table``, replacing line, route and reason with surrogate keys.

    New dimension members get sequential keys after the current maximum, ordered by value so that
    the keys are deterministic. Null is treated as a regular member.
    """
    reports = materialize(clean_feed(feed).select(*REPORT_COLUMNS).distinct())
    fact_df = reports
    for table, schema in (
        (route_table, ROUTE_DIMENSION),
        (reason_table, REASON_DIMENSION),
    ):
        dimension_df = _extend_dimension(table, schema, reports)
        fact_df = lookup_join(fact_df, dimension_df, schema.names[1:], nulls_match=True)
    existing_df = prune_to_report_times(
        prepare_target_table(feed.sparkSession, fact_table, REPORT_FACTS), reports
    )
    append_rows(
        except_distinct(fact_df.select(*REPORT_FACTS.names), existing_df), fact_table
    )


def read_star_schema(
    spark: SparkSession, fact_table: str, route_table: str, reason_table: str
) -> DataFrame:
    """Join the fact table to both dimensions and return the surrogate keys and report columns."""
    df = read_table(spark, fact_table)
    for table, join_key in ((route_table, "route_key"), (reason_table, "reason_key")):
        df = lookup_join(df, read_table(spark, table), [join_key])
    return df.select("route_key", "reason_key", *REPORT_COLUMNS)


def _extend_dimension(table: str, schema: StructType, reports: DataFrame) -> DataFrame:
    """Append new members from ``reports`` and return the dimension. Its first column is the key."""
    key_column, *value_columns = schema.names
    existing_df = prepare_target_table(reports.sparkSession, table, schema)
    append_with_sequential_ids(
        except_distinct(reports.select(*value_columns), existing_df),
        table,
        key_column,
        order_by=value_columns,
    )
    return read_table(reports.sparkSession, table)
