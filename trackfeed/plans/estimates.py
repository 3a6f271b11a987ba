"""Low-cost, sketch-based estimates for queries that do not need exact results."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.feeds.status import REPORT_COLUMNS, TIMED_COLUMNS
from trackfeed.functions.text import NULL_TOKENS, unquoted
from trackfeed.operators.cleaning import require_not_null
from trackfeed.operators.sets import union_with_label
from trackfeed.operators.sketches import (
    build_bloom_filter,
    row_hash,
    probe_bloom_filter,
    aggregate_sketches,
)
from trackfeed.sources.files import store_folder

# 2**14 registers or hashes give a standard error below 1%.
SKETCH_LOG_SIZE = 14
# A quantile sketch of this size has a rank error of at most about 0.1%.
QUANTILE_SKETCH_SIZE = 4096
WAIT_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_report_sketches(feed: DataFrame) -> DataFrame:
    """Return the row count and a HyperLogLog sketch of raw reports per line and landing day."""
    return feed.groupBy("line", F.to_date("landed_at").alias("landing_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(row_hash(REPORT_COLUMNS), SKETCH_LOG_SIZE).alias("sketch"),
    )


def estimate_distinct_reports(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct reports per line by merging :func:`daily_report_sketches` over any days."""
    return sketches_df.groupBy("line").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_reports"),
    )


def wait_quantiles(
    arrivals: DataFrame, quantiles: Mapping[str, float] = WAIT_QUANTILES
) -> DataFrame:
    """Return the count and approximate quantiles of non-negative predicted wait times per line."""
    build_agg = F.kll_sketch_agg_bigint("time_to_station", QUANTILE_SKETCH_SIZE)
    merge_agg = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    sketches_df = aggregate_sketches(
        arrivals.filter("time_to_station >= 0"), ["line_name"], build_agg, merge_agg
    )
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)).alias(name)
        for name, rank in quantiles.items()
    )
    return sketches_df.select(
        "line_name", F.kll_sketch_get_n_bigint("sketch").alias("n"), *estimates
    )


def frequent_reasons(
    feed: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return all reasons with a frequency of at least ``share``, none below ``share - 2 * error``.

    Counts are accurate to within ``error`` times the total row count. Only sketches are shuffled,
    regardless of the number of distinct reasons.
    """
    max_items = math.ceil(4 / error)
    # Group by a constant so an empty feed yields no rows; an ungrouped merge would fail on it.
    reasons_df = feed.select(
        unquoted("reason").alias("reason"), F.lit("all").alias("scope")
    )
    reasons_df = reasons_df.filter(~F.col("reason").isin("", *NULL_TOKENS))
    sketch_df = aggregate_sketches(
        reasons_df,
        ["scope"],
        F.expr(
            f"struct(approx_top_k_accumulate(reason, {max_items}) AS top, count(*) AS total)"
        ),
        F.expr(
            f"struct(approx_top_k_combine(sketch.top, {max_items}) AS top,"
            " sum(sketch.total) AS total)"
        ),
    )
    return (
        sketch_df.selectExpr(
            "sketch.total", f"inline(approx_top_k_estimate(sketch.top, {max_items}))"
        )
        .filter(F.col("count") >= (share - error) * F.col("total"))
        .selectExpr("item AS reason", "count AS estimated_rows")
    )


def screen_new_reports(
    reports_df: DataFrame, target_df: DataFrame, bloom_folder: str
) -> DataFrame:
    """Flag each distinct timestamped report with ``maybe_loaded``; false means definitely new.

    Lookups use only a Bloom filter built from ``target_df`` and written to ``bloom_folder``.
    """
    bloom_df = build_bloom_filter(
        require_not_null(target_df, ["event_time"]), TIMED_COLUMNS
    )
    incoming_df = require_not_null(reports_df, ["event_time"]).distinct()
    return probe_bloom_filter(
        incoming_df, store_folder(bloom_df, bloom_folder), TIMED_COLUMNS, "maybe_loaded"
    )


def build_store_sketches(**stores: DataFrame) -> DataFrame:
    """Build one theta sketch of the timestamped reports in each named ``store``."""
    return aggregate_sketches(
        require_not_null(union_with_label("store", **stores), ["event_time"]),
        ["store"],
        F.theta_sketch_agg(row_hash(TIMED_COLUMNS), SKETCH_LOG_SIZE),
        F.theta_union_agg("sketch", SKETCH_LOG_SIZE),
    )


def estimate_store_overlap(sketches_df: DataFrame, stores: Sequence[str]) -> DataFrame:
    """Estimate sizes and overlap for each pair of ``stores`` from :func:`build_store_sketches`."""
    pivoted_df = sketches_df.agg(
        *(
            F.theta_union_agg(
                F.when(F.col("store") == name, F.col("sketch")), SKETCH_LOG_SIZE
            ).alias(name)
            for name in stores
        )
    )

    def compare(left: str, right: str) -> Column:
        sizes = F.theta_sketch_estimate(left), F.theta_sketch_estimate(right)
        overlap = F.theta_sketch_estimate(F.theta_intersection(left, right))
        return F.struct(
            F.lit(left).alias("left_store"),
            F.lit(right).alias("right_store"),
            sizes[0].alias("left_rows"),
            sizes[1].alias("right_rows"),
            F.least(overlap, *sizes).alias("shared_rows"),
        )

    return pivoted_df.select(
        F.inline(F.array(*(compare(*pair) for pair in combinations(stores, 2))))
    )
