"""Check physical plans for scalability: shuffles, filter pushdown, broadcasts and skew."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    assert_same_rows,
    make_feed_row,
    create_df,
    get_physical_plan,
    report,
    create_catalog_table,
    collect_tuples,
)
from trackfeed.feeds.exports import check_headers, read_raw_records
from trackfeed.operators import dedup, joins, partitioning, sets
from trackfeed.operators.partitioning import ensure_parallelism
from trackfeed.plans import loads
from trackfeed.plans import reports as report_plans
from trackfeed.queries import audits, estimates, polls, publishing, reports, rows
from trackfeed.schemas import STATUS_FEED, STATUS_HISTORY
from trackfeed.session import using_settings
from trackfeed.sources.tables import was_loaded_at

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        rows.dedup_keep_latest,
        rows.new_rows_null_rules,
        rows.difference_with_repeats,
        rows.assign_ordered_ids,
        audits.profile_feed_columns,
        audits.audit_loads,
        audits.reconcile_stores,
        estimates.approx_wait_quantiles,
        polls.infer_arrival_schema,
        polls.diff_snapshots,
        publishing.audit_topic_delivery,
        reports.delay_episodes,
        reports.arrivals_with_line_status,
        reports.platform_headways,
    ],
    ids=lambda query: query.__name__,
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    for operator in ("SinglePartition", "Cartesian", "NestedLoop", "Python"):
        assert operator not in plan


def test_find_new_reports_shuffles_once_and_pushes_down_filters(box):
    plan = get_physical_plan(
        loads.find_new_reports(box.read("status_feed"), box.read("status_history"))
    )
    assert plan.count("Exchange") == 1
    assert "IsNotNull(route)" in plan
    assert "landed_at" not in plan and "record_id" not in plan


def test_small_feed_pushes_timestamp_filter_down_to_target_scan(spark, box):
    history = [
        (n, *report("old", time=f"01/01/2025 12:{n:02}"), NOON) for n in range(60)
    ]
    feed_df = create_df(
        spark,
        [make_feed_row("old", time="'01/01/2025 12:07'"), make_feed_row("new")],
        STATUS_FEED,
    )
    target_table = create_catalog_table(box, "history", history, STATUS_HISTORY)
    new_df = loads.find_new_reports(feed_df, spark.table(target_table))
    assert re.search(r"PushedFilters: \[.*\bIn\(timedetails", get_physical_plan(new_df))
    assert collect_tuples(new_df) == [report("new", "Delay")]


def test_batch_with_many_timestamps_pushes_down_date_prefixes(spark, box):
    times = [f"{NOON + timedelta(minutes=n):%d/%m/%Y %H:%M}" for n in range(5000)] + [
        "soon"
    ]
    feed_df = create_df(
        spark, [make_feed_row("A", time=time) for time in times], STATUS_FEED
    )
    history = [
        (1, *report("A", time=time), NOON) for time in (*times[-2:], "09/01/2025 12:00")
    ]
    target_table = create_catalog_table(box, "history", history, STATUS_HISTORY)
    with using_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        new_df = loads.find_new_reports(
            feed_df, spark.table(target_table), is_batch=True
        )
        pushed_prefixes = set(
            re.findall(
                r"StringStartsWith\(timedetails,(.*?)\)", get_physical_plan(new_df)
            )
        )
    assert pushed_prefixes == {time[:10] for time in times} and new_df.count() == 4999


def test_ingestion_timestamp_filter_is_pushed_down(box):
    plan = get_physical_plan(box.read("status_history").filter(was_loaded_at(NOON)))
    assert "GreaterThanOrEqual(ingestion_timestamp" in plan


def test_filters_do_not_reparse_csv_text(box):
    files_df = box.read("csv_exports")
    records_df = read_raw_records(files_df).filter("has_all_columns")
    rejected_df = check_headers(files_df).filter("missing_columns <> ''")
    assert get_physical_plan(records_df).count("regexp_extract_all(csv_text") == 1
    assert "csv_text" not in next(
        line for line in get_physical_plan(rejected_df).split("\n") if "Filter" in line
    )


def test_daily_report_has_no_window_or_join(box):
    plan = get_physical_plan(report_plans.daily_line_report(box.read("status_feed")))
    assert "Window" not in plan and "Join" not in plan


def test_date_filter_prunes_partitions(spark, box):
    loads.append_by_day(box.read("status_feed"), box.table("by_day"))
    day_df = spark.table(box.table("by_day")).filter(
        F.col("event_date") == date(2025, 1, 1)
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_physical_plan(day_df)


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    with using_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "Broadcast" in get_physical_plan(
            joins.lookup_join(df, lookup_df, ["id"])
        )
        shuffled_df = joins.lookup_join(df, lookup_df, ["id"], max_bytes=1000)
        assert (
            "Broadcast" not in get_physical_plan(shuffled_df)
            and shuffled_df.count() == 100
        )


def test_aqe_splits_skewed_key_in_join_with_aggregate(spark):
    source_df = spark.range(0, 240_000, 1, 16).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "rand() x"
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with using_settings(spark, NO_AUTOMATIC_BROADCAST | skew_settings):
        new_df = joins.join_on(
            source_df, spark.range(1000).toDF("key").distinct(), ["key"], "left_anti"
        )
        partition_stats_df = new_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(key < 0)"), F.max("x")
        )
        hot_key_counts = [count for _, count, _ in collect_tuples(partition_stats_df)]
    assert sum(hot_key_counts) == 80_000 and max(hot_key_counts) < 25_000


def test_duplicate_rows_are_distributed_across_partitions_without_aqe(spark):
    source_df = spark.range(0, 90_000, 1, 64).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    with using_settings(
        spark, NO_AUTOMATIC_BROADCAST | {"spark.sql.adaptive.enabled": "false"}
    ):
        new_df = sets.find_new_rows(source_df, spark.range(1000).toDF("key"), ["key"])
        partition_stats_df = new_df.groupBy(F.spark_partition_id()).agg(
            F.expr("count_if(key < 0)")
        )
        hot_key_counts = [count for _, count in collect_tuples(partition_stats_df)]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) < 12_000


def test_ensure_parallelism_repartitions_only_underpartitioned_input(spark):
    df = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df
    assert (
        2 * ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions()
        >= df.rdd.getNumPartitions()
    )


@pytest.mark.parametrize(
    "keep, pick", [(dedup.keep_last, max), (dedup.keep_first, min)]
)
@pytest.mark.parametrize("key", ["id DIV 2", "if(id % 3 = 0, NULL, id DIV 2)"])
def test_dedup_repartitions_large_input_before_sorting(
    spark, monkeypatch, keep, pick, key
):
    monkeypatch.setattr(dedup, "SMALL_INPUT_BYTES", 0)
    for module in (dedup, partitioning):
        monkeypatch.setattr(module, "TASK_ROWS", 100)
    versions_df = spark.range(0, 2000, 1, 1).selectExpr(
        f"{key} AS key", "id % 7 AS version", "id"
    )
    deduped_df = keep(versions_df, ["key"], ["version"], "size")
    assert "Sort" not in get_physical_plan(deduped_df).rpartition("Exchange")[-1]
    assert deduped_df.rdd.getNumPartitions() >= 20
    rows_by_key = {}
    for row in collect_tuples(versions_df):
        rows_by_key.setdefault(row[0], []).append(row)
    assert_same_rows(
        deduped_df, [(*pick(group), len(group)) for group in rows_by_key.values()]
    )
