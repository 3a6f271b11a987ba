"""Test queries on small inputs with manually computed expected results."""

from datetime import timedelta

from tests.odd_snapshot import write_snapshot
from tests.support import NOON, assert_same_rows, report
from trackfeed.queries.audits import audit_loads
from trackfeed.queries.rows import dedup_reports

LATER = NOON + timedelta(hours=1)


def test_dedup_keeps_first_cleaned_report_and_counts_occurrences(spark, tmp_path):
    feed = [
        (1, *report("A"), LATER),
        (3, *report("'A\""), NOON),
        (2, *report("A"), NOON),
        (4, *report("A", "Works"), LATER),
        (5, *report("a"), LATER),
        (6, *report(None), NOON),
        (7, *report("A", time="TimeDetails"), NOON),
    ]
    deduped_df = dedup_reports(spark, write_snapshot(tmp_path, status_feed=feed))
    assert_same_rows(deduped_df, [(*feed[2], 3), (*feed[3], 1), (*feed[4], 1)])


def test_audit_counts_data_quality_issues_per_load(spark, tmp_path):
    history = [
        (1, *report("A", "Delay"), NOON),
        (2, *report("B", "Good Service"), NOON),
        (3, *report("C", None), NOON),
        (10, *report("'A'", "Delay"), LATER),
        (11, *report("A", "Halted"), LATER),
        (12, *report("D", "Works"), LATER),
        (13, *report("D", "Delay"), LATER),
        (14, *report(None, "Delay"), LATER),
        (15, *report("E", "Delay", time=None), LATER),
        (16, *report("E", "Delay", time="  "), LATER),
        (19, *report("E", "Delay", time="timedetails"), LATER),
    ]
    audit_df = audit_loads(spark, write_snapshot(tmp_path, status_history=history))
    metric_columns = [
        "row_count",
        "first_id",
        "last_id",
        "junk",
        "quoted",
        "raw_statuses",
        "reloaded",
    ]
    assert_same_rows(
        audit_df.select("ingestion_timestamp", *metric_columns),
        [(NOON, 3, 1, 3, 0, 0, 0, 0), (LATER, 8, 10, 19, 4, 1, 2, 3)],
    )
