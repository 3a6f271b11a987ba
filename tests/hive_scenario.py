"""Hive table job tests, run in a separate process because a session cannot change its catalog."""

from datetime import date
from pathlib import Path

from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.support import (
    NOON,
    assert_same_rows,
    make_special_character_history,
    create_df,
    report,
)
from trackfeed.plans import loads, maintenance
from trackfeed.schemas import STATUS_HISTORY, SYNC_FEED
from trackfeed.session import build_session
from trackfeed.sources.catalog import read_table, get_table_detail
from trackfeed.sources.tables import append_rows

DETAILS_SCHEMA = (
    "line string, status string, reason string, delay_time string, route string"
)
FEED_LINES = """timedetails,line,status,reason,delay_time,route,id
"01/01/2025 12:00",Red,Halted,,5,'A',1
01/01/2025 12:00,Red,Works,,5,A,2
02/01/2025 12:00,Red,Good Service,,0,B,3
"""


def load_text_table_into_orc(spark, base_dir):
    (base_dir / "feed").mkdir()
    (base_dir / "feed" / "landed.txt").write_text(FEED_LINES)
    spark.sql(
        f"CREATE EXTERNAL TABLE feed (timedetails string, {DETAILS_SCHEMA}, id int)"
        f" ROW FORMAT DELIMITED FIELDS TERMINATED BY ',' LOCATION '{base_dir}/feed'"
    )
    spark.sql(
        f"CREATE TABLE history (record_id bigint, timedetails string, {DETAILS_SCHEMA},"
        " ingestion_timestamp timestamp) STORED AS ORC"
    )
    loaded_df = loads.incremental_load(spark, "feed", "history")
    assert_same_rows(
        loaded_df.select("route", "status"), [("A", "Delay"), ("B", "Good Service")]
    )
    assert loads.incremental_load(spark, "feed", "history").isEmpty()
    assert loads.append_load(spark, "default", "feed", "history").count() == 4
    assert maintenance.purge_junk(spark, "history").count() == 5
    assert loads.full_refresh(spark, "feed", "history", ["timedetails"]).count() == 3
    assert loads.incremental_load(spark, "feed", "created").count() == 2


def change_partitioned_text_table(spark):
    spark.sql(
        f"CREATE TABLE by_day (event_time timestamp, {DETAILS_SCHEMA})"
        " PARTITIONED BY (event_date date) STORED AS TEXTFILE"
    )
    for rows in (
        [report("old"), report(None, time="02/01/2025 12:00")],
        [report("new")],
    ):
        create_df(spark, rows, SYNC_FEED).createOrReplaceTempView("sync_feed")
        restated_df = maintenance.restate_days(
            spark, "sync_feed", "by_day", date(2025, 1, 1)
        )
    assert_same_rows(restated_df.select("route"), [("new",), (None,)])
    maintenance.purge_junk(spark, "by_day", column="route")
    assert_same_rows(read_table(spark, "by_day").select("event_date"), [(NOON.date(),)])


def create_hive_targets(spark):
    rows = make_special_character_history()
    for storage, partition_by in {"text": [], "orc": ["load_date"]}.items():
        assert (
            loads.create_target(spark, f"as_{storage}", "hive", storage, partition_by)
            == "hive"
        )
        assert get_table_detail(spark, f"as_{storage}", "Provider") == "hive"
        append_rows(create_df(spark, rows, STATUS_HISTORY), f"as_{storage}")
        assert_same_rows(read_table(spark, f"as_{storage}", STATUS_HISTORY), rows)
    assert maintenance.roll_back_load(spark, "as_orc", rows[0][-1]).isEmpty()
    table_options = {
        "table_format": "hive",
        "storage": "orc",
        "partition_by": ["load_date"],
    }
    assert (
        loads.incremental_load(spark, "feed", "by_load", **table_options).count() == 2
    )
    assert get_table_detail(spark, "by_load", "Provider") == "hive"


if __name__ == "__main__":
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(Path.cwd() / "checkpoints"),
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.ui.enabled": "false",
    }
    with build_session(master="local[2]", hive=True, settings=settings) as session:
        load_text_table_into_orc(session, Path.cwd())
        change_partitioned_text_table(session)
        create_hive_targets(session)
