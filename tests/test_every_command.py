"""Smoke tests that run every CLI command against the edge-case dataset."""

import inspect
from contextlib import ExitStack

import pytest

from tests.support import run_command
from trackfeed.cli.endpoints import ARRIVALS_URL_SETTING
from trackfeed.cli.parser import JOBS
from trackfeed.session import using_settings
from trackfeed.sources.database import SETTINGS_PREFIX
from trackfeed.sources.files import write_folder

pytestmark = pytest.mark.slow

# The commands whose main input is not the raw status feed.
COMMANDS_BY_INPUT = {
    "sync_feed": """merge-current-status sync upsert-corrections restate-days recover-times
        reconcile predict-next-delay impute-delay-minutes restore-statuses stream-sync
        screen-new-reports store-overlap""",
    "db_status": "validity-periods",
    "status_history": "audit-loads audit-ids",
    "arrivals": """replay-arrivals attach-line-status platform-headways travel-times
        wait-quantiles correct-estimates stream-dedup-arrivals stream-arrival-board""",
    "arrival_polls": """load-polls validate-polls infer-poll-fields diff-snapshots
        stream-publish-polls stream-outage-alerts stream-poll-arrivals""",
    "arrival_topic": "compact-topic audit-topic stream-topic-to-table stream-publish-changes",
}
DATABASE_TABLES = dict.fromkeys(
    ("sync", "repair-mirror", "extract-table", "upsert-corrections", "stream-sync"),
    "db_status",
) | {"purge-database": "sync_feed"}
OUTPUT_TABLE_OPTIONS = (
    "target log_table dead_letters memory archive facts routes reasons".split()
)
SOURCE_OPTIONS = {
    "junk_table": "junk_literals",
    "lookup": "line_lookup",
    "lines": "line_lookup",
    "extract": "db_status",
    "history": "status_history",
    "tables": "status_history",
    "snapshot": "status_history",
    "status_feed": "status_feed",
    "sync_feed": "sync_feed",
}
PLAIN_OPTIONS = {
    "key": "line",
    "columns": "line",
    "column": "time_text",
    "since": "2025-01-01",
    "cutoff": "2025-01-13",
    "loaded_at": "2024-12-31T22:00",
    "input_format": "parquet",
}


def option_value(box, job, option):
    input_table = next(
        (table for table, jobs in COMMANDS_BY_INPUT.items() if job in jobs.split()),
        "status_feed",
    )

    def export_table(table, file_format="parquet"):
        write_folder(box.read(table), box.path(option), file_format)
        return box.path(option)

    overrides = {
        ("append-load", "database"): lambda: box.database,
        ("append-load", "source"): lambda: box.source_table(input_table).partition(".")[
            2
        ],
        ("append-load", "target"): lambda: "history",
        ("convert", "input_folder"): lambda: export_table(input_table),
        ("convert", "to"): lambda: "tsv",
        ("enrich-csv", "data"): lambda: export_table(input_table, "csv"),
        ("enrich-csv", "lookup"): lambda: export_table("line_lookup", "csv"),
    }
    if (job, option) in overrides:
        return overrides[job, option]()
    if option == "source" or option in SOURCE_OPTIONS:
        return box.source_table(SOURCE_OPTIONS.get(option, input_table))
    if option == "landing" or (option, input_table) == ("topic", "arrival_topic"):
        return export_table(input_table)
    if option in ("table", "mirror"):
        return box.target_table(
            "status_history" if option == "table" else "mirror_status"
        )
    if option == "input_folder":
        return box.csv_folder()
    is_output_table = option == "output" and not job.startswith("stream-")
    if is_output_table or option in OUTPUT_TABLE_OPTIONS:
        return box.table(option)
    return PLAIN_OPTIONS.get(option) or box.path(option)


@pytest.mark.parametrize("job", JOBS)
def test_command_runs(spark, box, job):
    parameters = list(inspect.signature(JOBS[job]).parameters.values())[1:]
    options = {
        p.name: option_value(box, job, p.name)
        for p in parameters
        if p.default is p.empty
    }
    if job.startswith("stream-"):
        options["interval"] = "once"
    settings = {ARRIVALS_URL_SETTING: "file:///nowhere/{line}"}
    with ExitStack() as stack:
        if job in DATABASE_TABLES:
            table = stack.enter_context(
                box.database_table(box.read(DATABASE_TABLES[job]))
            )
            options["table"], settings[f"{SETTINGS_PREFIX}url"] = (
                table.name,
                table.database.url,
            )
        with using_settings(spark, settings):
            run_command(spark, job, **options)
