"""DuckDB SQL fragments that implement the feed rules, used to build the ``*_SQL`` constants."""

DETAIL_COLUMNS = "line, status, reason, delay_time, route"
REPORT = f"timedetails, {DETAIL_COLUMNS}"
TIMED_REPORT_COLUMNS = f"event_time, {DETAIL_COLUMNS}"


def strip_quotes_sql(column: str) -> str:
    """Return SQL that strips leading and trailing quotes from a column."""
    return f"""regexp_replace({column}, '^[''"]+|[''"]+$', '', 'g')"""


def parse_report_time_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` strictly as dd/MM/yyyy HH:mm, yielding null on failure."""
    pattern = r"\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '%/0000 %'"
        f" THEN try_strptime({expr}, '%d/%m/%Y %H:%M') END"
    )


def null_safe_equal_sql(columns: str, left_alias: str, right_alias: str) -> str:
    """Return a null-safe join condition for two table aliases on comma-separated columns."""
    names = columns.split(", ")
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in names
    )


def nullify_tokens_sql(columns: str) -> str:
    """Return a select list that replaces 'N/A' and 'NaN' with null in comma-separated columns."""
    names = columns.split(", ")
    return ", ".join(
        f"nullif(nullif({name}, 'N/A'), 'NaN') AS {name}" for name in names
    )


UNQUOTED_COLUMNS_SQL = ", ".join(
    f"{strip_quotes_sql(name)} AS {name}"
    for name in REPORT.split(", ")
    if name != "line"
)
RECODED_STATUS_SQL = (
    "CASE WHEN status <> 'Good Service' THEN 'Delay' ELSE status END AS status"
)
DELAY_MINUTES_SQL = (
    "CASE WHEN regexp_full_match(delay_time, '[0-9]{1,9}') THEN delay_time::INT END"
)

CLEAN_FEED = f"""(
    SELECT * FROM (SELECT * REPLACE ({UNQUOTED_COLUMNS_SQL}) FROM status_feed)
    WHERE route IS NOT NULL AND NOT regexp_full_match(timedetails, ' *')
        AND NOT contains(lower(timedetails), 'timedetails')
)"""

TIMED_FEED = f"""(
    SELECT * FROM (SELECT *, {parse_report_time_sql("timedetails")} AS event_time FROM {CLEAN_FEED})
    WHERE event_time IS NOT NULL
)"""

TYPED_FEED = f"""(
    SELECT *, {parse_report_time_sql("timedetails")} AS event_time
    FROM (
        SELECT id, {nullify_tokens_sql(REPORT)}
        FROM (SELECT * REPLACE ({UNQUOTED_COLUMNS_SQL}) FROM status_feed)
    )
)"""

PREPARED_SYNC_FEED = f"""(
    SELECT {parse_report_time_sql("time_text")} AS event_time, {nullify_tokens_sql(DETAIL_COLUMNS)}
    FROM sync_feed
)"""
