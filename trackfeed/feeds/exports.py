"""Parse CSV exports of status records, where each input row holds one file's ``csv_text``.

Each file is parsed using its own header, since exporters reorder, add, drop and rename columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.columns import with_pushdown_barrier
from trackfeed.functions.csv import csv_fields, csv_header, csv_records

# Export column names in their usual order; the first five make up a published record.
EXPORT_COLUMNS = (
    "Record_id",
    "TimeDetails",
    "Line",
    "Status",
    "Reason",
    "Delay_Time",
    "Route",
)
PUBLISHED_COLUMNS = EXPORT_COLUMNS[:5]


def read_raw_records(
    files: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Return one row per data record, with ``columns`` renamed to lowercase.

    Empty fields are empty strings; missing columns and fields are null. Other input columns are
    passed through. Adds ``record_no``, ``shape`` ('short', 'ok' or 'long', comparing the field
    count with the header) and ``has_all_columns``.
    """
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    header_indices = [
        F.array_position("_header", name).cast("int") - 1 for name in columns
    ]
    field_count_diff = F.size("_fields") - F.col("_width")
    return (
        files.select(*passthrough_columns, csv_records("csv_text").alias("_records"))
        .withColumn("_header", with_pushdown_barrier(csv_fields(F.get("_records", 0))))
        .select(
            "*",
            F.array(*header_indices).alias("_places"),
            F.size("_header").alias("_width"),
        )
        .selectExpr(
            *passthrough_columns,
            "_places",
            "_width",
            "posexplode(slice(_records, 2, size(_records))) AS (_index, _record)",
        )
        .withColumn("_fields", csv_fields("_record"))
        .select(
            *passthrough_columns,
            F.expr("_index + 1L AS record_no"),
            *(
                F.expr(f"get(_fields, _places[{index}])").alias(name.lower())
                for index, name in enumerate(columns)
            ),
            F.when(field_count_diff < 0, "short")
            .when(field_count_diff > 0, "long")
            .otherwise("ok")
            .alias("shape"),
            F.expr("array_min(_places) >= 0 AS has_all_columns"),
        )
    )


def read_records(
    files: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Like :func:`read_raw_records`, but set empty fields to null and drop ``has_all_columns``."""
    records = read_raw_records(files, columns).drop("has_all_columns")
    names = [name.lower() for name in columns]
    return records.withColumns({name: F.nullif(name, F.lit("")) for name in names})


def read_uniform_records(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse files that share the header ``column_names`` into one string column per name.

    Names are compared case-insensitively, and an empty name is treated as ``_c<index>``. A header
    mismatch fails the read rather than loading values into the wrong columns.
    """
    header = F.transform(
        csv_fields(F.get("_records", 0)),
        lambda name, i: F.when(name != "", F.lower(name)).otherwise(
            F.concat(F.lit("_c"), i)
        ),
    )
    header_matches = header == F.transform(F.lit(list(column_names)), F.lower)
    header_error = F.raise_error(
        F.concat("file_name", F.lit(f" does not have the header {column_names}"))
    )
    data_records = F.when(~header_matches, header_error).otherwise(
        F.slice("_records", 2, F.size("_records"))
    )
    columns = (
        F.get("_fields", index).alias(name) for index, name in enumerate(column_names)
    )
    return (
        files.select(
            "file_name",
            with_pushdown_barrier(csv_records("csv_text")).alias("_records"),
        )
        .select(F.explode(data_records).alias("_record"))
        .select(with_pushdown_barrier(csv_fields("_record")).alias("_fields"))
        .select(*columns)
    )


def check_headers(
    files: DataFrame, expected: Sequence[str] = EXPORT_COLUMNS
) -> DataFrame:
    """Validate each file's header, adding ``verdict``, ``missing_columns`` and ``extra_columns``."""
    passthrough_columns = [name for name in files.columns if name != "csv_text"]
    expected_header = F.array(*map(F.lit, expected))
    verdict = (
        F.when(F.size("_header") == 0, "empty")
        .when(F.size("_missing") > 0, "missing")
        .when(F.size("_extra") > 0, "extra")
        .when(F.col("_header") != expected_header, "reordered")
        .otherwise("ok")
    )
    return (
        files.withColumn(
            "_header",
            with_pushdown_barrier(F.coalesce(csv_header("csv_text"), F.array())),
        )
        .withColumn("_missing", F.array_except(expected_header, "_header"))
        .withColumn("_extra", F.array_except("_header", expected_header))
        .select(
            *passthrough_columns,
            verdict.alias("verdict"),
            F.array_join("_missing", ",").alias("missing_columns"),
            F.array_join("_extra", ",").alias("extra_columns"),
        )
    )
