"""Read catalog tables and their column, partition and file metadata."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trackfeed.functions.columns import sql_string_literal
from trackfeed.operators.conform import SchemaMismatch, conform_to_schema
from trackfeed.schemas import BINARY_FILE, build_schema
from trackfeed.storage import create_local_dataframe, generate_unique_name


def read_table(
    spark: SparkSession, table_name: str, schema: StructType | None = None
) -> DataFrame:
    """Refresh and read a table, conforming it to ``schema`` if one is given."""
    spark.catalog.refreshTable(table_name)
    df = spark.table(table_name)
    return df if schema is None else conform_to_schema(df, schema)


def get_table_detail(spark: SparkSession, table_name: str, key: str) -> str | None:
    """Return a value from ``DESCRIBE TABLE EXTENDED``, such as "Location" or "Provider"."""
    description_df = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
    )
    return {row.col_name: row.data_type for row in description_df.collect()}.get(key)


def get_or_set_table_property(
    spark: SparkSession, table_name: str, key: str, default: str
) -> str:
    """Return a table property, first setting it to ``default`` if it is missing."""
    sql_args = {"name": table_name}
    properties = dict(
        spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", args=sql_args).collect()
    )
    if key not in properties:
        assignment = f"{sql_string_literal(key)} = {sql_string_literal(default)}"
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ({assignment})",
            args=sql_args,
        )
    return properties.get(key, default)


def get_table_id(spark: SparkSession, table_name: str) -> str | None:
    """Return an ID that changes when the table is recreated, or None if it does not exist."""
    if not spark.catalog.tableExists(table_name):
        return None
    unique_id = get_or_set_table_property(
        spark, table_name, "trackfeed.identity", generate_unique_name("table")
    )
    return f"{unique_id} at {get_table_detail(spark, table_name, 'Location')}"


def get_partition_columns(spark: SparkSession, table_name: str) -> list[str]:
    """Return the names of the table's partition columns."""
    description_rows = spark.sql(
        "DESCRIBE TABLE IDENTIFIER(:name)", args={"name": table_name}
    ).collect()
    lines = [row.col_name for row in description_rows]
    if "# Partition Information" not in lines:
        return []
    section = lines[lines.index("# Partition Information") :]
    return [line for line in section if line and not line.startswith("#")]


def recover_partitions(spark: SparkSession, table_name: str) -> None:
    """Register partitions written by an interrupted append so that queries can see them.

    Spark rejects this for unpartitioned and transactional tables, which have nothing to recover.
    """
    with suppress(AnalysisException):
        spark.catalog.recoverPartitions(table_name)


def table_files(spark: SparkSession, table_name: str) -> DataFrame:
    """List each data file's ``path``, ``length`` and partition values without loading content."""
    table_df = read_table(spark, table_name)
    location = get_table_detail(spark, table_name, "Location")
    schema = build_schema(
        *BINARY_FILE,
        *(table_df.schema[key] for key in get_partition_columns(spark, table_name)),
    )
    # Spark treats declared columns as partition columns only if it discovers a partition.
    if table_df.isEmpty():
        files_df = create_local_dataframe(spark, [], schema)
    else:
        files_df = spark.read.format("binaryFile").schema(schema).load(location)
    return files_df.drop("modificationTime", "content")


def check_columns(
    table_name: str, table_schema: StructType, output_schema: StructType
) -> None:
    """Raise ``SchemaMismatch`` if the column names or types differ, ignoring order and case."""

    def normalize_columns(schema: StructType) -> set[str]:
        # Hive has a single timestamp type, so treat TIMESTAMP and TIMESTAMP_NTZ as equivalent.
        return {
            f"{field.name.lower()} {field.dataType.simpleString().removesuffix('_ntz')}"
            for field in schema
        }

    actual = normalize_columns(table_schema)
    expected = normalize_columns(output_schema)
    if actual != expected:
        raise SchemaMismatch(
            f"the columns of {table_name} differ from the output's: it lacks {sorted(expected - actual)}"
            f" and has {sorted(actual - expected)} besides"
        )


def check_partitioning(
    spark: SparkSession, table_name: str, partition_by: Sequence[str]
) -> None:
    """Raise ``SchemaMismatch`` unless the table is partitioned by ``partition_by``.

    With different partition columns, a partition overwrite would delete unrelated rows.
    """
    actual = get_partition_columns(spark, table_name)
    if {column.lower() for column in actual} != {
        column.lower() for column in partition_by
    }:
        raise SchemaMismatch(
            f"{table_name} is partitioned by {actual}, not by {list(partition_by)}"
        )
