"""Catalog table creation: table format, file format and partitioning."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trackfeed.functions.columns import backticked, sql_string_literal
from trackfeed.sources.files import delimited_table_options

logger = logging.getLogger(__name__)

HIVE, SPARK = "hive", "spark"
TEXT_STORAGE = "text"

# Hive delimited text, with escaping so that embedded delimiters and line breaks do not split rows.
_HIVE_TEXT_FORMAT_DDL = r"""ROW FORMAT SERDE 'org.apache.hadoop.hive.serde2.lazy.LazySimpleSerDe'
    WITH SERDEPROPERTIES ('escape.delim' = '\\', 'serialization.escape.crlf' = 'true')
    STORED AS TEXTFILE"""


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    table_format: str = SPARK,
    file_format: str | None = None,
) -> str:
    """Create a table and return the ``table_format`` actually used.

    Returns 'hive' if requested and the session has a Hive catalog, otherwise 'spark'.
    ``file_format`` is 'text' (delimited), a format such as 'orc', or None for the session default.
    """
    if table_format not in (HIVE, SPARK):
        raise ValueError(
            f"the table format must be {HIVE!r} or {SPARK!r}, not {table_format!r}"
        )
    if spark.conf.get("spark.sql.catalogImplementation") != HIVE:
        table_format = SPARK
    file_format = file_format or spark.conf.get("spark.sql.sources.default")
    column_types = {field.name: field.dataType.simpleString() for field in schema}
    if table_format == HIVE:
        # Hive has a single timestamp type.
        column_types = {
            column: dtype.removesuffix("_ntz") for column, dtype in column_types.items()
        }
        storage_ddl = (
            _HIVE_TEXT_FORMAT_DDL
            if file_format == TEXT_STORAGE
            else f"STORED AS {file_format}"
        )
    elif file_format == TEXT_STORAGE:
        options = (
            f"{key} {sql_string_literal(value)}"
            for key, value in delimited_table_options().items()
        )
        storage_ddl = f"USING csv OPTIONS ({', '.join(options)})"
    else:
        storage_ddl = f"USING {file_format}"
    if partition_by:
        storage_ddl += f" PARTITIONED BY ({', '.join(map(backticked, partition_by))})"
    columns_ddl = ", ".join(
        f"{backticked(column)} {dtype}" for column, dtype in column_types.items()
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({columns_ddl}) {storage_ddl}",
        args={"name": name},
    )
    logger.info(
        "%s: created as a %s table of %s files", name, table_format, file_format
    )
    return table_format
