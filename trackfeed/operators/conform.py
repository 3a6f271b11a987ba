"""Projection onto a declared schema, by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from trackfeed.functions.columns import backticked


class SchemaMismatch(ValueError):
    """Raised when a DataFrame or table does not have the columns a job requires."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``.

    Inserts and set operations resolve columns by position, so their inputs are conformed first.
    """
    input_columns = {name.lower() for name in df.columns}
    missing_columns = [
        name for name in schema.names if name.lower() not in input_columns
    ]
    if missing_columns:
        raise SchemaMismatch(
            f"the input lacks the columns {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(
            f"CAST({backticked(field.name)} AS {field.dataType.simpleString()})"
            f" AS {backticked(field.name)}"
            for field in schema
        )
    )
