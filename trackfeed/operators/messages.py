"""Serialize rows as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.columns import as_column


def to_messages(
    df: DataFrame,
    key: Column | str,
    payload: Column | str | None = None,
    keep_nulls: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert each row to a string ``key`` and JSON ``value``, passing ``carry`` columns through.

    ``payload`` is a struct and defaults to the whole row. Its null fields are omitted unless
    ``keep_nulls`` is set.
    """
    payload_struct = F.struct("*") if payload is None else payload
    value = F.to_json(payload_struct, {"ignoreNullFields": str(not keep_nulls).lower()})
    return df.select(
        *carry, as_column(key).cast("string").alias("key"), value.alias("value")
    )
