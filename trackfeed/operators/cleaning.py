"""Row-level cleaning for feeds whose columns are all strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackfeed.functions.columns import backticked
from trackfeed.functions.text import NULL_TOKENS, null_if_token, unquoted
from trackfeed.operators.joins import lookup_join


def strip_quotes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip surrounding quotes from the values in ``columns``, preserving embedded quotes."""
    return df.withColumns({name: unquoted(backticked(name)) for name in columns})


def nullify_tokens(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Replace ``tokens`` with null in ``columns``, which defaults to all string columns."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: null_if_token(backticked(name), tokens) for name in columns}
    )


def require_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``; unlike ``dropna``, allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.isnotnull(name))
    return df


def drop_matching_values(
    df: DataFrame, column: str, values: DataFrame | Sequence[str]
) -> DataFrame:
    """Drop rows whose ``column`` is in ``values``, a list or a single-column DataFrame."""
    if isinstance(values, DataFrame):
        return lookup_join(df, values.toDF(column), [column], "left_anti")
    return df.filter(F.isnull(column) | ~F.col(column).isin(list(values)))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition holds, or null for a valid row."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))


def split_rejects(
    df: DataFrame, rules: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid rows and rejected rows tagged with the first ``rule`` they failed."""
    flagged = df.withColumn("rule", first_failed_rule(rules))
    return flagged.filter("rule IS NULL").drop("rule"), flagged.filter(
        "rule IS NOT NULL"
    )
