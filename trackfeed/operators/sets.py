"""Set operations for comparing rows across DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.operators.dedup import repeat_rows
from trackfeed.operators.joins import salted_join


def union_with_label(label: str, **sources: DataFrame) -> DataFrame:
    """Union ``sources`` by column name, recording each row's source in the ``label`` column."""
    labelled_dfs = [
        df.select(F.lit(name).alias(label), "*") for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def count_by_source(columns: Sequence[str], **sources: DataFrame) -> DataFrame:
    """Count each distinct combination of ``columns`` per source, treating nulls as equal.

    One shuffle with partial aggregation replaces a distinct per source and a join per pair, and
    heavily duplicated rows cause no skew.
    """
    union_df = union_with_label(
        "_side", **{name: df.select(*columns) for name, df in sources.items()}
    )
    return union_df.groupBy(*columns).agg(
        *(F.count_if(F.col("_side") == name).alias(name) for name in sources)
    )


def except_distinct(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` missing from ``target_df``, matching columns by name."""
    counts_df = count_by_source(df.columns, _offered=df, _stored=target_df)
    return counts_df.filter("_stored = 0").select(*df.columns)


def except_all(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return ``df`` EXCEPT ALL ``target_df``, flagging rows not in the target as ``absent``."""
    surplus_df = count_by_source(df.columns, _offered=df, _stored=target_df).select(
        *df.columns,
        F.expr("_stored = 0 AS absent"),
        F.expr("_offered - _stored AS _surplus"),
    )
    return repeat_rows(surplus_df, "_surplus")


def find_new_rows(
    df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    nulls_match: bool = True,
    assume_unique: bool = False,
) -> DataFrame:
    """Anti-join ``df`` to ``target_df`` on ``keys``, keeping duplicates; ``df`` may be streaming.

    With ``nulls_match=False``, a row with a null key is always treated as new.
    Set ``assume_unique`` if the target's keys are unique, to skip the deduplication shuffle.
    """
    target_keys_df = (
        target_df.select(*keys) if assume_unique else target_df.select(*keys).distinct()
    )
    return salted_join(df, target_keys_df, keys, "left_anti", nulls_match)


def find_new_rows_with_null_safe_flag(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows that are new under ``=``; ``null_safe_new`` flags those also new under ``<=>``."""
    target_keys_df = (
        target_df.select(*keys).distinct().withColumn("_known", F.lit(True))
    )
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    return (
        salted_join(df, target_keys_df, keys, "left", nulls_match=True)
        .filter(F.isnull("_known") | has_null_key)
        .select(*df.columns, F.isnull("_known").alias("null_safe_new"))
    )
