"""Filters that prune a large table to the rows a small batch can match."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from trackfeed.functions.times import time_literal
from trackfeed.operators.joins import BROADCAST_BYTES, measure_bytes

MAX_IN_LIST_BYTES = 32 * 2**10
MAX_COLLECTED_ROWS = 100_000
MAX_PREFIXES = 128
MAX_SPANS = 32

TimeSpan = tuple[datetime, datetime]


def is_much_smaller(batch_df: DataFrame, target_df: DataFrame) -> bool:
    """Check if ``batch_df`` is estimated at under half the size of ``target_df``; runs no job."""

    def estimate_bytes(df: DataFrame) -> int:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))

    return 2 * estimate_bytes(batch_df) < estimate_bytes(target_df)


def collect_bounded(df: DataFrame) -> list[Row]:
    """Collect a per-day or per-partition summary, raising if it exceeds ``MAX_COLLECTED_ROWS``."""
    rows = df.take(MAX_COLLECTED_ROWS + 1)
    if len(rows) > MAX_COLLECTED_ROWS:
        raise ValueError(
            f"more than {MAX_COLLECTED_ROWS} values of {df.columns} cannot be listed"
        )
    return rows


def in_list_filter(values_df: DataFrame) -> Column | None:
    """Build a pushdown filter restricting each column to its values in ``values_df``, even nulls.

    The distinct rows are collected to the driver, so they must be few, such as partition values.
    Raises if there are more than ``MAX_COLLECTED_ROWS``, and returns None if there are none.
    """
    rows = collect_bounded(values_df.distinct())
    filters = []
    for (name, dtype), values in zip(values_df.dtypes, map(set, zip(*rows))):
        # Spark would interpret a naive datetime in the system time zone.
        to_literal = time_literal if dtype == "timestamp_ntz" else F.lit
        in_list = F.col(name).isin(list(map(to_literal, sorted(values - {None}))))
        filters.append(in_list | F.isnull(name) if None in values else in_list)
    return reduce(and_, filters) if filters else None


def prefix_filter(values_df: DataFrame, length: int) -> Column:
    """Build a pushdown filter matching the prefixes of the single string column in ``values_df``.

    Prefixes start at ``length`` characters and are shortened until at most ``MAX_PREFIXES`` remain.
    """
    text_col = F.col(*values_df.columns)
    rows = (
        values_df.select(F.substring(text_col, 1, length))
        .distinct()
        .take(MAX_COLLECTED_ROWS + 1)
    )
    if len(rows) > MAX_COLLECTED_ROWS:
        return prefix_filter(values_df, length // 2)
    prefixes = {prefix for (prefix,) in rows}
    while len(prefixes) > MAX_PREFIXES:
        length -= 1
        prefixes = {prefix and prefix[:length] for prefix in prefixes}
    return _balanced_or(
        [text_col.isNull() if p is None else text_col.startswith(p) for p in prefixes]
    )


def time_spans(times_df: DataFrame) -> list[TimeSpan]:
    """Cover a timestamp column with up to ``MAX_SPANS`` ranges, split at its largest gaps.

    An outlier date gets its own range instead of widening another to reach it.
    """
    ts = F.col(*times_df.columns)
    daily_df = (
        times_df.filter(ts.isNotNull()).groupBy(F.to_date(ts)).agg(F.min(ts), F.max(ts))
    )
    days = sorted(day[1:] for day in collect_bounded(daily_df))
    gaps = sorted((days[i][0] - days[i - 1][1], i) for i in range(1, len(days)))
    splits = sorted(i for gap, i in gaps[1 - MAX_SPANS :] if gap > timedelta(days=1))
    return [
        (days[a][0], days[b - 1][1])
        for a, b in pairwise([0, *splits, len(days)])
        if a < b
    ]


def time_span_filter(column: str, spans: Sequence[TimeSpan]) -> Column:
    """Build a pushdown filter matching timestamps within any of the ``spans``."""
    return _balanced_or(
        [F.col(column).between(*map(time_literal, span)) for span in spans]
    )


def _balanced_or(predicates: Sequence[Column]) -> Column:
    """Combine predicates with OR in a balanced tree to limit the planner's recursion depth."""
    if mid := len(predicates) // 2:
        return _balanced_or(predicates[:mid]) | _balanced_or(predicates[mid:])
    return predicates[0] if predicates else F.lit(False)


def prefilter_by_keys(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    max_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return a superset of the ``target_df`` rows whose ``keys`` appear in ``batch_df``.

    Small key sets become an IN filter, which lets the scan skip row groups. Larger sets are
    broadcast as hashes, so only a small fraction of the table is shuffled. If the keys exceed
    ``max_bytes``, the table is returned unfiltered.
    """
    keys_df = batch_df.select(*keys).distinct()
    key_bytes = measure_bytes(keys_df)
    if key_bytes > max_bytes:
        return target_df
    if key_bytes <= MAX_IN_LIST_BYTES:
        return target_df.filter(in_list_filter(keys_df) if key_bytes else F.lit(False))
    key_hash = F.xxhash64(*keys).alias("_digest")
    hashes_df = F.broadcast(keys_df.select(key_hash))
    return (
        target_df.select("*", key_hash)
        .join(hashes_df, "_digest", "left_semi")
        .drop("_digest")
    )
