"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column for a column name or expression."""
    return F.col(column) if isinstance(column, str) else column


def backticked(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape ``text`` as a Spark SQL string literal, for DDL that cannot be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a top-level column expression so that downstream filters do not recompute it.

    Catalyst pushes a filter down by inlining the expression, which doubles the cost of parsing.
    It cannot push the filter through a generator, and this generator yields exactly one row.
    """
    return F.explode(F.array(column))
