"""Column expressions for cleaning and validating strings."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackfeed.functions.columns import as_column

# Quote characters that exporters leave around values, and their placeholders for missing values.
QUOTE_MARKS = "'\""
NULL_TOKENS = ("N/A", "NaN")


def unquoted(text: Column | str) -> Column:
    """Strip leading and trailing quotes from ``text``, whether or not they are balanced."""
    text = as_column(text)
    # Most values have no quotes, and checking both ends is much cheaper than trimming.
    quote_checks = (
        predicate(quote)
        for quote in QUOTE_MARKS
        for predicate in (text.startswith, text.endswith)
    )
    return F.when(
        reduce(or_, quote_checks), F.btrim(text, F.lit(QUOTE_MARKS))
    ).otherwise(text)


def null_if_token(text: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*tokens), text)


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or only spaces. Tabs do not count as spaces."""
    return F.trim(text) == ""


def contains_ignore_case(text: Column | str, substring: str) -> Column:
    """Check whether ``text`` contains ``substring``, ignoring case for ASCII letters."""
    return as_column(text).rlike(f"(?i){re.escape(substring)}")


def whole_number(text: Column | str, max_digits: int = 9) -> Column:
    """Parse ``text`` as an integer; return null unless it is 1 to ``max_digits`` ASCII digits."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("int"))
