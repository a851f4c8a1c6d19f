"""Missing-value handling for raw export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.schema import MISSING_TOKENS


def is_token(col: Column) -> Column:
    """True when a non-null text equals one of the missing-value markers exactly."""
    return col.isin(*MISSING_TOKENS)


def is_missing(col: Column) -> Column:
    """True when a raw value is null or a missing-value marker; never null itself."""
    return col.isNull() | is_token(col)


def null_if_missing(col: Column) -> Column:
    """The raw text, or null when it is missing."""
    return F.when(~is_missing(col), col)
