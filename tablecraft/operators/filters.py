"""Row filters. Each is a plain predicate, so Catalyst pushes it through unions, joins and
projections down to the Parquet scan where the column allows it."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labels that stand for "no value" in report text columns.
PLACEHOLDERS = ("", "0")


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def filter_equals(df: DataFrame, col: str, value: object) -> DataFrame:
    """Keeps rows whose column equals the value exactly; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_in(df: DataFrame, col: str, values: Iterable[object]) -> DataFrame:
    """Keeps rows whose column is one of the values; NULL never matches."""
    return df.where(F.col(col).isin(*list(values)))


def filter_date_range(
    df: DataFrame, col: str, start: str | dt.date, end: str | dt.date
) -> DataFrame:
    """Keeps rows with the date between ``start`` and ``end``, both included."""
    return df.where(F.col(col).between(F.lit(_as_date(start)), F.lit(_as_date(end))))


def filter_numeric_range(
    df: DataFrame, col: str, low: float | None = None, high: float | None = None
) -> DataFrame:
    """Inclusive range on a number; either bound may be left open."""
    cond = F.col(col).isNotNull()
    if low is not None:
        cond = cond & (F.col(col) >= F.lit(low))
    if high is not None:
        cond = cond & (F.col(col) <= F.lit(high))
    return df.where(cond)


def drop_placeholders(df: DataFrame, col: str, values: Sequence[str] = PLACEHOLDERS) -> DataFrame:
    """Removes rows whose label is NULL or a placeholder ('' or '0'); no trimming."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def exclude_value(df: DataFrame, cols: Sequence[str], value: object) -> DataFrame:
    """Keeps rows where every listed column is non-NULL and differs from the value."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) != F.lit(value))
    return df.where(cond)
