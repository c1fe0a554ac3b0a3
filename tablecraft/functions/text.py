"""Text column expressions: empty-to-NULL, splitting, joining, case and name keys.

Everything here except ``name_key`` is a built-in Spark expression, so it stays inside
whole-stage code generation. ``name_key`` needs Unicode decomposition, which Spark SQL has
no built-in for; it is an Arrow-batched pandas UDF and callers apply it to distinct values
only (see ``plans.aviation.airline_name_variants``).
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters treated as surrounding white space when text is read as a number.
WHITESPACE = " \t\n\r\f\u000b"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_as_null(c: str | Column) -> Column:
    """NULL when the text is exactly empty; other text, spaces included, is kept."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def strip_whitespace(c: str | Column) -> Column:
    """Removes surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_field(c: str | Column, sep: str, index: int) -> Column:
    """The zero-based ``index``-th part of the text split on the literal ``sep``; NULL past the end."""
    return F.get(F.split(_col(c), re.escape(sep)), index)


def join_fields(sep: str, *cols: str | Column) -> Column:
    """Joins the values with ``sep``, skipping NULLs; all NULL gives ''."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def lowercase(c: str | Column) -> Column:
    """Lower-cases text, keeping spaces; NULL stays NULL."""
    return F.lower(_col(c))


def _name_key_one(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return re.sub(r"[^A-Z0-9]", "", bare.upper())


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Spelling-insensitive key: decompose, drop combining marks, upper-case, keep A-Z and 0-9."""
    return names.map(_name_key_one, na_action="ignore")
