"""Lenient numeric parsing that behaves the same with ANSI mode on or off.

Raw report files carry numbers as text with junk in them ('n/a', '3,5', ' 45', '1e2').
Every conversion here uses ``try_cast`` so junk becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.text import _col, empty_as_null, strip_whitespace

# Decimal text: digits with at most one point, exponent form allowed. Casts alone would also
# take 'NaN', 'Infinity', type suffixes as in '12f', and hexadecimal numbers.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FEW_DIGITS = r"\A[0-9]{1,9}\z"
_PARTS = r"\A([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?\z"
# More digits than any integer type holds.
_MOST_ZEROS = 40


def _integer_digits(text: Column) -> Column:
    """The integer part of decimal text as digits with a sign, the exponent applied."""
    sign, whole, fraction, exponent = (F.regexp_extract(text, _PARTS, group) for group in (1, 2, 3, 4))
    # An exponent beyond INT moves all digits away or needs more zeros than fit anyway.
    huge = F.when(exponent.startswith("-"), -(2**30)).otherwise(2**30)
    shift = F.when(exponent == "", 0).otherwise(F.coalesce(exponent.try_cast("int"), huge))
    shift = F.greatest(F.least(shift, F.lit(2**30)), F.lit(-(2**30)))
    zeros = F.repeat(F.lit("0"), F.least(shift - F.length(fraction), F.lit(_MOST_ZEROS)))
    longer = F.concat(whole, F.substring(fraction, F.lit(1), shift), zeros)
    shorter = F.substring(whole, F.lit(1), F.greatest(F.length(whole) + shift, F.lit(0)))
    return F.concat(sign, F.lit("0"), F.when(shift > 0, longer).otherwise(shorter))


def text_to_int(c: str | Column, type_name: str = "int") -> Column:
    """Text read as a decimal number (exponent form allowed) and truncated toward zero.

    Surrounding white space is ignored. Non-numbers and values outside the integer type give NULL.
    Texts of a few digits, which nearly all are, take one test and a cast.
    """
    text = strip_whitespace(c)
    return (
        F.when(text.rlike(_FEW_DIGITS), text.try_cast(type_name))
        .when(text.rlike(DECIMAL_PATTERN), _integer_digits(text).try_cast(type_name))
    )


def text_to_float(c: str | Column, type_name: str = "float") -> Column:
    """Text read as a decimal number, ignoring surrounding white space; otherwise NULL."""
    text = strip_whitespace(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(type_name))


def count_text_to_int(c: str | Column, default: int = 0) -> Column:
    """A count column: missing (NULL or '') becomes ``default``, junk becomes NULL."""
    c = _col(c)
    return F.when(empty_as_null(c).isNull(), F.lit(default)).otherwise(text_to_int(c))


def measure_text_to_float(c: str | Column, default: float = 0.0) -> Column:
    """A measure column: missing (NULL or '') becomes ``default``, junk becomes NULL."""
    c = _col(c)
    return (
        F.when(empty_as_null(c).isNull(), F.lit(default).cast("float"))
        .otherwise(text_to_float(c))
    )


def round_to_int(c: str | Column) -> Column:
    """Rounds to the nearest integer, halves away from zero (4.5 gives 5), then to INT."""
    return F.round(_col(c)).try_cast("int")
