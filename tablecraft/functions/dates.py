"""Date and time-of-day parsing for movement reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablecraft.functions.text import _col, join_fields, split_field

# Day-first date text: one- or two-digit day and month, four-digit year.
DAY_FIRST_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DAY_FIRST_FORMAT = "d/M/yyyy"

# Clock text: two-digit hour 00-23, colon, two-digit minute 00-59.
CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_date(c: str | Column, fmt: str = DAY_FIRST_FORMAT) -> Column:
    """Text to DATE with a datetime pattern; text that does not parse gives NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_day_first_date(c: str | Column) -> Column:
    """Day-first text to DATE; anything that is not a real calendar date gives NULL.

    The shape check rejects two-digit years and over-long fields that the datetime parser
    would otherwise accept; the parser rejects impossible dates such as 31/02.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))


def iso_date_text(c: str | Column, sep: str = "/") -> Column:
    """Rejoins the third, second and first ``sep``-separated parts with '-', unpadded.

    Missing parts are skipped, so text without separators comes back unchanged and NULL
    gives ''. Some loaders apply this rewrite before parsing dates as year-month-day.
    """
    c = _col(c)
    return join_fields("-", split_field(c, sep, 2), split_field(c, sep, 1), split_field(c, sep, 0))


def hour_of_day(c: str | Column) -> Column:
    """The hour of an 'HH:MM' clock text, or NULL when the text is not a valid clock time."""
    c = _col(c)
    return F.when(c.rlike(CLOCK_PATTERN), F.substring(c, 1, 2).cast("int"))


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / 86400).cast("int"))


def month_start(c: str | Column) -> Column:
    """The first day of the date's month."""
    return F.trunc(_col(c), "month")
