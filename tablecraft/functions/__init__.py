"""Column expressions used by the operators and pipelines."""

from tablecraft.functions.dates import (
    hour_of_day,
    iso_date_text,
    month_start,
    parse_date,
    parse_day_first_date,
    utc_date,
)
from tablecraft.functions.numbers import (
    count_text_to_int,
    measure_text_to_float,
    round_to_int,
    text_to_float,
    text_to_int,
)
from tablecraft.functions.text import (
    empty_as_null,
    join_fields,
    lowercase,
    name_key,
    split_field,
    strip_whitespace,
)

__all__ = [
    "count_text_to_int",
    "empty_as_null",
    "hour_of_day",
    "iso_date_text",
    "join_fields",
    "lowercase",
    "measure_text_to_float",
    "month_start",
    "name_key",
    "parse_date",
    "parse_day_first_date",
    "round_to_int",
    "split_field",
    "strip_whitespace",
    "text_to_float",
    "text_to_int",
    "utc_date",
]
