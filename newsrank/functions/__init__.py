"""Column expressions used by the operators.  All are built-in Spark
expressions except ``normal_form``, a vectorized pandas UDF for Unicode
composition, which Spark SQL has no function for."""

from newsrank.functions.text import (
    day_prefix,
    first_field,
    is_ascii_digits,
    normal_form,
    split_drop_trailing,
    split_keep_empty,
    strip_numbers,
    strip_trailing_cr,
    strip_final_number,
)
from newsrank.functions.dates import (
    day_format,
    parse_stamp,
    valid_day_date,
)

__all__ = [
    "day_prefix",
    "first_field",
    "is_ascii_digits",
    "normal_form",
    "split_drop_trailing",
    "split_keep_empty",
    "strip_numbers",
    "strip_trailing_cr",
    "strip_final_number",
    "day_format",
    "parse_stamp",
    "valid_day_date",
]
