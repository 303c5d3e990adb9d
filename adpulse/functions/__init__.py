"""Column expressions shared by every report and loader."""

from adpulse.functions.numbers import (
    lenient_number,
    is_lenient_number,
    is_strict_integer,
    strict_integer_or_fail,
    strict_real_or_fail,
    integer_text,
    decimal_text,
    parse_money_text,
    parse_grouped_integer,
    ratio,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    LENIENT_PATTERN,
)
from adpulse.functions.display import money_text, count_text, percent_text, round_half_even_cents
from adpulse.functions.dates import as_date, day_window, parse_iso_date

__all__ = [
    "lenient_number",
    "is_lenient_number",
    "is_strict_integer",
    "strict_integer_or_fail",
    "strict_real_or_fail",
    "integer_text",
    "decimal_text",
    "parse_money_text",
    "parse_grouped_integer",
    "ratio",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "LENIENT_PATTERN",
    "money_text",
    "count_text",
    "percent_text",
    "round_half_even_cents",
    "day_window",
    "parse_iso_date",
    "as_date",
]
