"""Display text for the daily report.

The report shows money as '$1,234.50' (a negative reads '$-5.00'), counts as
'1,234,567' and rates as '24.71%'.  ``format_number`` rounds the double's
exact binary value with ties to even, which is how the report has always
printed numbers (0.125 -> 0.12, 2.675 -> 2.67), so no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_text(c: Column | str) -> Column:
    """'$' + the value as a double with two decimals and thousands separators."""
    return F.concat(F.lit("$"), F.format_number(_col(c).cast("double"), 2))


def count_text(c: Column | str) -> Column:
    """An integer with thousands separators."""
    return F.format_number(_col(c).cast("bigint"), 0)


def percent_text(c: Column | str) -> Column:
    """A fraction as a percentage with two decimals and no thousands separator."""
    return F.concat(F.regexp_replace(F.format_number(_col(c).cast("double") * 100, 2), ",", ""), F.lit("%"))


def round_half_even_cents(c: Column | str) -> Column:
    """Round in double arithmetic: x * 100 to the nearest integer, ties to even, / 100."""
    return F.rint(_col(c).cast("double") * 100) / 100
