"""Number parsing for text columns and safe ratios.

The warehouse keeps counts and predicted values as text, and the vendors send
numbers either as JSON numbers or as (sometimes formatted) strings.  Three
parsing regimes are needed:

* lenient: whatever reads as a decimal number (surrounding white space
  ignored) becomes a double, anything else becomes NULL.  Spark's own cast is
  too forgiving for this ('1d', 'NaN' and 'Infinity' cast to doubles), so the
  text is checked against a pattern first.
* strict: a report that casts in SQL must fail the whole job on bad text
  rather than silently drop a value; ``raise_error`` does that per row
  without depending on the session's ANSI setting.
* typed leaves: a payload leaf is NULL unless its text is a number of the
  column's kind (integer for counts, decimal for money and rates).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions used by the parsers.
# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# DECIMAL_PATTERN with surrounding white space allowed.
LENIENT_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# INTEGER_PATTERN with surrounding white space allowed.
PADDED_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def is_lenient_number(c: Column | str) -> Column:
    """True when the text reads as a decimal number, white space aside."""
    c = _col(c)
    return c.rlike(LENIENT_PATTERN)


def is_strict_integer(c: Column | str) -> Column:
    """True when the text is an optional sign and digits, with no spaces."""
    return _col(c).rlike(INTEGER_PATTERN)


def lenient_number(c: Column | str) -> Column:
    """Text to double; NULL for '', 'n/a', '1,200', '1d', 'NaN', 'inf' and the like."""
    c = _col(c)
    value = F.when(c.rlike(LENIENT_PATTERN), _strip(c).try_cast("double"))
    return _finite(value)


def strict_integer(c: Column | str) -> Column:
    """Text to bigint; NULL for text that is not an integer, white space aside."""
    c = _col(c)
    return F.when(c.rlike(PADDED_INTEGER_PATTERN), _strip(c).try_cast("bigint"))


def strict_real(c: Column | str) -> Column:
    """Text read as a 32-bit float (returned as double); NULL for text that is not a number."""
    c = _col(c)
    return _finite(F.when(c.rlike(LENIENT_PATTERN), _strip(c).try_cast("float").cast("double")))


def _or_fail(c: Column | str, value: Column, kind: str, complaint: str) -> Column:
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit(None).cast(kind))
        .when(value.isNotNull(), value)
        .otherwise(F.raise_error(F.concat(F.lit(f"{complaint}: '"), c, F.lit("'"))))
        .cast(kind)
    )


def strict_integer_or_fail(c: Column | str, what: str) -> Column:
    """Text to bigint; the job fails on any non-NULL text that is not an integer."""
    return _or_fail(c, strict_integer(c), "bigint", f"{what} is not an integer")


def strict_real_or_fail(c: Column | str, what: str) -> Column:
    """Text read as a 32-bit float (returned as double); the job fails on bad text."""
    return _or_fail(c, strict_real(c), "double", f"{what} is not a number")


def integer_text(c: Column | str) -> Column:
    """A payload leaf to bigint: NULL unless the text is an integer."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def decimal_text(c: Column | str, to_type: str = "double") -> Column:
    """A payload leaf to a decimal or double column: NULL unless the text is a number."""
    c = _col(c)
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(to_type))
    return _finite(value) if to_type in ("double", "float") else value


def parse_money_text(c: Column | str, to_type: str = "decimal(18,4)") -> Column:
    """'$1,234.50' to an exact decimal: every '$' and ',' removed first."""
    return decimal_text(F.regexp_replace(_col(c), r"[$,]", ""), to_type)


def parse_grouped_integer(c: Column | str) -> Column:
    """'1,020' to bigint: every ',' removed first."""
    return integer_text(F.regexp_replace(_col(c), ",", ""))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator in double; NULL on a zero or NULL denominator."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
