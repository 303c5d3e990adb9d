"""Column expressions on the words of a text: what lies between ASCII white space."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, functions as F

_BREAKS = "\t\n\x0b\f\r"


def replaced(text: Column, chars: str, by: str) -> Column:
    """A text with every one of `chars` replaced; quick where they are rare."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(by)), chars, text)


def occurrences(text: Column, chars: str) -> Column:
    """How often any of `chars` stands in a text."""
    return F.char_length(text) - F.char_length(replaced(text, chars, ""))


def words(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(replaced(text, _BREAKS, " "), " "), "")


def having(value: Column, then: Callable[[Column], Column]) -> Column:
    """`then(value)` with `value` computed once, however often `then` uses it."""
    return F.transform(F.array(value), then)[0]
