"""Run dates and report windows.

A report for run date D reads an inclusive window of days around D, given as
two day offsets (for example -14 and 0 for the fifteen days ending on D).
Bounds are computed on the driver as literals so that Catalyst can push them
into the Parquet scan and prune date partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: _dt.date | _dt.datetime | str) -> _dt.date:
    """A run date from a date, a naive datetime (its calendar day, no zone shift) or 'yyyy-MM-dd'."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip()[:10])


def day_window(day, first_offset: int, last_offset: int) -> tuple[_dt.date, _dt.date]:
    """Inclusive (first, last) dates of the window D+first_offset ... D+last_offset."""
    d = as_date(day)
    return d + _dt.timedelta(days=first_offset), d + _dt.timedelta(days=last_offset)


def parse_iso_date(c: Column | str) -> Column:
    """'yyyy-MM-dd' text to a date; NULL when the text is not such a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(col, "yyyy-MM-dd")
