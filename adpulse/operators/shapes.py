"""Relational shapes that several reports share.

All of them are compositions of built-in DataFrame operators, chosen so that
the heavy input is scanned once and shuffled at most once on the group keys:

* ``with_total_row`` adds a grand total to an already grouped (hence small)
  result through ``rollup``, so the total is the sum of the group rows.
* ``expand_to_run_dates`` is how a report is computed for many run dates in
  one job: daily partial aggregates are replicated to every run date whose
  window covers their day (at most the window length), with no join.
* ``window_sums`` does the same for reports with many groups: it moves every
  day once, to the other days of its group, and adds them up there.
* ``top_k`` ends in ``TakeOrderedAndProject``; ``top_k_per`` uses a ranked
  window with a limit filter, which Spark turns into a partial per-partition
  top-k before the shuffle, so one large partition key never funnels all of
  its rows into a single sort.
* ``calendar_rollup`` stacks daily, weekly and monthly rows through one
  explode and one aggregation instead of three scans and a union.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_row(
    grouped: DataFrame,
    key: str,
    sum_columns: dict[str, str],
    label: str = "Total",
    flag: str = "is_total",
) -> DataFrame:
    """Append a total row (key = label) summing each column of ``grouped``.

    ``sum_columns`` maps a column to the type its total is cast back to.
    ``flag`` is 1 on the total row and 0 elsewhere, for ordering it last.
    An empty input gives an empty output, with no total row.
    """
    aggs = [F.sum(c).cast(t).alias(c) for c, t in sum_columns.items()]
    rolled = grouped.rollup(key).agg(*aggs, F.grouping(key).alias(flag))
    return rolled.select(
        F.when(F.col(flag) == 1, F.lit(label)).otherwise(F.col(key)).alias(key),
        *sum_columns,
        F.col(flag).cast("int").alias(flag),
    )


def expand_to_run_dates(
    daily: DataFrame,
    date_col: str,
    first_offset: int,
    last_offset: int,
    start: _dt.date,
    end: _dt.date,
    run_col: str = "run_date",
) -> DataFrame:
    """Replicate each row dated x to every run date D in [start, end] whose window
    D+first_offset ... D+last_offset contains x.  Rows covered by no run date are dropped.
    """
    x = F.col(date_col)
    lo_day = start + _dt.timedelta(days=first_offset)
    hi_day = end + _dt.timedelta(days=last_offset)
    lower = F.greatest(F.date_sub(x, last_offset), F.lit(start))
    upper = F.least(F.date_sub(x, first_offset), F.lit(end))
    return daily.where(x.between(F.lit(lo_day), F.lit(hi_day))).withColumn(
        run_col, F.explode(F.sequence(lower, upper, F.expr("INTERVAL 1 DAY")))
    )


def window_sums(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str,
    columns: Sequence[str],
    first_offset: int,
    last_offset: int,
    start: _dt.date,
    end: _dt.date,
    run_col: str = "run_date",
) -> DataFrame:
    """Sums of ``columns`` per group and run date D in [start, end] over the group's days
    D+first_offset ... D+last_offset; a group without a day in that window has no row.

    ``daily`` has one row per group and day.  A run date gets its row from the
    latest day in its window, with the sums up to that day.
    """
    day = F.unix_date(date_col)
    by_day = Window.partitionBy(*keys).orderBy(day)
    following = F.lead(day).over(by_day)
    length = last_offset - first_offset
    # Windows that end `late` days after their latest day reach back as much less from it.
    sums = [
        F.sum(c).over(by_day.rangeBetween(late - length, 0)).alias(f"{c}_{late}")
        for late in range(length + 1) for c in columns
    ]
    summed = daily.select(*keys, date_col, following.alias("_following"), *sums)
    runs = []
    for late in range(length + 1):
        run = F.date_add(date_col, late - last_offset)
        latest = F.col("_following").isNull() | (F.col("_following") > day + late)
        runs.append(F.when(latest & run.between(F.lit(start), F.lit(end)),
                           F.struct(run.alias(run_col), *[F.col(f"{c}_{late}").alias(c) for c in columns])))
    return summed.select(*keys, F.inline(F.array_compact(F.array(*runs))))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in the given order."""
    return df.orderBy(*order).limit(k)


def top_k_per(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first k rows per partition key, ranked 1..k by ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def calendar_rollup(
    daily: DataFrame,
    date_col: str,
    avg_columns: dict[str, str],
    sum_columns: dict[str, str],
    units: Sequence[str] = ("daily", "weekly", "monthly"),
    granularity_col: str = "granularity",
    count_col: str | None = None,
) -> DataFrame:
    """Daily rows plus weekly (Monday) and monthly (1st) roll-ups of them.

    ``avg_columns`` are averaged skipping NULLs and ``sum_columns`` summed
    skipping NULLs (NULL if all NULL); both map a column to its output type.
    A daily row is its own one-row group, so it keeps its values.
    """
    starts = {
        "daily": F.col(date_col),
        "weekly": F.trunc(F.col(date_col), "week"),
        "monthly": F.trunc(F.col(date_col), "month"),
    }
    keys = F.array(*[F.struct(F.lit(u).alias("g"), starts[u].alias("d")) for u in units])
    exploded = daily.withColumn("_k", F.explode(keys))
    aggs = [F.avg(c).cast(t).alias(c) for c, t in avg_columns.items()]
    aggs += [F.sum(c).cast(t).alias(c) for c, t in sum_columns.items()]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    return exploded.groupBy(
        F.col("_k.d").alias(date_col), F.col("_k.g").alias(granularity_col)
    ).agg(*aggs)
