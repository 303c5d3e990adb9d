"""Engagement KPIs from the daily KPI segment aggregate.

``kpi_segment_daily`` holds, per day (``dt`` as 'yyyy-MM-dd' text), edition,
28-day usage segment and install age, split further by platform and build:
daily actives, 28-day actives, ad revenue, time spent, sessions and installs.
"MH" users are those of the Medium and Heavy segments.

The day-27 cohort measure ("MHU installs") credits Medium and Heavy users
aged exactly 27 days back to their install date.  Instead of aggregating the
cohort separately and joining it to the daily rows, every input row is
emitted under its own date (daily role) and under its date minus 27 days
(cohort role); one aggregation then yields both, with a single scan and a
single shuffle on the date.

Date windows are applied twice: as a text range on ``dt``, which Parquet can
use to skip row groups, and as a date range on the parsed value.  For text in
the promised 'yyyy-MM-dd' form both filters keep the same rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, day_window, parse_iso_date
from adpulse.operators.shapes import calendar_rollup, expand_to_run_dates

COHORT_AGE = "exactly_27d"
COHORT_DAYS = 27
MH_SEGMENTS = ("Medium", "Heavy")

_USER_COUNTS = ["dau", "mhu", "dau_28", "mhdau"]


def _is_mh() -> Column:
    return F.col("fq28_segment").isin(*MH_SEGMENTS)


def _mh(c: str) -> Column:
    return F.when(_is_mh(), F.col(c)).otherwise(F.lit(0))


def _dated(kpi: DataFrame, edition: str | None, ranges: list[tuple[_dt.date, _dt.date]] | None) -> DataFrame:
    rows = kpi if edition is None else kpi.where(F.col("edition") == F.lit(edition))
    if ranges:
        text = None
        for first, last in ranges:
            cond = F.col("dt").between(F.lit(first.isoformat()), F.lit(last.isoformat()))
            text = cond if text is None else (text | cond)
        rows = rows.where(text)
    rows = rows.withColumn("date", parse_iso_date("dt"))
    if ranges:
        cond = None
        for first, last in ranges:
            c = F.col("date").between(F.lit(first), F.lit(last))
            cond = c if cond is None else (cond | c)
        rows = rows.where(cond)
    return rows


def _usage_sums(prefix: Column | None = None) -> list[Column]:
    def only(c: Column) -> Column:
        return c if prefix is None else F.when(prefix, c)

    return [
        F.sum(only(F.col("dau"))).alias("dau"),
        F.sum(only(_mh("four_wau"))).alias("mhu"),
        F.sum(only(F.col("four_wau"))).alias("dau_28"),
        F.sum(only(_mh("dau"))).alias("mhdau"),
        F.sum(only(F.col("installs"))).alias("installs"),
    ]


def kpi_daily(kpi: DataFrame, day, edition: str = "en_US") -> DataFrame:
    """Per date of D-14 ... D with rows of the edition: mhu, dau_28, mhdau, dau and installs, newest first."""
    first, last = day_window(day, -14, 0)
    rows = _dated(kpi, edition, [(first, last)])
    return _daily_usage(rows).orderBy(F.col("date").desc())


def _daily_usage(rows: DataFrame) -> DataFrame:
    return rows.groupBy("date").agg(*_usage_sums()).select(
        "date", "mhu", "dau_28", "mhdau", "dau", "installs"
    )


def kpi_daily_backfill(kpi: DataFrame, start, end, edition: str = "en_US") -> DataFrame:
    """kpi_daily for every run date in [start, end]; a date appears under each run date whose window holds it."""
    s, e = as_date(start), as_date(end)
    rows = _dated(kpi, edition, [(s - _dt.timedelta(days=14), e)])
    daily = _daily_usage(rows)
    return (
        expand_to_run_dates(daily, "date", -14, 0, s, e)
        .select("run_date", "date", "mhu", "dau_28", "mhdau", "dau", "installs")
        .orderBy("run_date", F.col("date").desc())
    )


def _daily_values(
    kpi: DataFrame,
    edition: str,
    denominator_edition: str | None,
    first: _dt.date | None = None,
    last: _dt.date | None = None,
) -> DataFrame:
    """The typed daily KPI rows of one edition, with the day-27 cohort measure.

    Without bounds every date of the table is reported.
    """
    den = edition if denominator_edition is None else denominator_edition
    ranges = None
    if first is not None:
        shift = _dt.timedelta(days=COHORT_DAYS)
        ranges = [(first, last), (first + shift, last + shift)]
    rows = _dated(kpi, edition, ranges)
    roles = F.array(
        F.struct(F.col("date").alias("key"), F.lit(True).alias("daily")),
        F.struct(F.date_sub(F.col("date"), COHORT_DAYS).alias("key"), F.lit(False).alias("daily")),
    )
    tagged = rows.withColumn("_r", F.explode(roles)).select("*", F.col("_r.key").alias("_key"),
                                                            F.col("_r.daily").alias("_daily"))
    if first is not None:
        tagged = tagged.where(F.col("_key").between(F.lit(first), F.lit(last)))
    daily = F.col("_daily")
    cohort = ~F.col("_daily")
    den_dau = F.when(daily & (F.col("edition") == F.lit(den)), F.col("dau")).otherwise(F.lit(0))
    den_mh_dau = F.when(daily & _is_mh() & (F.col("edition") == F.lit(den)), F.col("dau")).otherwise(F.lit(0))
    revenue = F.sum(F.when(daily, F.col("standard_ad_revenue")))
    mh_revenue = F.sum(F.when(daily, _mh("standard_ad_revenue")))
    grouped = tagged.groupBy(F.col("_key").alias("date")).agg(
        F.max(daily.cast("int")).alias("_has_daily"),
        F.max(cohort.cast("int")).alias("_has_cohort"),
        *_usage_sums(daily),
        F.sum(F.when(daily, F.col("sessions"))).alias("sessions"),
        F.round(revenue, 0).cast("bigint").alias("revenue"),
        F.round(F.sum(F.when(daily, F.col("time_spent_minutes"))), 0).cast("bigint").alias("time_spent"),
        F.round(F.try_divide(revenue.cast("double"), F.sum(den_dau).cast("double")), 2).alias("arpdau"),
        F.round(F.try_divide(mh_revenue.cast("double"), F.sum(den_mh_dau).cast("double")), 2).alias("arpmhdau"),
        F.sum(
            F.when(cohort & _is_mh() & (F.col("days_since_install") == COHORT_AGE), F.col("four_wau"))
            .when(cohort, F.lit(0))
        ).alias("_cohort"),
    )
    return grouped.where(F.col("_has_daily") == 1).select(
        "date",
        *[F.col(c).cast("double").alias(c) for c in _USER_COUNTS],
        "revenue",
        "arpdau",
        "arpmhdau",
        "time_spent",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("installs").cast("bigint").alias("installs"),
        F.when(F.col("_has_cohort") == 1, F.col("_cohort")).cast("bigint").alias("mhu_installs"),
    )


_AVG = {"dau": "double", "mhu": "double", "dau_28": "double", "mhdau": "double",
        "arpdau": "double", "arpmhdau": "double"}
_SUM = {"revenue": "bigint", "time_spent": "bigint", "sessions": "bigint", "installs": "bigint",
        "mhu_installs": "bigint"}
_COLUMNS = ["dau", "mhu", "dau_28", "mhdau", "revenue", "arpdau", "arpmhdau", "time_spent", "sessions",
            "installs", "mhu_installs"]


def kpi_by_granularity(kpi: DataFrame, day, edition: str = "en_US", denominator_edition: str | None = None) -> DataFrame:
    """Daily KPI rows of D-14 ... D plus weekly (Monday) and monthly (1st) roll-ups of those rows.

    Revenue and time spent are rounded to integers and the per-user revenue
    ratios to two places, halves away from zero.  Ratios divide by the daily
    actives of ``denominator_edition`` (default: the edition itself), so any
    other edition gives NULL.  mhu_installs is NULL until the cohort's day 27
    has data.  Roll-ups average user counts and ratios and sum the rest.
    """
    first, last = day_window(day, -14, 0)
    daily = _daily_values(kpi, edition, denominator_edition, first, last)
    rolled = calendar_rollup(daily, "date", _AVG, _SUM)
    return rolled.select("date", "granularity", *_COLUMNS).orderBy("granularity", F.col("date").desc())


def kpi_rollup(kpi: DataFrame, unit: str, edition: str = "en_US") -> DataFrame:
    """Weekly (unit='week') or monthly (unit='month') KPIs over the whole history of one edition.

    Built from the daily values: ``days`` counts them, user counts and ratios
    are averaged and the other measures summed, each skipping NULLs.
    """
    label = {"week": "week_start", "month": "month_start"}[unit]
    daily = _daily_values(kpi, edition, None)
    grouped = daily.groupBy(F.trunc("date", unit).alias(label)).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(c).cast(t).alias(c) for c, t in _AVG.items()],
        *[F.sum(c).cast(t).alias(c) for c, t in _SUM.items()],
    )
    return grouped.select(label, "days", *_COLUMNS).orderBy(label)


def mhu_installs_cohort(kpi: DataFrame, edition: str = "en_US") -> DataFrame:
    """Per date with rows of the edition: Medium and Heavy users aged exactly 27 days, credited to date - 27."""
    rows = _dated(kpi, edition, None)
    match = _is_mh() & (F.col("days_since_install") == COHORT_AGE)
    return (
        rows.groupBy("date")
        .agg(F.coalesce(F.sum(F.when(match, F.col("four_wau")).otherwise(F.lit(0))), F.lit(0)).alias("mhu_installs"))
        .select(F.date_sub("date", COHORT_DAYS).alias("install_date"), F.col("mhu_installs").cast("bigint"))
        .orderBy("install_date")
    )


def kpi_arpdau_by_edition(kpi: DataFrame) -> DataFrame:
    """Per date and edition: revenue per daily active user and per Medium-and-Heavy active user."""
    rows = _dated(kpi, None, None)
    grouped = rows.groupBy("date", "edition").agg(
        F.sum("standard_ad_revenue").cast("double").alias("revenue"),
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum(_mh("standard_ad_revenue")).cast("double").alias("mh_revenue"),
        F.sum(_mh("dau")).cast("bigint").alias("mhdau"),
    )
    return grouped.select(
        "*",
        F.round(F.try_divide(F.col("revenue"), F.col("dau").cast("double")), 2).alias("arpdau"),
        F.round(F.try_divide(F.col("mh_revenue"), F.col("mhdau").cast("double")), 2).alias("arpmhdau"),
    ).orderBy("date", "edition")


def daily_edition_totals(rows: DataFrame) -> DataFrame:
    """Per (date, edition): dau, dau_28, mhdau, mhu, installs, sessions and revenue sums."""
    dated = rows.withColumn("date", parse_iso_date("dt"))
    return dated.groupBy("date", "edition").agg(
        F.sum("dau").cast("bigint").alias("dau"),
        F.sum("four_wau").cast("bigint").alias("dau_28"),
        F.sum(_mh("dau")).cast("bigint").alias("mhdau"),
        F.sum(_mh("four_wau")).cast("bigint").alias("mhu"),
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("sessions").cast("bigint").alias("sessions"),
        F.sum("standard_ad_revenue").cast("double").alias("revenue"),
    )


def install_cohort_curves(kpi: DataFrame, days: int = 28) -> DataFrame:
    """Per edition, install date and age in days: retention and earned ad revenue per install.

    A row whose install age is exactly N days belongs to the cohort installed N
    days before; a cohort needs rows of its install date, which count its
    installs.  Rows are summed by date and age once; all later steps work on
    those sums.
    """
    age = F.regexp_extract(F.coalesce("days_since_install", F.lit("")), r"^exactly_(0|[1-9][0-9]?)d\z", 1)
    rows = _dated(kpi, None, None).withColumn("age", F.nullif(age, F.lit("")).cast("int"))
    daily = rows.groupBy("edition", "date", "age").agg(
        F.sum("dau").alias("dau"),
        F.sum(F.when(_is_mh(), F.col("four_wau"))).alias("mhu"),
        F.sum("standard_ad_revenue").alias("revenue"),
        F.sum("installs").alias("installs"),
    )
    installs = daily.groupBy(F.col("edition").alias("_edition"), F.col("date").alias("_date")).agg(
        F.coalesce(F.sum("installs"), F.lit(0)).cast("bigint").alias("installs")
    )
    cohorts = daily.where(F.col("age") < days).drop("installs").withColumn("install_date", F.date_sub("date", F.col("age")))
    known = cohorts.join(installs, F.col("edition").eqNullSafe(F.col("_edition")) & (F.col("install_date") == F.col("_date")))
    so_far = Window.partitionBy("edition", "install_date").orderBy("age")
    sums = known.select(
        "edition", "install_date", "age", "installs",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("dau", "mhu")],
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("double").alias("revenue_to_date"),
    )
    per_install = lambda c: F.try_divide(F.col(c).cast("double"), F.col("installs").cast("double"))
    return sums.withColumns({"retention": per_install("dau"), "ltv": per_install("revenue_to_date")})
