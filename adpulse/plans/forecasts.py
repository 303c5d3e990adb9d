"""Forecasts from figures that are still growing.

A cohort's revenue grows with its age, and so does a day's spend while rows
still arrive.  Both are forecast by chain ladder: what all members of a group
that are old enough grew by from one age to the next, weighted by their size,
is what the younger ones are expected to grow by.

The values a member reached at every age are an array (an entry per day, at
most the horizon), so the input is aggregated once; the growth comes from one
more aggregation of those few rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, parse_iso_date
from adpulse.functions.numbers import ratio
from adpulse.plans.kpi import install_cohort_curves


def reached(steps: Column, age: Column, kind: str) -> Column:
    """The totals at ages 0 to `age` of an array of (age, value) structs."""
    def total(until: Column) -> Column:
        return F.aggregate(F.filter(steps, lambda s: s["age"] <= until), F.lit(0).cast(kind), lambda sum_, s: (sum_ + s["value"]).cast(kind))

    return F.transform(F.sequence(F.lit(0), age), total)


def growth_ahead(members: DataFrame, group: str, horizon: int) -> DataFrame:
    """Per group, by how much a value of each age is still expected to grow until age `horizon`.

    `members` has the group's column and `reached`, a member's values at ages 0,
    1, ... up to its own.  Returns the group and `ahead`, an array of factors by
    age whose last is 1.  A factor is NULL where no member is old enough or where
    the values it divides by add up to 0.
    """
    steps = members.select(group, F.posexplode("reached").alias("age", "value"), "reached").where(F.col("age") < F.size("reached") - 1)
    factors = steps.groupBy(group, "age").agg(ratio(F.sum(F.get("reached", F.col("age") + 1)), F.sum("value")).alias("factor"))
    by_age = factors.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("age", "factor"))).alias("factors"))
    # From the horizon down to age 0, so that a missing factor leaves all younger ages without one.
    return by_age.select(group, F.aggregate(
        F.sequence(F.lit(horizon - 1), F.lit(0), F.lit(-1)), F.array(F.lit(1.0)),
        lambda done, age: F.concat(F.array(F.get(done, F.lit(0)) * F.col("factors")[age]), done)).alias("ahead"))


def with_facts(rows: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """`rows` with the columns of `facts` that have the same keys, NULL being a key too."""
    renamed = facts.withColumnsRenamed({c: f"_{c}" for c in keys})
    return rows.join(renamed, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]), "left").drop(*[f"_{c}" for c in keys])


def cohort_revenue_forecast(segments: DataFrame, days: int = 28) -> DataFrame:
    """Expected ad revenue per install after `days` days of every install cohort that is younger.

    A cohort's revenue so far grows by what the edition's older cohorts grew by.
    backtest_error is how far the same forecast, made at the same age, would have
    been off for the edition's finished cohorts, as a share of their revenue.
    """
    last = days - 1
    newest = segments.groupBy("edition").agg(F.max(parse_iso_date("dt")).alias("newest"))
    earned = install_cohort_curves(segments, days).groupBy("edition", "install_date", "installs").agg(
        F.collect_list(F.struct("age", F.col("revenue").alias("value"))).alias("steps"))
    aged = with_facts(earned, newest, "edition").withColumn("age", F.least(F.datediff("newest", "install_date"), F.lit(last)))
    cohorts = aged.select("edition", "install_date", "installs", "age", reached(F.col("steps"), F.col("age"), "double").alias("reached"))

    known = with_facts(cohorts, growth_ahead(cohorts, "edition", last), "edition")
    finished = known.where(F.col("age") == last).select(
        "edition", "ahead", F.element_at("reached", -1).alias("final"), F.posexplode("reached").alias("age", "value"))
    missed = F.abs(F.col("value") * F.get("ahead", F.col("age")) - F.col("final"))
    errors = finished.groupBy("edition", "age").agg(ratio(F.sum(missed), F.sum("final")).alias("backtest_error"))

    young = known.where(F.col("age") < last).withColumn("revenue_to_date", F.element_at("reached", -1))
    young = young.withColumn("revenue_28d", F.col("revenue_to_date") * F.get("ahead", F.col("age")))
    return with_facts(young, errors, "edition", "age").select(
        "edition", "install_date", "age", "installs", "revenue_to_date", "revenue_28d",
        ratio("revenue_28d", "installs").alias("ltv_28d"), "backtest_error")


def final_spend_estimate(funnel: DataFrame, day, horizon: int = 28) -> DataFrame:
    """What each network's spend of the last `horizon` days will be once all late rows are in.

    Rows loaded before `day` are known.  A date's known spend grows by what the
    network's older dates grew by after the same delay.  spend_final is the spend
    of all rows the table holds, to compare past estimates with.
    """
    today = F.lit(as_date(day))
    delay = F.greatest(F.datediff(F.col("loaded_at").cast("date"), "date"), F.lit(0))
    known = F.col("loaded_at").cast("date") < today
    daily = funnel.where(F.col("date") < today).groupBy("date", "network", F.when(known, F.least(delay, F.lit(horizon + 1))).alias("delay")).agg(
        F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,2)").alias("spend"))
    # A struct with NULL fields would count as an entry, NULL itself doesn't.
    step = F.when(F.col("delay").isNotNull(), F.struct(F.col("delay").alias("age"), F.col("spend").alias("value")))
    dates = daily.groupBy("date", "network").agg(F.collect_list(step).alias("steps"), F.sum("spend").cast("decimal(28,2)").alias("spend_final"))
    aged = dates.where(F.size("steps") > 0).withColumn("age", F.least(F.datediff(today, "date") - 1, F.lit(horizon)))
    members = aged.select("date", "network", "age", "spend_final", reached(F.col("steps"), F.col("age"), "decimal(38,2)").alias("reached"))

    open_dates = with_facts(members, growth_ahead(members, "network", horizon), "network").where(F.col("age") < horizon)
    spend = F.element_at("reached", -1)
    return open_dates.select(
        "date", "network", "age", spend.cast("decimal(28,2)").alias("spend_known"),
        (spend.cast("double") * F.get("ahead", F.col("age"))).alias("spend_expected"), "spend_final")
