"""Reports on the daily network funnel.

The funnel has one or more rows per (date, network, campaign, ad set) with
spend as a decimal and installs, day-7 retention and predicted value as
text.  Each report is a lazy plan: a date-window filter that reaches the
Parquet scan, a partial aggregate, one shuffle on the group keys, the final
aggregate, then ratios and ordering on the (small) grouped result.

Two NULL regimes coexist on purpose.  The SQL-built matured cohort keeps a
NULL network as its own group and casts text strictly; the ad-set reports
drop rows without a network or campaign, read numbers leniently and treat a
missing ad set as '-'.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date, day_window
from adpulse.functions.numbers import (
    lenient_number,
    ratio,
    strict_integer_or_fail,
    strict_real_or_fail,
)
from adpulse.operators.shapes import expand_to_run_dates, top_k, top_k_per, window_sums, with_total_row

SPEND = "decimal(28,2)"
ADSET_KEYS = ["network", "campaign_name", "adset_name"]
EXCLUDED_CAMPAIGNS = ("jp_fb_agency_reseller", "jp_fb_dynamic_articles")

# Lifetime-value multipliers applied to predicted value per install.
ADSET_LTV_FACTOR = 4.17
NETWORK_LTV_FACTOR = 3.04


def _zero_spend() -> Column:
    return F.lit(0).cast("decimal(18,2)")


def _in_days(first: _dt.date, last: _dt.date) -> Column:
    return F.col("date").between(F.lit(first), F.lit(last))


def adset_rows(funnel: DataFrame, first: _dt.date, last: _dt.date) -> DataFrame:
    """Funnel rows of the window with a network and campaign; a missing ad set is '-'."""
    return funnel.where(
        _in_days(first, last) & F.col("network").isNotNull() & F.col("campaign_name").isNotNull()
    ).withColumn("adset_name", F.coalesce(F.col("adset_name"), F.lit("-")))


# ---------------------------------------------------------------- network overview


def _network_day_totals(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.coalesce(F.sum("spend"), _zero_spend()).cast(SPEND).alias("spend"),
        F.coalesce(F.sum(lenient_number("installs")), F.lit(0.0)).alias("installs"),
    )


def _overview_values() -> list[Column | str]:
    """Installs as a whole number, and cost per install by the sum before it was truncated."""
    return ["network", "spend", F.col("installs").cast("bigint").alias("installs"), ratio("spend", "installs").alias("cpi")]


def network_overview(funnel: DataFrame, day) -> DataFrame:
    """Spend, installs and cost per install per network on day D, then a 'Total' row.

    Rows without a network are left out, also from the total.  installs are
    read leniently, summed and shown truncated toward zero; cpi is spend by the
    sum before truncation, NULL when that is 0.  Networks come by spend descending, the total last.
    """
    d = as_date(day)
    rows = funnel.where((F.col("date") == F.lit(d)) & F.col("network").isNotNull())
    per_network = _network_day_totals(rows, ["network"])
    totals = with_total_row(per_network, "network", {"spend": SPEND, "installs": "double"})
    return totals.orderBy("is_total", F.col("spend").desc(), "network").select(*_overview_values())


def network_overview_backfill(funnel: DataFrame, start, end) -> DataFrame:
    """network_overview for every run date in [start, end], tagged with run_date, in one job."""
    s, e = as_date(start), as_date(end)
    rows = funnel.where(_in_days(s, e) & F.col("network").isNotNull())
    per_network = _network_day_totals(rows, ["date", "network"])
    rolled = (
        per_network.rollup("date", "network")
        .agg(
            F.sum("spend").cast(SPEND).alias("spend"),
            F.sum("installs").alias("installs"),
            F.grouping("date").alias("_all_days"),
            F.grouping("network").alias("is_total"),
        )
        .where(F.col("_all_days") == 0)
    )
    named = rolled.withColumn("network", F.when(F.col("is_total") == 1, F.lit("Total")).otherwise(F.col("network")))
    return named.orderBy("date", "is_total", F.col("spend").desc(), "network").select(
        F.col("date").alias("run_date"), *_overview_values())


# ---------------------------------------------------------------- matured cohort


def _cohort_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("spend").cast(SPEND).alias("spend"),
        F.sum(strict_integer_or_fail("installs", "installs")).alias("installs"),
        F.sum(strict_integer_or_fail("d7_retained", "d7_retained")).alias("d7_retained"),
        F.sum(strict_real_or_fail("total_predicted_value", "total_predicted_value")).alias(
            "total_predicted_value"
        ),
    )


def _cohort_metrics(df: DataFrame, ltv_factor: float) -> DataFrame:
    cpi = ratio("spend", "installs")
    ultv = ratio(F.col("total_predicted_value") * F.lit(ltv_factor), "installs")
    return df.select(
        *df.columns,
        cpi.alias("cpi"),
        ultv.alias("ultv"),
        (ultv - cpi).alias("roas"),
        ratio("d7_retained", "installs").alias("d7_rr"),
        ratio("spend", "d7_retained").alias("cpd7"),
    )


def matured_cohort(funnel: DataFrame, day, ltv_factor: float = NETWORK_LTV_FACTOR) -> DataFrame:
    """Cost, retention and predicted-value economics per network for installs of D-25 ... D-8.

    A NULL network is its own group.  installs and d7_retained must be
    integers and predicted values numbers (read as 32-bit floats): any other
    text fails the job.  Ratios are NULL on a zero or NULL denominator; roas
    is ultv - cpi, a margin per install.
    """
    first, last = day_window(day, -25, -8)
    sums = _cohort_sums(funnel.where(_in_days(first, last)), ["network"])
    return _cohort_metrics(sums, ltv_factor).orderBy(
        F.col("spend").desc_nulls_last(), F.col("network").asc_nulls_first()
    )


def matured_cohort_backfill(funnel: DataFrame, start, end, ltv_factor: float = NETWORK_LTV_FACTOR) -> DataFrame:
    """matured_cohort for every run date in [start, end]; fails if any window holds bad text."""
    s, e = as_date(start), as_date(end)
    daily = _cohort_sums(funnel.where(_in_days(s + _dt.timedelta(days=-25), e + _dt.timedelta(days=-8))),
                         ["date", "network"])
    per_run = expand_to_run_dates(daily, "date", -25, -8, s, e).groupBy("run_date", "network").agg(
        F.sum("spend").cast(SPEND).alias("spend"),
        F.sum("installs").alias("installs"),
        F.sum("d7_retained").alias("d7_retained"),
        F.sum("total_predicted_value").alias("total_predicted_value"),
    )
    return _cohort_metrics(per_run, ltv_factor).orderBy(
        "run_date", F.col("spend").desc_nulls_last(), F.col("network").asc_nulls_first()
    )


# ---------------------------------------------------------------- spend movers


def _mover_order() -> list[Column]:
    return [
        F.abs(F.col("change")).desc_nulls_last(),
        F.col("change").desc_nulls_last(),
        *[F.col(c).asc() for c in ADSET_KEYS],
    ]


def spend_movers(funnel: DataFrame, day, k: int = 10) -> DataFrame:
    """The k ad sets whose spend changed most from D-1 to D, in either direction.

    A NULL spend counts 0; a day on which the ad set has no row gives a NULL
    spend and a NULL change, which sorts after every real change.
    """
    d = as_date(day)
    prev_day = d - _dt.timedelta(days=1)
    rows = adset_rows(funnel, prev_day, d).withColumn("_s", F.coalesce(F.col("spend"), _zero_spend()))
    grouped = rows.groupBy(*ADSET_KEYS).agg(
        F.sum(F.when(F.col("date") == F.lit(prev_day), F.col("_s"))).cast(SPEND).alias("spend_prev"),
        F.sum(F.when(F.col("date") == F.lit(d), F.col("_s"))).cast(SPEND).alias("spend_curr"),
    )
    moved = grouped.withColumn("change", F.col("spend_curr") - F.col("spend_prev"))
    return top_k(moved, _mover_order(), k)


def spend_movers_backfill(funnel: DataFrame, start, end, k: int = 10) -> DataFrame:
    """spend_movers for every run date in [start, end], ranked 1..k within each run date."""
    s, e = as_date(start), as_date(end)
    rows = adset_rows(funnel, s - _dt.timedelta(days=1), e).withColumn(
        "_s", F.coalesce(F.col("spend"), _zero_spend())
    )
    daily = rows.groupBy("date", *ADSET_KEYS).agg(F.sum("_s").alias("_s"))
    # Every day is moved once, next to the ad set's other days.
    by_day = Window.partitionBy(*ADSET_KEYS).orderBy("date")
    next_day = F.date_add("date", 1)
    beside = daily.select(
        "date", *ADSET_KEYS, "_s",
        F.when(F.date_add(F.lag("date").over(by_day), 1) == F.col("date"), F.lag("_s").over(by_day)).alias("_before"),
        F.coalesce(F.lead("date").over(by_day) == next_day, F.lit(False)).alias("_goes_on"),
    )
    spends = lambda day, prev, curr: F.struct(
        day.alias("run_date"), prev.cast(SPEND).alias("spend_prev"), curr.cast(SPEND).alias("spend_curr"))
    days = F.array(
        spends(F.col("date"), F.col("_before"), F.col("_s")),
        F.when(~F.col("_goes_on"), spends(next_day, F.col("_s"), F.lit(None))),
    )
    grouped = beside.select(*ADSET_KEYS, F.inline(F.array_compact(days))).where(
        F.col("run_date").between(F.lit(s), F.lit(e))
    )
    moved = grouped.withColumn("change", F.col("spend_curr") - F.col("spend_prev"))
    ranked = top_k_per(moved, ["run_date"], _mover_order(), k)
    return ranked.select(
        "run_date", F.col("rank").cast("int").alias("rank"), *ADSET_KEYS, "spend_prev", "spend_curr", "change"
    ).orderBy("run_date", "rank")


# ---------------------------------------------------------------- ad-set return on spend


def _adset_sums(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("spend").alias("spend"),
        F.sum(lenient_number("installs")).alias("installs"),
        F.sum(lenient_number("total_predicted_value")).alias("predicted_value"),
    )


def _adset_metrics(sums: DataFrame, ltv_factor: float) -> DataFrame:
    filled = sums.select(
        *[c for c in sums.columns if c not in ("spend", "installs", "predicted_value")],
        F.coalesce(F.col("spend"), _zero_spend()).cast(SPEND).alias("spend"),
        F.coalesce(F.col("installs"), F.lit(0.0)).alias("installs"),
        F.coalesce(F.col("predicted_value"), F.lit(0.0)).alias("predicted_value"),
    )
    cpi = ratio("spend", "installs")
    ultv = ratio(F.col("predicted_value") * F.lit(ltv_factor), "installs")
    return filled.select(
        "*", cpi.alias("cpi"), ultv.alias("ultv"), (ultv - cpi).alias("roas")
    )


def adset_roas_table(funnel: DataFrame, day, ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """Spend, installs, cost per install and predicted return of every ad set over D-14 ... D-6."""
    first, last = day_window(day, -14, -6)
    metrics = _adset_metrics(_adset_sums(adset_rows(funnel, first, last), ADSET_KEYS), ltv_factor)
    return metrics.select(*ADSET_KEYS, "spend", "installs", "predicted_value", "cpi", "ultv", "roas")


def _ranked_adsets(funnel, day, k, min_installs, ltv_factor, best: bool) -> DataFrame:
    table = adset_roas_table(funnel, day, ltv_factor).where(F.col("installs") > F.lit(min_installs))
    roas = F.col("roas").desc() if best else F.col("roas").asc()
    ranked = top_k(table, [roas, *[F.col(c).asc() for c in ADSET_KEYS]], k)
    return ranked.select(*ADSET_KEYS, "spend", "cpi", "ultv", "roas")


def best_adsets(funnel: DataFrame, day, k: int = 10, min_installs: float = 30,
                ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """The k ad sets with the highest roas over D-14 ... D-6 among those with more than min_installs."""
    return _ranked_adsets(funnel, day, k, min_installs, ltv_factor, best=True)


def worst_adsets(funnel: DataFrame, day, k: int = 10, min_installs: float = 30,
                 ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """The k ad sets with the lowest roas over D-14 ... D-6 among those with more than min_installs."""
    return _ranked_adsets(funnel, day, k, min_installs, ltv_factor, best=False)


def best_adsets_backfill(funnel: DataFrame, start, end, k: int = 10, min_installs: float = 30,
                         ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """best_adsets for every run date in [start, end], each run date ranked on its own."""
    return _ranked_adsets_backfill(funnel, start, end, k, min_installs, ltv_factor, best=True)


def worst_adsets_backfill(funnel: DataFrame, start, end, k: int = 10, min_installs: float = 30,
                          ltv_factor: float = ADSET_LTV_FACTOR) -> DataFrame:
    """worst_adsets for every run date in [start, end], each run date ranked on its own."""
    return _ranked_adsets_backfill(funnel, start, end, k, min_installs, ltv_factor, best=False)


def _ranked_adsets_backfill(funnel, start, end, k, min_installs, ltv_factor, best: bool) -> DataFrame:
    s, e = as_date(start), as_date(end)
    rows = adset_rows(funnel, s - _dt.timedelta(days=14), e - _dt.timedelta(days=6))
    daily = _adset_sums(rows, ["date", *ADSET_KEYS])
    per_run = window_sums(daily, ADSET_KEYS, "date", ["spend", "installs", "predicted_value"], -14, -6, s, e)
    metrics = _adset_metrics(per_run, ltv_factor).where(F.col("installs") > F.lit(min_installs))
    roas = F.col("roas").desc() if best else F.col("roas").asc()
    ranked = top_k_per(metrics, ["run_date"], [roas, *[F.col(c).asc() for c in ADSET_KEYS]], k)
    return ranked.select(
        "run_date", F.col("rank").cast("int").alias("rank"), *ADSET_KEYS, "spend", "cpi", "ultv", "roas"
    ).orderBy("run_date", "rank")


# ---------------------------------------------------------------- pivot and extract


def adset_spend_pivot(funnel: DataFrame, day, days: int = 15) -> DataFrame:
    """Spend per ad set for each of the days D, D-1, ..., one column spend_dN per day D-N.

    A NULL spend counts 0; a day on which the ad set has no row gives NULL.
    The day columns are fixed by the run date, so no value-discovery job runs.
    """
    d = as_date(day)
    rows = adset_rows(funnel, d - _dt.timedelta(days=days - 1), d).withColumn(
        "_s", F.coalesce(F.col("spend"), _zero_spend())
    )
    cols = [
        F.sum(F.when(F.col("date") == F.lit(d - _dt.timedelta(days=n)), F.col("_s"))).cast(SPEND).alias(f"spend_d{n}")
        for n in range(days)
    ]
    return rows.groupBy(*ADSET_KEYS).agg(*cols)


def funnel_extract(
    funnel: DataFrame,
    day,
    network_text: str = "liftoff",
    exclude_campaigns: Sequence[str] = EXCLUDED_CAMPAIGNS,
) -> DataFrame:
    """Every funnel row of D-14 ... D except one network family and some campaigns.

    The network test is a case-sensitive substring match that also drops a
    NULL network; the campaign exclusion keeps NULL campaigns.  Repeated rows
    are kept as often as they occur.
    """
    first, last = day_window(day, -14, 0)
    keep_network = ~F.col("network").contains(network_text)
    keep_campaign = F.col("campaign_name").isNull() | ~F.col("campaign_name").isin(list(exclude_campaigns))
    return funnel.where(_in_days(first, last) & keep_network & keep_campaign)
