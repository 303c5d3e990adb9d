"""Display projections of the daily report tables.

Formatting is applied after ranking and ordering, as a plain projection of
the typed report, so the numbers stay typed everywhere else.  A projection
keeps the order of the report it formats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.display import count_text, money_text, percent_text, round_half_even_cents
from adpulse.plans.funnel_reports import ADSET_KEYS


def network_overview_display(overview: DataFrame) -> DataFrame:
    """Money text for spend and cpi (rounded to cents first, ties to even) and count text for installs."""
    return overview.select(
        "network",
        money_text(round_half_even_cents("spend")).alias("spend"),
        count_text("installs").alias("installs"),
        money_text(round_half_even_cents("cpi")).alias("cpi"),
    )


def matured_cohort_display(cohort: DataFrame) -> DataFrame:
    """Money text for amounts and ratios, count text for installs and a percentage for d7_rr."""
    return cohort.select(
        "network",
        money_text("spend").alias("spend"),
        count_text("installs").alias("installs"),
        money_text("cpi").alias("cpi"),
        money_text("ultv").alias("ultv"),
        money_text("roas").alias("roas"),
        percent_text("d7_rr").alias("d7_rr"),
        money_text("cpd7").alias("cpd7"),
    )


def spend_movers_display(movers: DataFrame) -> DataFrame:
    return movers.select(
        *ADSET_KEYS,
        money_text("spend_prev").alias("spend_prev"),
        money_text("spend_curr").alias("spend_curr"),
        money_text("change").alias("change"),
    )


def kpi_daily_display(daily: DataFrame) -> DataFrame:
    return daily.select(
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        *[count_text(c).alias(c) for c in ("mhu", "dau_28", "mhdau", "dau", "installs")],
    )


def adset_rankings_display(best: DataFrame, worst: DataFrame) -> DataFrame:
    """Both ad-set lists as they appear in the report: 'best' ranks 1..k, then 'worst' ranks 1..k.

    Each list holds at most k rows, so ranking it in one window is bounded.
    """
    def ranked(df: DataFrame, label: str, roas_desc: bool) -> DataFrame:
        roas = F.col("roas").desc() if roas_desc else F.col("roas").asc()
        w = Window.orderBy(roas, *[F.col(c).asc() for c in ADSET_KEYS])
        return df.select(
            F.lit(label).alias("ranking"),
            F.row_number().over(w).cast("int").alias("rank"),
            *ADSET_KEYS,
            *[money_text(c).alias(c) for c in ("spend", "cpi", "ultv", "roas")],
        )

    both = ranked(best, "best", True).unionByName(ranked(worst, "worst", False))
    return both.orderBy("ranking", "rank")
