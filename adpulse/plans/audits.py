"""History summaries and data-quality audits.

These read whole tables.  Each is one scan and one aggregation on its group
keys, where partial (map-side) aggregation absorbs hot keys such as the one
always-on campaign that carries a tenth of the funnel.  Counting exact
repeats groups on every column first, then on the report keys.  Combining
tables (the unified stats, the spend reconciliation) unions per-table
projections and aggregates once, so no join is needed between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import is_lenient_number, is_strict_integer, lenient_number, ratio
from adpulse.plans.funnel_reports import ADSET_KEYS, SPEND
from adpulse.sources.tables import (
    STATS_DIGITAL_TURBINE,
    STATS_FACEBOOK,
    STATS_IRON_SOURCE,
    STATS_PINSIGHT,
)


def network_daily_series(funnel: DataFrame, ltv_factor: float = 3.04) -> DataFrame:
    """Per (date, network): rows, spend, lenient installs, retention and predicted value, with ratios."""
    grouped = funnel.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").cast(SPEND).alias("spend"),
        F.sum(lenient_number("installs")).alias("installs"),
        F.sum(lenient_number("d7_retained")).alias("d7_retained"),
        F.sum(lenient_number("total_predicted_value")).alias("predicted_value"),
    )
    cpi = ratio("spend", "installs")
    ultv = ratio(F.col("predicted_value") * F.lit(ltv_factor), "installs")
    return grouped.select(
        "*",
        cpi.alias("cpi"),
        ratio("d7_retained", "installs").alias("d7_rr"),
        ultv.alias("ultv"),
        (ultv - cpi).alias("roas"),
    )


def campaign_daily_summary(funnel: DataFrame) -> DataFrame:
    """Per (date, network, campaign): rows, distinct ad sets, spend, lenient installs and cpi."""
    grouped = funnel.groupBy("date", "network", "campaign_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("adset_name").alias("adsets"),
        F.sum("spend").cast(SPEND).alias("spend"),
        F.sum(lenient_number("installs")).alias("installs"),
    )
    return grouped.select("*", ratio("spend", "installs").alias("cpi"))


def funnel_value_audit(funnel: DataFrame) -> DataFrame:
    """Per (date, network): how install counts, predicted values and spend are filled, and exact repeats."""
    per_row = funnel.groupBy(*funnel.columns).agg(F.count(F.lit(1)).alias("_n"))
    inst = F.col("installs")

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("_n")).otherwise(F.lit(0))).cast("bigint")

    return per_row.groupBy("date", "network").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        count_if(inst.isNull()).alias("installs_null"),
        count_if(is_strict_integer(inst)).alias("installs_strict"),
        count_if(inst.isNotNull() & ~is_strict_integer(inst) & is_lenient_number(inst)).alias("installs_lenient_only"),
        count_if(inst.isNotNull() & ~is_lenient_number(inst)).alias("installs_invalid"),
        count_if(F.col("total_predicted_value").isNotNull() & ~is_lenient_number("total_predicted_value")).alias(
            "predicted_invalid"
        ),
        count_if(F.col("spend").isNull()).alias("spend_null"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
    )


def approx_adset_cpi_quantiles(funnel: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per network: number of ad sets with installs and spend, and approximate median and p90 of their cpi.

    ``percentile_approx`` merges per-partition sketches, so one network's
    ad sets are never gathered in one place; ``accuracy`` bounds the rank
    error at 1/accuracy of the group size.
    """
    rows = funnel.where(F.col("network").isNotNull() & F.col("campaign_name").isNotNull()).withColumn(
        "adset_name", F.coalesce(F.col("adset_name"), F.lit("-"))
    )
    adsets = rows.groupBy(*ADSET_KEYS).agg(
        F.sum("spend").alias("spend"), F.sum(lenient_number("installs")).alias("installs")
    ).where((F.col("installs") > 0) & F.col("spend").isNotNull())
    with_cpi = adsets.select("network", ratio("spend", "installs").alias("cpi"))
    return with_cpi.groupBy("network").agg(
        F.count(F.lit(1)).alias("adsets"),
        F.percentile_approx("cpi", 0.5, accuracy).alias("cpi_p50"),
        F.percentile_approx("cpi", 0.9, accuracy).alias("cpi_p90"),
    )


def approx_distinct_adsets(funnel: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per (date, network): exact rows and an approximate count of distinct (campaign, ad set) pairs."""
    pair = F.when(
        F.col("campaign_name").isNotNull() & F.col("adset_name").isNotNull(),
        F.struct("campaign_name", "adset_name"),
    )
    return (
        funnel.where(F.col("network").isNotNull())
        .groupBy("date", "network")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(pair, relative_sd).alias("adsets"))
    )


def facebook_campaign_daily(stats: DataFrame) -> DataFrame:
    """Per (date, account, campaign) of the loaded facebook table: ads, rows, delivery, spend, ctr and cpc."""
    grouped = stats.groupBy("date", "account_id", "campaign_id").agg(
        F.countDistinct("ad_id").alias("ads"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").cast("decimal(28,4)").alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("reach").cast("bigint").alias("reach"),
    )
    return grouped.select(
        "*", ratio("clicks", "impressions").alias("ctr"), ratio("spend", "clicks").alias("cpc")
    )


def iron_source_country_daily(stats: DataFrame) -> DataFrame:
    """Per (date, country) of the loaded ironSource table: rows, campaigns, spend, installs, clicks, cpi."""
    grouped = stats.groupBy("date", "country_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("campaign_id").alias("campaigns"),
        F.sum("spend").cast("decimal(28,4)").alias("spend"),
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("conversions").cast("bigint").alias("conversions"),
    )
    return grouped.select("*", ratio("spend", "installs").alias("cpi"))


def stats_double_load_audit(stats: dict[str, DataFrame]) -> DataFrame:
    """Per (table, date) of the loaded stats tables: rows, distinct rows and rows loaded more than once."""
    parts = []
    for name in (STATS_FACEBOOK, STATS_IRON_SOURCE, STATS_DIGITAL_TURBINE, STATS_PINSIGHT):
        df = stats[name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            per_row.groupBy("date").agg(
                F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(F.lit(name).alias("table_name"), "date", "rows", "distinct_rows",
                     (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unified_rows(stats: dict[str, DataFrame]) -> DataFrame:
    none_long = F.lit(None).cast("bigint")
    fb = stats[STATS_FACEBOOK].select(
        "date", "network", F.col("spend").cast("decimal(18,4)").alias("spend"), none_long.alias("installs"),
        F.col("clicks").alias("clicks"), F.col("impressions").alias("impressions"))
    ir = stats[STATS_IRON_SOURCE].select(
        "date", "network", F.col("spend").cast("decimal(18,4)").alias("spend"), F.col("installs"),
        F.col("clicks"), none_long.alias("impressions"))
    dt = stats[STATS_DIGITAL_TURBINE].select(
        "date", "network", F.col("spend").cast("decimal(18,4)").alias("spend"),
        F.col("installCount").alias("installs"), F.col("clickCount").alias("clicks"), none_long.alias("impressions"))
    pi = stats[STATS_PINSIGHT].select(
        "date", "network", F.col("cost").cast("decimal(18,4)").alias("spend"),
        F.col("conversions").alias("installs"), none_long.alias("clicks"), none_long.alias("impressions"))
    return fb.unionByName(ir).unionByName(dt).unionByName(pi)


def unified_daily_network_stats(stats: dict[str, DataFrame]) -> DataFrame:
    """The four loaded stats tables as one daily spend, installs, clicks and impressions table per network."""
    return _unified_rows(stats).groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").cast("decimal(38,4)").alias("spend"),
        F.sum("installs").cast("bigint").alias("installs"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )


RECONCILED_NETWORKS = {
    "facebook": (STATS_FACEBOOK, "spend"),
    "iron_source": (STATS_IRON_SOURCE, "spend"),
    "digital_turbine": (STATS_DIGITAL_TURBINE, "spend"),
    "pinsight": (STATS_PINSIGHT, "cost"),
}


def spend_reconciliation(funnel: DataFrame, stats: dict[str, DataFrame]) -> DataFrame:
    """Per (date, network): funnel spend against the spend loaded from the network's own report."""
    funnel_side = funnel.where(F.col("network").isin(*RECONCILED_NETWORKS)).select(
        "date", "network",
        F.col("spend").cast("decimal(18,2)").alias("funnel_spend"),
        F.lit(None).cast("decimal(18,4)").alias("stats_spend"),
    )
    sides = funnel_side
    for network, (table, column) in RECONCILED_NETWORKS.items():
        sides = sides.unionByName(
            stats[table].select(
                "date", F.lit(network).alias("network"),
                F.lit(None).cast("decimal(18,2)").alias("funnel_spend"),
                F.col(column).cast("decimal(18,4)").alias("stats_spend"),
            )
        )
    grouped = sides.groupBy("date", "network").agg(
        F.sum("funnel_spend").cast("decimal(38,2)").alias("funnel_spend"),
        F.sum("stats_spend").cast("decimal(38,4)").alias("stats_spend"),
    )
    return grouped.select(
        "*", (F.col("funnel_spend") - F.col("stats_spend")).cast("decimal(38,4)").alias("difference")
    )


__all__ = [
    "network_daily_series",
    "campaign_daily_summary",
    "funnel_value_audit",
    "approx_adset_cpi_quantiles",
    "approx_distinct_adsets",
    "facebook_campaign_daily",
    "iron_source_country_daily",
    "stats_double_load_audit",
    "unified_daily_network_stats",
    "spend_reconciliation",
]


def report_restatement(funnel: DataFrame, report_time: str = "12:30") -> DataFrame:
    """Per date and network: spend, installs and cost per install as reported the next day at ``report_time``, and now.

    Rows loaded after that moment are late; they count only in the ``_now``
    columns.
    """
    sent_at = F.date_add("date", 1).cast("timestamp_ntz") + F.lit(report_time + ":00").cast("interval hour to second")
    late = F.col("loaded_at") > sent_at
    rows = funnel.where(F.col("network").isNotNull()).select(
        "date", "network", "spend", lenient_number("installs").alias("installs"), late.alias("late")
    )
    spend = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")
    installs = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    sums = rows.groupBy("date", "network").agg(
        F.count(F.when(F.col("late"), 1)).alias("late_rows"),
        spend(F.when(~F.col("late"), F.col("spend"))).alias("spend_sent"),
        spend(F.col("spend")).alias("spend_now"),
        installs(F.when(~F.col("late"), F.col("installs"))).alias("installs_sent"),
        installs(F.col("installs")).alias("installs_now"),
    )
    cpi = lambda when: F.try_divide(F.col(f"spend_{when}").cast("double"), F.col(f"installs_{when}")).alias(f"cpi_{when}")
    return sums.select(
        "date", "network", "late_rows", "spend_sent", "spend_now",
        (F.col("spend_now") - F.col("spend_sent")).cast("decimal(29,2)").alias("spend_change"),
        "installs_sent", "installs_now", cpi("sent"), cpi("now"),
    )


def load_status_log(runs: DataFrame) -> DataFrame:
    """Per report date and network: how the last load ended and why, how many ran, and when one last succeeded."""
    outcome = ["run_id", "started_at", "finished_at", "status", "reason", "rows_written"]
    latest = runs.groupBy("report_date", "network").agg(
        F.max_by(F.struct(*outcome), F.struct("started_at", "run_id")).alias("last"),
        F.count(F.lit(1)).alias("runs"),
        F.max(F.when(F.col("status") == "loaded", F.col("started_at"))).alias("last_loaded_at"),
    )
    return latest.select("report_date", "network", "last.*", "runs", "last_loaded_at")
