"""Report jobs over a tables directory.

Each function takes a Spark session and the directory holding the warehouse
tables (``<dir>/<table>.parquet``), reads what it needs and returns the
report as a lazy DataFrame.  Run dates, factors and thresholds are keyword
arguments; the defaults below are run dates inside the sample history the
tables cover (January to March 2024):

* a run day inside the history with messy install text (2024-02-13) for the
  daily network reports, which read numbers leniently;
* the last day of the history (2024-03-31) for the strict matured cohort and
  the KPI table;
* 2024-03-10 for the KPI granularities, whose day-27 cohort is known for the
  first days of its window and not yet for the last;
* 2024-03-01 for the estimate of final spend, so that the rows that arrived later can be compared;
* 2024-01-26 ... 2024-02-19 for backfills: every run date whose matured
  window is complete and clean.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.dates import as_date
from adpulse.plans import (
    activity_summaries, audits, display, forecasts, funnel_repair, funnel_reports as fr, kpi, payload_history, payload_reports, spend_changes, tsv_jobs,
)
from adpulse.session import scratch_dir
from adpulse.sources.sinks import write_csv_extract, write_partitioned
from adpulse.sources.tables import (
    FUNNEL,
    KPI_SEGMENTS,
    LOAD_RUNS,
    PAYLOADS,
    STATS_DIGITAL_TURBINE,
    STATS_FACEBOOK,
    STATS_IRON_SOURCE,
    STATS_PINSIGHT,
    TSV_STAGE_LINES,
    read_table,
)

DAILY_REPORT_DAY = _dt.date(2024, 2, 13)
MATURED_REPORT_DAY = _dt.date(2024, 3, 31)
ADSET_REPORT_DAY = _dt.date(2024, 2, 20)
KPI_REPORT_DAY = _dt.date(2024, 3, 31)
ESTIMATE_DAY = _dt.date(2024, 3, 1)
KPI_GRANULARITY_DAY = _dt.date(2024, 3, 10)
BACKFILL_START = _dt.date(2024, 1, 26)
BACKFILL_END = _dt.date(2024, 2, 19)
EDITION = "en_US"


def _funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FUNNEL)


def _kpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, KPI_SEGMENTS)


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAYLOADS)


# ---------------------------------------------------------------- funnel reports


def network_overview(spark, tables_dir, day=DAILY_REPORT_DAY):
    return fr.network_overview(_funnel(spark, tables_dir), day)


def network_overview_backfill(spark, tables_dir, start=BACKFILL_START, end=BACKFILL_END):
    return fr.network_overview_backfill(_funnel(spark, tables_dir), start, end)


def matured_cohort(spark, tables_dir, day=MATURED_REPORT_DAY, ltv_factor=fr.NETWORK_LTV_FACTOR):
    return fr.matured_cohort(_funnel(spark, tables_dir), day, ltv_factor)


def matured_cohort_backfill(spark, tables_dir, start=BACKFILL_START, end=BACKFILL_END,
                            ltv_factor=fr.NETWORK_LTV_FACTOR):
    return fr.matured_cohort_backfill(_funnel(spark, tables_dir), start, end, ltv_factor)


def spend_movers(spark, tables_dir, day=DAILY_REPORT_DAY, k=10):
    return fr.spend_movers(_funnel(spark, tables_dir), day, k)


def spend_movers_backfill(spark, tables_dir, start=BACKFILL_START, end=BACKFILL_END, k=10):
    return fr.spend_movers_backfill(_funnel(spark, tables_dir), start, end, k)


def adset_roas_table(spark, tables_dir, day=ADSET_REPORT_DAY, ltv_factor=fr.ADSET_LTV_FACTOR):
    return fr.adset_roas_table(_funnel(spark, tables_dir), day, ltv_factor)


def best_adsets(spark, tables_dir, day=ADSET_REPORT_DAY, k=10, min_installs=30, ltv_factor=fr.ADSET_LTV_FACTOR):
    return fr.best_adsets(_funnel(spark, tables_dir), day, k, min_installs, ltv_factor)


def worst_adsets(spark, tables_dir, day=ADSET_REPORT_DAY, k=10, min_installs=30, ltv_factor=fr.ADSET_LTV_FACTOR):
    return fr.worst_adsets(_funnel(spark, tables_dir), day, k, min_installs, ltv_factor)


def best_adsets_backfill(spark, tables_dir, start=BACKFILL_START, end=BACKFILL_END, k=10, min_installs=30,
                         ltv_factor=fr.ADSET_LTV_FACTOR):
    return fr.best_adsets_backfill(_funnel(spark, tables_dir), start, end, k, min_installs, ltv_factor)


def adset_spend_pivot_15d(spark, tables_dir, day=DAILY_REPORT_DAY):
    return fr.adset_spend_pivot(_funnel(spark, tables_dir), day, 15)


def funnel_extract(spark, tables_dir, day=DAILY_REPORT_DAY, network_text="liftoff",
                   exclude_campaigns=fr.EXCLUDED_CAMPAIGNS, out_dir=None):
    """The extract rows; also written as a CSV dataset under ``out_dir`` (a fresh scratch folder by default)."""
    rows = fr.funnel_extract(_funnel(spark, tables_dir), day, network_text, exclude_campaigns)
    write_csv_extract(rows, out_dir or scratch_dir(spark, "funnel_extract"))
    return rows


# ---------------------------------------------------------------- display projections


def network_overview_display(spark, tables_dir, day=DAILY_REPORT_DAY):
    return display.network_overview_display(fr.network_overview(_funnel(spark, tables_dir), day))


def matured_cohort_display(spark, tables_dir, day=MATURED_REPORT_DAY, ltv_factor=fr.NETWORK_LTV_FACTOR):
    return display.matured_cohort_display(fr.matured_cohort(_funnel(spark, tables_dir), day, ltv_factor))


def spend_movers_display(spark, tables_dir, day=DAILY_REPORT_DAY, k=10):
    return display.spend_movers_display(fr.spend_movers(_funnel(spark, tables_dir), day, k))


def adset_rankings_display(spark, tables_dir, day=ADSET_REPORT_DAY, k=10, min_installs=30,
                           ltv_factor=fr.ADSET_LTV_FACTOR):
    funnel = _funnel(spark, tables_dir)
    return display.adset_rankings_display(
        fr.best_adsets(funnel, day, k, min_installs, ltv_factor),
        fr.worst_adsets(funnel, day, k, min_installs, ltv_factor),
    )


def kpi_daily_display(spark, tables_dir, day=KPI_REPORT_DAY, edition=EDITION):
    return display.kpi_daily_display(kpi.kpi_daily(_kpi(spark, tables_dir), day, edition))


# ---------------------------------------------------------------- KPIs


def kpi_daily(spark, tables_dir, day=KPI_REPORT_DAY, edition=EDITION):
    return kpi.kpi_daily(_kpi(spark, tables_dir), day, edition)


def kpi_daily_backfill(spark, tables_dir, start=BACKFILL_START, end=BACKFILL_END, edition=EDITION):
    return kpi.kpi_daily_backfill(_kpi(spark, tables_dir), start, end, edition)


def kpi_by_granularity(spark, tables_dir, day=KPI_GRANULARITY_DAY, edition=EDITION, denominator_edition=EDITION):
    return kpi.kpi_by_granularity(_kpi(spark, tables_dir), day, edition, denominator_edition)


def kpi_weekly_rollup(spark, tables_dir, edition=EDITION):
    return kpi.kpi_rollup(_kpi(spark, tables_dir), "week", edition)


def kpi_monthly_rollup(spark, tables_dir, edition=EDITION):
    return kpi.kpi_rollup(_kpi(spark, tables_dir), "month", edition)


def mhu_installs_cohort(spark, tables_dir, edition=EDITION):
    return kpi.mhu_installs_cohort(_kpi(spark, tables_dir), edition)


def kpi_arpdau_by_edition(spark, tables_dir):
    return kpi.kpi_arpdau_by_edition(_kpi(spark, tables_dir))


# ---------------------------------------------------------------- history summaries and audits


def network_daily_series(spark, tables_dir, ltv_factor=fr.NETWORK_LTV_FACTOR):
    return audits.network_daily_series(_funnel(spark, tables_dir), ltv_factor)


def campaign_daily_summary(spark, tables_dir):
    return audits.campaign_daily_summary(_funnel(spark, tables_dir))


def funnel_value_audit(spark, tables_dir):
    return audits.funnel_value_audit(_funnel(spark, tables_dir))


def approx_adset_cpi_quantiles(spark, tables_dir):
    return audits.approx_adset_cpi_quantiles(_funnel(spark, tables_dir))


def approx_distinct_adsets(spark, tables_dir):
    return audits.approx_distinct_adsets(_funnel(spark, tables_dir))


def _stats(spark, tables_dir):
    return {
        name: read_table(spark, tables_dir, name)
        for name in (STATS_FACEBOOK, STATS_IRON_SOURCE, STATS_DIGITAL_TURBINE, STATS_PINSIGHT)
    }


def facebook_campaign_daily(spark, tables_dir):
    return audits.facebook_campaign_daily(read_table(spark, tables_dir, STATS_FACEBOOK))


def iron_source_country_daily(spark, tables_dir):
    return audits.iron_source_country_daily(read_table(spark, tables_dir, STATS_IRON_SOURCE))


def stats_double_load_audit(spark, tables_dir):
    return audits.stats_double_load_audit(_stats(spark, tables_dir))


def unified_daily_network_stats(spark, tables_dir):
    return audits.unified_daily_network_stats(_stats(spark, tables_dir))


def spend_reconciliation(spark, tables_dir):
    return audits.spend_reconciliation(_funnel(spark, tables_dir), _stats(spark, tables_dir))


# ---------------------------------------------------------------- landed payloads


def payload_records(spark, tables_dir):
    return payload_reports.payload_records(_payloads(spark, tables_dir))


def payload_validation(spark, tables_dir):
    return payload_reports.payload_validation(_payloads(spark, tables_dir))


def current_payload_pages(spark, tables_dir):
    return payload_reports.current_payload_pages(_payloads(spark, tables_dir))


def normalize_facebook(spark, tables_dir):
    return payload_reports.normalize_facebook(_payloads(spark, tables_dir))


def normalize_iron_source(spark, tables_dir):
    return payload_reports.normalize_iron_source(_payloads(spark, tables_dir))


def normalize_digital_turbine(spark, tables_dir):
    return payload_reports.normalize_digital_turbine(_payloads(spark, tables_dir))


def normalize_digital_turbine_strict(spark, tables_dir):
    return payload_reports.normalize_digital_turbine(_payloads(spark, tables_dir), strict=True)


def normalize_pinsight(spark, tables_dir):
    return payload_reports.normalize_pinsight(_payloads(spark, tables_dir))


def facebook_redelivery_changes(spark, tables_dir):
    return payload_reports.facebook_redelivery_changes(_payloads(spark, tables_dir))


# ---------------------------------------------------------------- TSV staging


def tsv_parse_stage_lines(spark, tables_dir):
    return tsv_jobs.parse_stage_lines(read_table(spark, tables_dir, TSV_STAGE_LINES))


def tsv_export_roundtrip(spark, tables_dir, out_dir=None):
    """stats_facebook written as headerless TSV staging files (under ``out_dir``) and read back typed."""
    path = out_dir or scratch_dir(spark, "tsv_export")
    return tsv_jobs.tsv_roundtrip(spark, read_table(spark, tables_dir, STATS_FACEBOOK), path)


def daily_report_email(spark, tables_dir, day=DAILY_REPORT_DAY, matured_day=None,
                       adset_day=None, edition=EDITION, extract_dir=None):
    """Every section of the daily report as display lines; the funnel extract is written as its attachment."""
    from adpulse.plans.daily_report import daily_report

    return daily_report(_funnel(spark, tables_dir), _kpi(spark, tables_dir), day,
                        extract_dir or scratch_dir(spark, "daily_report_extract"),
                        matured_day=matured_day, adset_day=adset_day, edition=edition)


def payload_quarantine(spark, tables_dir):
    return payload_reports.payload_quarantine(_payloads(spark, tables_dir))


def missing_report_days(spark, tables_dir):
    return payload_reports.missing_report_days(_payloads(spark, tables_dir))


def install_cohort_curves(spark, tables_dir):
    return kpi.install_cohort_curves(_kpi(spark, tables_dir))


def report_restatement(spark, tables_dir, report_time="12:30"):
    return audits.report_restatement(_funnel(spark, tables_dir), report_time)


def load_status_log(spark, tables_dir):
    return audits.load_status_log(read_table(spark, tables_dir, LOAD_RUNS))


# ---------------------------------------------------------------- forecasts and causes


def cohort_revenue_forecast(spark, tables_dir):
    return forecasts.cohort_revenue_forecast(_kpi(spark, tables_dir))


def final_spend_estimate(spark, tables_dir, day=ESTIMATE_DAY, horizon=28):
    return forecasts.final_spend_estimate(_funnel(spark, tables_dir), day, horizon)


def unusual_spend(spark, tables_dir, weeks=8, k=5):
    return spend_changes.unusual_spend(_funnel(spark, tables_dir), weeks, k)


def cpi_change_effects(spark, tables_dir, day=DAILY_REPORT_DAY):
    return spend_changes.cpi_change_effects(_funnel(spark, tables_dir), day)


def adset_expected_return(spark, tables_dir, day=ADSET_REPORT_DAY, ltv_factor=fr.ADSET_LTV_FACTOR):
    return spend_changes.adset_expected_return(_funnel(spark, tables_dir), day, ltv_factor)


# ---------------------------------------------------------------- histories, repairs and summaries


def payload_field_history(spark, tables_dir):
    return payload_history.payload_field_history(_payloads(spark, tables_dir))


def campaign_name_history(spark, tables_dir):
    return payload_history.campaign_name_history(_payloads(spark, tables_dir))


def restore_missing_networks(spark, tables_dir, out_dir=None):
    """Campaigns whose rows lack a network; the repaired funnel is written under ``out_dir`` by date."""
    funnel = _funnel(spark, tables_dir)
    found = funnel_repair.missing_networks(funnel)
    write_partitioned(funnel_repair.restored_funnel(funnel, found), out_dir or scratch_dir(spark, "restored_funnel"))
    return found


def adset_activity_ranges(spark, tables_dir, ranges=None, summaries_dir=None):
    """Activity per date range, a list of (first, last) or by default the 28 days up to every date."""
    root = summaries_dir or scratch_dir(spark, "adset_activity")
    funnel = _funnel(spark, tables_dir)
    activity_summaries.store_daily_activity(spark, funnel, f"{root}/daily", f"{root}/staging")
    stored = spark.read.schema(activity_summaries.SUMMARY_SCHEMA).parquet(f"{root}/daily")
    wanted = (spark.createDataFrame([(as_date(a), as_date(b)) for a, b in ranges], "range_start date, range_end date") if ranges
              else activity_summaries.trailing_ranges(funnel.select("date")))
    return activity_summaries.activity_in_ranges(stored, wanted)
