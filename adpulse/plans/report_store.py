"""Stored daily reports that follow late funnel rows.

Reports are kept by run date, each in a Parquet table of its own.  When funnel
rows arrive late, only the run dates whose days they touch are computed again
and replaced.  Run dates without new rows are neither read nor written, so a
refresh costs as much as the days that changed.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.numbers import strict_integer, strict_real
from adpulse.operators.shapes import expand_to_run_dates
from adpulse.plans import funnel_reports as fr
from adpulse.sources.sinks import append_rows, fresh_folder, replace_partitions, write_partitioned


@dataclass(frozen=True)
class StoredReport:
    """How a report is computed for a range of run dates, and which days around a run date it reads."""

    backfill: Callable[[DataFrame, _dt.date, _dt.date], DataFrame]
    first: int
    last: int
    # The spend that a stored row stands for, in SQL.
    spend: str
    # Text columns that must hold numbers on all days read.
    strict: tuple[str, ...] = ()


REPORTS = {
    "network_overview": StoredReport(fr.network_overview_backfill, 0, 0, "CASE WHEN network <> 'Total' THEN spend END"),
    "matured_cohort": StoredReport(fr.matured_cohort_backfill, -25, -8, "spend", ("installs", "d7_retained", "total_predicted_value")),
    "best_adsets": StoredReport(fr.best_adsets_backfill, -14, -6, "spend"),
    "worst_adsets": StoredReport(fr.worst_adsets_backfill, -14, -6, "spend"),
    "spend_movers": StoredReport(fr.spend_movers_backfill, -1, 0, "spend_curr"),
}


def _days_read(report: StoredReport, run_dates: Iterable[_dt.date]) -> list[_dt.date]:
    return sorted({d + _dt.timedelta(days=i) for d in run_dates for i in range(report.first, report.last + 1)})


def failing_run_dates(funnel: DataFrame, report: StoredReport, run_dates: list[_dt.date]) -> dict[_dt.date, str]:
    """Run dates on which the report can't be computed, with the reason: text where a number must be."""
    if not report.strict or not run_dates:
        return {}
    bad = [F.when(F.col(c).isNotNull() & (strict_real(c) if c == "total_predicted_value" else strict_integer(c)).isNull(),
                  F.concat(F.lit(f"{c} is not a number: '"), c, F.lit("'"))) for c in report.strict]
    days = funnel.where(F.col("date").isin(_days_read(report, run_dates))).groupBy("date").agg(F.min(F.coalesce(*bad)).alias("reason")).where("reason IS NOT NULL")
    hit = expand_to_run_dates(days, "date", report.first, report.last, min(run_dates), max(run_dates))
    wanted = set(run_dates)
    # A row per run date at most.
    return {r.run_date: r.reason for r in hit.groupBy("run_date").agg(F.min("reason").alias("reason")).collect() if r.run_date in wanted}


def store_reports(spark: SparkSession, funnel: DataFrame, name: str, run_dates: list[_dt.date], store_path: str,
                  new_store: bool = False) -> dict[_dt.date, str]:
    """Computes a report for some run dates and replaces just those in the store.

    A run date that fails keeps what is stored; the failures are returned with
    their reasons.  With `new_store` the report must not be stored yet.
    """
    report = REPORTS[name]
    failed = failing_run_dates(funnel, report, run_dates)
    sound = [d for d in run_dates if d not in failed]
    if sound:
        days = funnel.where(F.col("date").isin(_days_read(report, sound)))
        rows = report.backfill(days, min(sound), max(sound)).where(F.col("run_date").isin(sound))
        if new_store:
            write_partitioned(rows, f"{store_path}/{name}", "run_date")
        else:
            replace_partitions(spark, rows, f"{store_path}/{name}", f"{store_path}_staging/{name}", "run_date", schema=rows.schema, dates=sound)
    return failed


def refresh_stale_reports(spark: SparkSession, funnel: DataFrame, new: Column, first_run: _dt.date, last_run: _dt.date,
                          store_path: str, log_path: str | None = None) -> DataFrame:
    """Recomputes the stored reports whose days the new rows of the funnel touch, and no others.

    `new` tells the rows that arrived since the last refresh; run dates lie
    between `first_run` and `last_run`.  Returns report, run_date, new_rows,
    status ('refreshed' or 'failed'), report_rows and spend of every stale
    report; with `log_path` they are appended there with the reasons.
    """
    # Counted once: a row per date with new rows.
    arrived_path = fresh_folder(f"{store_path}_staging/arrived")
    funnel.where(new).groupBy("date").agg(F.count(F.lit(1)).alias("new_rows")).write.parquet(arrived_path)
    arrived = spark.read.parquet(arrived_path)
    outcomes = []
    for name, report in REPORTS.items():
        touched = expand_to_run_dates(arrived, "date", report.first, report.last, first_run, last_run).groupBy("run_date").agg(F.sum("new_rows").alias("new_rows"))
        stale = {r.run_date: r.new_rows for r in touched.collect()}
        if not stale:
            continue
        failed = store_reports(spark, funnel, name, sorted(stale), store_path)
        status = spark.createDataFrame(
            [(name, d, n, "failed" if d in failed else "refreshed", failed.get(d)) for d, n in sorted(stale.items())],
            "report string, run_date date, new_rows bigint, status string, reason string")
        sound = sorted(set(stale) - set(failed))
        if not sound:
            outcomes.append(status.selectExpr("*", "CAST(NULL AS BIGINT) AS report_rows", "CAST(NULL AS DECIMAL(38,2)) AS spend"))
            continue
        stored = spark.read.parquet(f"{store_path}/{name}").where(F.col("run_date").isin(sound)).groupBy("run_date").agg(
            F.count(F.lit(1)).alias("report_rows"), F.sum(F.expr(report.spend)).cast("decimal(38,2)").alias("spend"))
        counted = F.when(F.col("status") == "refreshed", F.coalesce("report_rows", F.lit(0)))
        outcomes.append(status.join(stored, "run_date", "left").select(*status.columns, counted.cast("bigint").alias("report_rows"), "spend"))
    if not outcomes:
        return spark.createDataFrame([], "report string, run_date date, new_rows bigint, status string, report_rows bigint, spend decimal(38,2)")
    log = reduce(DataFrame.unionByName, outcomes)
    if log_path:
        append_rows(log, log_path)
    return log.drop("reason")
