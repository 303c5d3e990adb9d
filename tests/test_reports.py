"""Report order, edge cases on small funnels, backfills and plan shape.

The small funnel and KPI rows, including the badly formatted install counts, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse import jobs
from adpulse.operators.shapes import expand_to_run_dates, window_sums
from adpulse.plans import funnel_reports as fr
from adpulse.plans import kpi

D = dt.date(2024, 1, 28)
TS = dt.datetime(2024, 1, 29, 1, 0, 0)


def test_order_of_registered_reports(spark, sf001):
    ov = jobs.network_overview(spark, sf001).collect()
    assert ov[-1].network == "Total"
    spends = [r.spend for r in ov[:-1]]
    assert spends == sorted(spends, reverse=True)
    dates = [r.date for r in jobs.kpi_daily(spark, sf001).collect()]
    assert dates == sorted(dates, reverse=True) and len(dates) == 15
    movers = jobs.spend_movers(spark, sf001).collect()
    sizes = [abs(r.change) if r.change is not None else -1 for r in movers]
    assert sizes == sorted(sizes, reverse=True)


def _as_set(df):
    return sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("single,backfill,extra", [
    (fr.network_overview, fr.network_overview_backfill, {}),
    (fr.matured_cohort, fr.matured_cohort_backfill, {}),
    (fr.spend_movers, fr.spend_movers_backfill, {"rank": True}),
    (fr.best_adsets, fr.best_adsets_backfill, {"rank": True}),
])
def test_backfill_equals_single_dates(spark, sf001, single, backfill, extra):
    f = spark.read.parquet(f"{sf001}/network_funnel.parquet")
    start, end = dt.date(2024, 2, 1), dt.date(2024, 2, 4)
    got = backfill(f, start, end)
    if extra.get("rank"):
        got = got.drop("rank")
    union = None
    for i in range((end - start).days + 1):
        d = start + dt.timedelta(days=i)
        part = single(f, d).select(F.lit(d).alias("run_date"), "*")
        union = part if union is None else union.unionByName(part)
    assert _as_set(got) == _as_set(union)


def test_kpi_backfill_equals_single_dates(spark, sf001):
    k = spark.read.parquet(f"{sf001}/kpi_segment_daily.parquet")
    start, end = dt.date(2024, 2, 1), dt.date(2024, 2, 3)
    union = None
    for i in range(3):
        d = start + dt.timedelta(days=i)
        part = kpi.kpi_daily(k, d).select(F.lit(d).alias("run_date"), "*")
        union = part if union is None else union.unionByName(part)
    assert _as_set(kpi.kpi_daily_backfill(k, start, end)) == _as_set(union)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_reaches_scan_and_no_python(spark, sf001):
    plan = _plan(jobs.network_overview(spark, sf001))
    assert "PushedFilters" in plan and "date" in plan.split("PushedFilters")[1][:200]
    for name in ("matured_cohort", "best_adsets", "kpi_by_granularity", "spend_movers_backfill"):
        p = _plan(getattr(jobs, name)(spark, sf001))
        assert "PythonUDF" not in p and "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_ranked_backfill_limits_each_partition_before_the_shuffle(spark, sf001):
    df = jobs.best_adsets_backfill(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in _plan(df) and "Partial" in _plan(df)


def test_window_sums_equal_sums_over_replicated_days(spark):
    days = [("a", i, v) for i, v in [(0, 1), (1, None), (2, 4), (9, 8), (13, 16), (14, None), (30, 32)]] + [(None, 3, 64), (None, 5, 128), ("b", 40, 1)]
    daily = spark.createDataFrame([(k, D + dt.timedelta(days=i), v) for k, i, v in days], "k string, date date, v bigint")
    for window in [(-5, -2), (-1, 0), (0, 0), (-3, 4)]:
        around = (*window, D + dt.timedelta(days=2), D + dt.timedelta(days=33))
        want = expand_to_run_dates(daily, "date", *around).groupBy("k", "run_date").agg(F.sum("v").alias("v"))
        assert _as_set(window_sums(daily, ["k"], "date", ["v"], *around)) == _as_set(want)


def test_partitioned_writes_keep_few_files_per_date(spark, sf001, scratch):
    import os

    from adpulse.sources.sinks import write_partitioned

    write_partitioned(spark.read.parquet(f"{sf001}/stats_facebook.parquet"), f"{scratch}/t")
    dates = [d for d in os.listdir(f"{scratch}/t") if d.startswith("date=")]
    files = [len([f for f in os.listdir(f"{scratch}/t/{d}") if f.endswith(".parquet")]) for d in dates]
    assert len(dates) > 30 and max(files) <= 2
