"""Forecasts, causes and histories on a few made-up rows, against values worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adpulse import jobs
from tests.test_reports import D


def on(days):
    return D + dt.timedelta(days=days)


def test_activity_of_ranges_stays_within_its_error(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/network_funnel.parquet").where("network IS NOT NULL")
    got = {(r.range_end, r.network): r for r in jobs.adset_activity_ranges(spark, sf001, summaries_dir=scratch).collect()}
    first = dt.date(2024, 2, 10)
    last = first + dt.timedelta(days=27)
    part = rows.where(F.col("date").between(first, last))
    counted = {r.network: r for r in part.groupBy("network").agg(F.count("*").alias("rows"), F.countDistinct("campaign_name", "adset_name").alias("adsets")).collect()}
    spend = {}
    for r in part.dropna(subset=["campaign_name", "adset_name"]).groupBy("network", "campaign_name", "adset_name", "date").agg(F.sum("spend").alias("s")).where("s IS NOT NULL").collect():
        spend.setdefault(r.network, []).append(float(r.s))
    for network, exact in counted.items():
        r, values = got[last, network], sorted(spend.get(network, []))
        n = len(values)
        assert (r["rows"], r.adset_days) == (exact["rows"], n) and abs(r.adsets - exact.adsets) <= max(1, 0.05 * exact.adsets)
        off = max(1, math.ceil(0.03 * n))
        for q, value in ((0.5, r.spend_p50), (0.9, r.spend_p90)):
            rank = math.ceil(q * n)
            assert values[max(rank - off, 1) - 1] <= value <= values[min(rank + off, n) - 1]
