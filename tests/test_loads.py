"""Loads replace only what they should, fail safely, rerun idempotently, and streams equal batches.

The small landed pages, including the truncated and empty bodies, are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from adpulse.streaming.jobs import stream_load_payloads


def fb_row(day, account_id, ad, spend):
    return (day, "facebook", "A", account_id, "c", "10", "s", "100", "ad", ad, 1.0, 1, 1, 1, Decimal(spend))


def table_rows(spark, path, schema):
    df = spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_running_totals_with_late_rows_equal_batch(spark, sf001, scratch):
    from adpulse.streaming.jobs import funnel_network_totals, stream_funnel_network_totals, stream_payload_validation
    from adpulse.plans.payload_reports import page_checks

    funnel = spark.read.parquet(f"{sf001}/network_funnel.parquet")
    # Rows arrive in three files ordered by load time, so later files carry late rows for earlier dates.
    parts = funnel.withColumn("_part", F.ntile(3).over(Window.orderBy("loaded_at")))
    for i in (1, 2, 3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{scratch}/funnel/arrival={i}")
    got = stream_funnel_network_totals(spark, f"{scratch}/funnel", f"{scratch}/totals", f"{scratch}/ckpt",
                                       max_files_per_trigger=2)
    expected = funnel_network_totals(funnel)
    def rows(df):
        return sorted(((r.date, r.network, r.rows, r.spend, round(r.installs or 0, 6)) for r in df.collect()), key=repr)

    assert rows(got) == rows(expected)

    pages = spark.read.parquet(f"{sf001}/report_payloads.parquet")
    pages.repartition(3).write.parquet(f"{scratch}/pages")
    judged = stream_payload_validation(spark, f"{scratch}/pages", f"{scratch}/checked", f"{scratch}/quarantine",
                                       f"{scratch}/ckpt2", max_files_per_trigger=1)
    assert sorted(map(tuple, judged.collect())) == sorted(map(tuple, page_checks(pages).collect()))
    quarantined = spark.read.parquet(f"{scratch}/quarantine").select("delivery_id", "status").collect()
    assert quarantined and all(r.status != "ok" for r in quarantined)
