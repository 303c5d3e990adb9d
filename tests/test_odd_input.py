"""Legal but unusual input: long quoted fields, carriage returns, repeated JSON keys, huge numbers, null dates. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adpulse.functions.numbers import is_strict_integer, strict_integer_or_fail, strict_real_or_fail
from adpulse.plans.payload_reports import payload_quarantine
from adpulse.plans.tsv_jobs import stage_reload_rows, tsv_roundtrip
from adpulse.sources.payloads import parsed
from adpulse.sources.tsv import split_fields
from adpulse.sources.vendor_api import VendorReportReader, ReportRequest, TRANSPORTS


def test_long_quoted_field(spark):
    field = '"' + "x" * 20_000 + '""' * 20_000 + '"'
    row = spark.createDataFrame([(f"a\t{field}\tb",)], "line string").select(split_fields(F.col("line")).alias("f")).first()
    assert row.f == ["a", field, "b"]


def test_repeated_json_key_is_valid(spark):
    pages = spark.createDataFrame([('{"a":1,"a":2}',), ('{"a":',)], "body string")
    assert [r.v is None for r in parsed(pages).select(F.col("v").cast("string").alias("v")).collect()] == [False, True]


@pytest.mark.parametrize("text, cast", [("9" * 20, strict_integer_or_fail), ("1e50", strict_real_or_fail)])
def test_numbers_out_of_range_fail(spark, text, cast):
    with pytest.raises(Exception, match="is not a"):
        spark.createDataFrame([(text,)], "t string").select(cast("t", "installs")).collect()


def test_line_break_is_no_digit(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(is_strict_integer("t").alias("ok")).collect()
    assert [r.ok for r in rows] == [True, False]


def test_invalid_lines_of_every_file_are_set_aside(spark):
    lines = spark.createDataFrame([("other.tsv", 1, "2024/03/12\tfacebook"), ("other.tsv", 2, "x\ty")], "stage_file string, line_no long, line string")
    rows, quarantine = stage_reload_rows(lines, dt.date(2024, 3, 12))
    assert rows.count() == 0
    assert {r.line_no for r in quarantine.collect()} == {1, 2}


def test_pages_that_lead_back_fail_the_fetch(monkeypatch):
    class Circle:
        def __init__(self, options):
            pass

        def fetch(self, network, account, day, page, successor):
            return '{"data": [], "paging": {"next": "https://example.com/again"}}'

    monkeypatch.setitem(TRANSPORTS, "circle", Circle)
    with pytest.raises(RuntimeError, match="leads back"):
        list(VendorReportReader({"transport": "circle"}).read(ReportRequest("facebook", "act_1", "2024-01-01")))


def test_a_body_too_large_to_parse_is_not_malformed(spark):
    """160 MB of made-up records, once whole and once cut off."""
    records = F.repeat(F.concat(F.lit('{"a":"'), F.repeat(F.lit("x"), 1000), F.lit('"},')), 160_000)
    df = spark.range(2).select(
        F.col("id").alias("delivery_id"), F.lit("pinsight").alias("network"), F.col("id").cast("string").alias("account"),
        F.lit(1).alias("page"), F.lit("2024-01-28").cast("date").alias("report_date"), F.lit("2024-01-29").cast("timestamp_ntz").alias("fetched_at"),
        F.concat(F.lit('{"data":['), records, F.when(F.col("id") == 0, "{}]}").otherwise("")).alias("body"))
    assert sorted((r.account, r.reason) for r in payload_quarantine(df).collect()) == [("0", "too_large"), ("1", "malformed")]
