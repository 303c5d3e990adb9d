"""Literal cases for number parsing and display text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions import (
    count_text,
    lenient_number,
    money_text,
    parse_grouped_integer,
    parse_money_text,
    percent_text,
    ratio,
    round_half_even_cents,
)


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_lenient_numbers(spark):
    values = ["12", "12.0", " 7 ", "n/a", "1,200", "1d", "NaN", "inf", "", None, "-3.5e1", ".5", "+4"]
    got = _one(spark, values, lenient_number)
    assert got == [12.0, 12.0, 7.0, None, None, None, None, None, None, None, -35.0, 0.5, 4.0]


def test_money_and_counts(spark):
    assert _one(spark, [0.125, 2.675, -5.0, 1234.5, None], money_text, "double") == [
        "$0.12", "$2.67", "$-5.00", "$1,234.50", None]
    assert _one(spark, [1234567, 0, None], count_text, "bigint") == ["1,234,567", "0", None]
    assert _one(spark, [0.2471, 12.345678], percent_text, "double") == ["24.71%", "1234.57%"]


def test_round_half_even_cents(spark):
    assert _one(spark, [0.125, 0.135, 2.5, -0.125], round_half_even_cents, "double") == [0.12, 0.14, 2.5, -0.12]


def test_formatted_vendor_numbers(spark):
    assert _one(spark, ["$1,234.50", "abc", None, "$5"], parse_money_text) == [
        __import__("decimal").Decimal("1234.5000"), None, None, __import__("decimal").Decimal("5.0000")]
    assert _one(spark, ["1,020", "12.5", None], parse_grouped_integer) == [1020, None, None]


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0), (3.0, 2), (1.0, None)], "a double, b bigint")
    assert [r[0] for r in df.select(ratio("a", "b")).collect()] == [None, 1.5, None]


def _python_lenient(text):
    import math
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    value = float(text.strip())
    return value if math.isfinite(value) else None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789.+-eE ,naNif\t")), max_size=7) | st.none(),
                min_size=1, max_size=20))
def test_lenient_number_matches_python_parsing(spark, values):
    assert _one(spark, values, lenient_number) == [_python_lenient(v) for v in values]


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from adpulse.__main__ import main

    out = str(tmp_path / "overview")
    assert main(["network_overview", sf0001, "day=2024-02-13", "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and any(r.network == "Total" for r in rows)
