"""Comparison helpers for tests: order-insensitive row multisets with a float tolerance."""

from __future__ import annotations

import datetime as _dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "network_funnel", "kpi_segment_daily", "report_payloads", "stats_facebook", "stats_iron_source",
    "stats_digital_turbine", "stats_pinsight", "tsv_stage_lines",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums that cancel out leave different remainders.
        return float(f"{v:.9g}") if abs(v) > 1e-12 else 0.0
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(spark_result, duck_result, label=""):
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    assert s_cols == d_cols, f"{label}: columns {s_cols} != {d_cols}"
    a, b = norm_rows(s_rows), norm_rows(d_rows)
    assert len(a) == len(b), f"{label}: {len(a)} rows != {len(b)} rows"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{label}: {len(mismatches)} differing rows, first {mismatches[:2]}"
