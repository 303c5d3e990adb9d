"""Queries without a DuckDB statement: accuracy, round trips and brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import urllib.parse
from decimal import Decimal

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from adpulse import jobs
from adpulse.plans import audits
from adpulse.sources.tsv import parse_lines
from adpulse.sources.vendor_api import fetch_reports, next_page, request_params


def test_cpi_quantiles_within_rank_error(spark, sf001):
    funnel = spark.read.parquet(f"{sf001}/network_funnel.parquet")
    got = {r.network: r for r in audits.approx_adset_cpi_quantiles(funnel).collect()}
    exact = duckdb.sql(f"""
        WITH g AS (
          SELECT network, campaign_name, coalesce(adset_name, '-') AS a, sum(spend) AS spend,
                 sum(CASE WHEN regexp_full_match(installs, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
                          THEN CAST(trim(installs) AS DOUBLE) END) AS inst
          FROM '{sf001}/network_funnel.parquet' WHERE network IS NOT NULL AND campaign_name IS NOT NULL GROUP BY ALL)
        SELECT network, list(CAST(spend AS DOUBLE) / inst ORDER BY CAST(spend AS DOUBLE) / inst) FROM g
        WHERE inst > 0 AND spend IS NOT NULL GROUP BY network""").fetchall()
    assert len(exact) == len(got)
    for network, values in exact:
        n = len(values)
        assert got[network].adsets == n
        e = max(1, math.ceil(0.01 * n))
        for q, value in ((0.5, got[network].cpi_p50), (0.9, got[network].cpi_p90)):
            r = math.ceil(q * n)
            lo, hi = values[max(1, r - e) - 1], values[min(n, r + e) - 1]
            assert lo - 1e-9 <= value <= hi + 1e-9, (network, q)


def test_distinct_adsets_within_five_percent(spark, sf001):
    funnel = spark.read.parquet(f"{sf001}/network_funnel.parquet")
    got = {(r.date, r.network): (r.rows, r.adsets) for r in audits.approx_distinct_adsets(funnel).collect()}
    exact = duckdb.sql(f"""
        SELECT date, network, count(*), count(DISTINCT CASE WHEN campaign_name IS NOT NULL AND adset_name IS NOT NULL
                                                            THEN [campaign_name, adset_name] END)
        FROM '{sf001}/network_funnel.parquet' WHERE network IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for d, network, rows, adsets in exact:
        r, a = got[(d, network)]
        assert r == rows and abs(a - adsets) <= max(1, 0.05 * adsets)


def test_funnel_extract_csv_round_trip(spark, sf001, scratch):
    rows = jobs.funnel_extract(spark, sf001, out_dir=f"{scratch}/extract")
    back = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .schema(rows.schema).csv(f"{scratch}/extract"))
    # CSV cannot tell an empty text from NULL when read back; compare them as equal.
    def key(r):
        return repr(tuple(None if v == "" else v for v in r))

    assert sorted(map(key, back.collect())) == sorted(map(key, rows.collect()))
    header = open(next(os.path.join(f"{scratch}/extract", f) for f in os.listdir(f"{scratch}/extract")
                       if f.endswith(".csv")), encoding="utf-8").readline().strip()
    assert header == ",".join(rows.columns)


def test_daily_report_sections_match_reports(spark, sf001, scratch):
    report = jobs.daily_report_email(spark, sf001, extract_dir=f"{scratch}/extract").collect()
    sections = [r.section for r in report]
    assert sections[0] == "network_overview" and sections[-1] == "attachment"
    overview = [r.cells for r in report if r.section == "network_overview" and r.line > 0]
    shown = [list(r) for r in jobs.network_overview_display(spark, sf001).collect()]
    assert overview == [[None if c is None else c for c in row] for row in shown]
    best = [r.cells for r in report if r.section == "best_adsets" and r.line > 0]
    ranked = [list(r)[2:] for r in jobs.adset_rankings_display(spark, sf001, day=jobs.DAILY_REPORT_DAY).collect() if r.ranking == "best"]
    assert best == ranked


def test_vendor_fetch_follows_pages(spark, scratch):
    """Made-up report bodies, stored as files whose names are the requests."""
    day = dt.date(2024, 1, 28)
    bodies = {
        ("facebook", "act_9", 1): json.dumps({"data": [{"ad_id": "1"}], "paging": {"cursors": {"after": "x"}}}),
        ("facebook", "act_9", 2): json.dumps({"data": [{"ad_id": "2"}]}),
        ("pinsight", "pi", 1): json.dumps({"data": [{"cost": "$1.00"}]}),
    }
    for (network, account, page), text in bodies.items():
        secret = {"facebook": {"access_token": ""}, "pinsight": {"api_key": ""}}[network]
        params = secret | request_params(network, account, day.isoformat()) | ({"after": "x"} if page == 2 else {})
        name = urllib.parse.unquote(f"{network}-{account}?{urllib.parse.urlencode(params)}")
        open(os.path.join(scratch, name), "w").write(text)
    urls = {f"{n}.url": f"file://{scratch}/{n}-{{account}}" for n in ("facebook", "pinsight")}
    got = fetch_reports(spark, [("facebook", "act_9", day), ("pinsight", "pi", day)], **urls).collect()
    assert {(r.network, r.account, r.page): r.body for r in got} == bodies and len(got) == 3
    assert len({r.fetched_at for r in got if r.network == "facebook"}) == 1
    assert next_page(bodies["facebook", "act_9", 1]) == "x"


def test_tsv_export_round_trip_at_scale(spark, sf001, scratch):
    stats = spark.read.parquet(f"{sf001}/stats_facebook.parquet")
    back = jobs.tsv_export_roundtrip(spark, sf001, out_dir=f"{scratch}/tsv")
    assert back.exceptAll(stats).count() == 0 and stats.exceptAll(back).count() == 0


_text = st.text(alphabet=st.sampled_from(list("ab \t\"é,'N\\") + ["漢"]), max_size=8)


def _stage_field(v):
    if v is None:
        return "\\N"
    if "\t" in v or v.startswith('"'):
        return '"' + v.replace('"', '""') + '"'
    return v


@settings(max_examples=25, deadline=None)
@given(st.lists(_text | st.none(), min_size=9, max_size=9))
def test_stage_line_parse_matches_fields(spark, texts):
    texts = [None if t == "\\N" else t for t in texts]
    line = "\t".join(["2024-01-02", *[_stage_field(t) for t in texts], "1.5", "10", "2", "\\N", "3.25"])
    lines = spark.createDataFrame([("f", 1, line)], "stage_file string, line_no bigint, line string")
    row = parse_lines(lines).collect()[0]
    text_columns = ("network", "account_name", "account_id", "campaign_name", "campaign_id",
                    "adset_name", "adset_id", "ad_name", "ad_id")
    assert row.error is None and [row[c] for c in text_columns] == texts
    assert (row.frequency, row.impressions, row.clicks, row.reach, row.spend) == (1.5, 10, 2, None, Decimal("3.2500"))
    bad = spark.createDataFrame([("f", 1, line.rsplit("\t", 1)[0]), ("f", 2, line.replace("\t10\t", "\t1,0\t"))],
                                "stage_file string, line_no bigint, line string")
    assert sorted(r.error for r in parse_lines(bad).collect()) == ["bad_value", "field_count"]
