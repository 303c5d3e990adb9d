"""Late rows, load history, missing reports and cohort curves against hand-computed values. All rows are made up."""

from __future__ import annotations

import datetime as dt

from adpulse.plans import audits, kpi, payload_reports

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restatement_splits_rows_at_the_report_time(spark):
    at = lambda hour, minute, second=0: dt.datetime(2024, 1, 2, hour, minute, second)
    rows = [(D(2024, 1, 1), "a", 10, "2", at(12, 30)), (D(2024, 1, 1), "a", 5, " 3 ", at(12, 30, 1)), (D(2024, 1, 1), "a", None, "n/a", at(13, 0)),
            (D(2024, 1, 1), None, 7, "1", at(1, 0)), (D(2024, 1, 1), "b", 4, None, at(9, 0))]
    funnel = spark.createDataFrame([(d, n, None if s is None else str(s), i, t) for d, n, s, i, t in rows],
                                   "date date, network string, spend string, installs string, loaded_at timestamp_ntz")
    found = _rows(audits.report_restatement(funnel.withColumn("spend", funnel.spend.cast("decimal(18,2)"))))
    assert [tuple(float(v) if hasattr(v, "as_tuple") else v for v in r) for r in found] == [
        (D(2024, 1, 1), "a", 2, 10.0, 15.0, 5.0, 2.0, 5.0, 5.0, 3.0), (D(2024, 1, 1), "b", 0, 4.0, 4.0, 0.0, 0.0, 0.0, None, None)]


def test_status_log_takes_the_last_run_as_it_is(spark):
    t = lambda hour: dt.datetime(2024, 1, 2, hour)
    runs = [(1, "a", D(2024, 1, 1), t(1), t(2), "loaded", None, 9), (2, "a", D(2024, 1, 1), t(3), None, "failed", "no pages", None),
            (3, "a", D(2024, 1, 1), t(3), None, None, None, None), (4, "b", D(2024, 1, 1), t(5), t(6), "loaded", "", 0)]
    found = audits.load_status_log(spark.createDataFrame(
        runs, "run_id bigint, network string, report_date date, started_at timestamp_ntz, finished_at timestamp_ntz, status string, reason string, rows_written bigint"))
    assert _rows(found) == [(D(2024, 1, 1), "a", 3, t(3), None, None, None, None, 3, t(1)), (D(2024, 1, 1), "b", 4, t(5), t(6), "loaded", "", 0, 1, t(5))]


def test_missing_days_are_stretches_between_good_fetches(spark):
    good, bad = '{"data": [{"cost": "$1"}]}', "{"
    pages = [("x", 1, good), ("x", 2, bad), ("x", 5, good), ("x", 5, bad), ("x", 6, good), ("y", 3, bad), ("y", 4, good), ("z", 7, good)]
    landed = spark.createDataFrame(
        [(i, "pinsight", a, D(2024, 1, day), 1, dt.datetime(2024, 1, day + 1, i), body) for i, (a, day, body) in enumerate(pages)],
        "delivery_id bigint, network string, account string, report_date date, page int, fetched_at timestamp_ntz, body string")
    assert _rows(payload_reports.missing_report_days(landed)) == [
        ("pinsight", "x", D(2024, 1, 2), D(2024, 1, 4), 3, 1), ("pinsight", "x", D(2024, 1, 7), D(2024, 1, 7), 1, 0),
        ("pinsight", "y", D(2024, 1, 3), D(2024, 1, 3), 1, 1), ("pinsight", "y", D(2024, 1, 5), D(2024, 1, 7), 3, 0)]


def test_cohort_curves_add_up_revenue_by_age(spark):
    rows = [("2024-01-01", "en", "Light", "exactly_0d", 8, 8, 2.0, 10), ("2024-01-01", "en", "Heavy", None, 5, 5, 9.0, 10),
            ("2024-01-03", "en", "Heavy", "exactly_2d", 4, 3, 1.0, 0), ("2024-01-03", "en", "heavy", "exactly_2d", 1, 7, None, None),
            ("2024-01-03", "en", "Heavy", "exactly_02d", 1, 1, 1.0, 0), ("2024-01-03", None, "Heavy", "exactly_0d", None, None, None, None),
            ("2024-01-03", "en", "Heavy", "exactly_1d", 9, 9, 9.0, 0)]  # no rows on its install date
    found = kpi.install_cohort_curves(spark.createDataFrame(
        rows, "dt string, edition string, fq28_segment string, days_since_install string, dau bigint, four_wau bigint, standard_ad_revenue double, installs bigint"))
    columns = ["edition", "install_date", "age", "installs", "dau", "mhu", "revenue", "revenue_to_date", "retention", "ltv"]
    assert found.columns == columns
    assert _rows(found) == [("en", D(2024, 1, 1), 0, 20, 8, 0, 2.0, 2.0, 0.4, 0.1), ("en", D(2024, 1, 1), 2, 20, 5, 3, 1.0, 3.0, 0.25, 0.15),
                            (None, D(2024, 1, 3), 0, 0, 0, 0, 0.0, 0.0, None, None)]
