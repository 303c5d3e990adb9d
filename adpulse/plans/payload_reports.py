"""Normalizing and checking landed vendor report pages.

The normalizers turn every landed page of one network into typed rows in the
layout of that network's stats table, keeping the page's ``delivery_id`` and
the 0-based positions of each record so that every row traces back to its
source.  A body that is not JSON or lacks its records list yields no rows.
Nested lists are unnested with ``posexplode`` / ``posexplode_outer`` in the
same projection, so no join is needed to put children beside parents.

The checks summarize fetches: which one is current per (network, account,
report_date), whether its pages are usable, and how re-deliveries changed
facebook spend.  They compute light facts per page first and aggregate them,
so bodies are shuffled only when they are part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.dates import parse_iso_date
from adpulse.functions.numbers import decimal_text
from adpulse.operators.fetches import FETCH_KEYS, REPORT_KEYS, assess_fetches
from adpulse.sources.payloads import (
    DIGITAL_TURBINE_COUNTRY_FIELDS,
    FACEBOOK_FIELDS,
    IRON_SOURCE_CHILD_FIELDS,
    data_records,
    envelope_records,
    grouped_count,
    integer_id_text,
    leaf_text,
    page_status,
    parsed,
    performance_records,
    record_count,
    typed_leaf,
)


def _network(payloads: DataFrame, network: str) -> DataFrame:
    return parsed(payloads.where(F.col("network") == F.lit(network)))


def normalize_facebook(payloads: DataFrame) -> DataFrame:
    """One row per element of each facebook page's 'data' list, typed like stats_facebook."""
    rows = _network(payloads, "facebook").select(
        "delivery_id", F.posexplode(data_records(F.col("v"))).alias("record_index", "r")
    )
    r = F.col("r")
    return rows.select(
        "delivery_id",
        F.col("record_index").cast("int"),
        parse_iso_date(leaf_text(r, "date_start")).alias("date"),
        F.lit("facebook").alias("network"),
        *[typed_leaf(r, name, kind).alias(name) for name, kind in FACEBOOK_FIELDS],
    )


def normalize_iron_source(payloads: DataFrame) -> DataFrame:
    """One row per (campaign record, country child); a campaign without children gives one row of NULLs."""
    campaigns = _network(payloads, "iron_source").select(
        "delivery_id", "report_date", F.posexplode(data_records(F.col("v"))).alias("record_index", "r")
    )
    children = campaigns.select(
        "*",
        F.posexplode_outer(F.try_variant_get(F.col("r"), "$.data", "array<variant>")).alias("child_index", "c"),
    )
    r, c = F.col("r"), F.col("c")
    expense = decimal_text(leaf_text(c, "expense"), "decimal(30,4)")
    return children.select(
        "delivery_id",
        F.col("record_index").cast("int"),
        F.col("child_index").cast("int"),
        F.col("report_date").alias("date"),
        F.lit("iron_source").alias("network"),
        leaf_text(r, "campaign_name").alias("campaign_name"),
        integer_id_text(r, "campaign_id").alias("campaign_id"),
        (expense / F.lit(100)).cast("decimal(18,4)").alias("spend"),
        *[typed_leaf(c, name, kind).alias(name) for name, kind in IRON_SOURCE_CHILD_FIELDS],
    )


def normalize_digital_turbine(payloads: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (performance record, campaign, country); a campaign without countries gives one row.

    'performance' may be one object (record 0) or a list.  In strict mode only
    the first performance record of a page is read and ``perf_index`` is not
    returned.
    """
    perf = performance_records(F.col("v"))
    if strict:
        perf = F.slice(perf, 1, 1)
    perfs = _network(payloads, "digital_turbine").select(
        "delivery_id", "report_date", F.posexplode(perf).alias("perf_index", "p")
    )
    campaigns = perfs.select(
        "*",
        F.posexplode(F.try_variant_get(F.col("p"), "$.campaigns", "array<variant>")).alias("campaign_index", "cmp"),
    )
    countries = campaigns.select(
        "*",
        F.posexplode_outer(F.try_variant_get(F.col("cmp"), "$.countries", "array<variant>")).alias(
            "country_index", "c"
        ),
    )
    cmp, c = F.col("cmp"), F.col("c")
    indexes = ["perf_index"] if not strict else []
    return countries.select(
        "delivery_id",
        *[F.col(i).cast("int") for i in indexes],
        F.col("campaign_index").cast("int"),
        F.col("country_index").cast("int"),
        F.col("report_date").alias("date"),
        F.lit("digital_turbine").alias("network"),
        leaf_text(cmp, "campaignName").alias("campaignName"),
        integer_id_text(cmp, "campaignId").alias("campaignId"),
        *[typed_leaf(c, name, kind).alias(name) for name, kind in DIGITAL_TURBINE_COUNTRY_FIELDS],
    )


def normalize_pinsight(payloads: DataFrame) -> DataFrame:
    """One row per Pinsight record: cost from '$1,234.50' text, conversions from '1,020' text.

    Text that is still not a number once '$' and ',' are removed gives a NULL
    value and an error ('bad_cost' wins when both are bad); a missing leaf is
    NULL without an error.
    """
    rows = _network(payloads, "pinsight").select(
        "delivery_id", "report_date", F.posexplode(data_records(F.col("v"))).alias("record_index", "r")
    )
    cost_text = leaf_text(F.col("r"), "cost")
    conv_text = leaf_text(F.col("r"), "conversions")
    cost = decimal_text(F.regexp_replace(cost_text, r"[$,]", ""), "decimal(18,4)")
    conversions = grouped_count(F.col("r"), "conversions")
    error = F.when(cost_text.isNotNull() & cost.isNull(), F.lit("bad_cost")).when(
        conv_text.isNotNull() & conversions.isNull(), F.lit("bad_conversions")
    )
    return rows.select(
        "delivery_id",
        F.col("record_index").cast("int"),
        F.col("report_date").alias("date"),
        F.lit("pinsight").alias("network"),
        cost.alias("cost"),
        conversions.alias("conversions"),
        error.alias("error"),
    )


def payload_records(payloads: DataFrame) -> DataFrame:
    """Every landed body split into its top-level records (as JSON text) under the network's envelope key."""
    recs = envelope_records(F.col("v"), F.col("network"))
    return parsed(payloads).select(
        "delivery_id", "network", F.posexplode(recs).alias("record_index", "r")
    ).select("delivery_id", "network", F.col("record_index").cast("int"), F.to_json("r").alias("record"))


def page_checks(payloads: DataFrame) -> DataFrame:
    """Per landed page, judged alone: status and top-level record count (NULL unless 'ok')."""
    counted = parsed(payloads).withColumn("_n", record_count(F.col("v"), F.col("body"), F.col("network")))
    checked = counted.select(
        *[c for c in payloads.columns if c != "body"], page_status(F.col("v"), F.col("body"), F.col("_n")).alias("status"), "_n",
    )
    return checked.withColumn(
        "records", F.when(F.col("status") == "ok", F.col("_n")).cast("bigint")
    ).drop("_n")


def payload_validation(payloads: DataFrame) -> DataFrame:
    """Per (network, account, report_date): fetch count and the latest fetch's pages, repeats and status."""
    pages = page_checks(payloads)
    per_page = pages.withColumn("_records", F.coalesce(F.col("records"), F.lit(0))).groupBy(
        *FETCH_KEYS, "page"
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max((F.col("status") == "malformed").cast("int")).alias("malformed"),
        F.max((F.col("status") == "no_records_key").cast("int")).alias("no_key"),
        F.min_by("_records", "delivery_id").alias("records"),
    )
    per_fetch = per_page.groupBy(*FETCH_KEYS).agg(
        F.count(F.lit(1)).alias("pages"),
        (F.sum("copies") - F.count(F.lit(1))).alias("duplicate_pages"),
        F.max("malformed").alias("malformed"),
        F.max("no_key").alias("no_key"),
        F.sum("records").alias("records"),
    )
    status = (
        F.when(F.col("malformed") == 1, F.lit("malformed"))
        .when(F.col("no_key") == 1, F.lit("no_records_key"))
        .when(F.col("records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    latest = F.struct("fetched_at", "pages", "duplicate_pages", status.alias("status"), "records")
    per_key = per_fetch.groupBy(*REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.max_by(latest, "fetched_at").alias("l"),
    )
    return per_key.select(
        *REPORT_KEYS,
        "fetches",
        F.col("l.fetched_at").alias("latest_fetched_at"),
        F.col("l.pages").alias("pages"),
        F.col("l.duplicate_pages").alias("duplicate_pages"),
        F.col("l.status").alias("status"),
        F.when(F.col("l.status") == "ok", F.col("l.records")).cast("bigint").alias("records"),
    )


def current_payload_pages(payloads: DataFrame) -> DataFrame:
    """The pages of the newest fetch of each (network, account, report_date), each page once (smallest delivery_id)."""
    light = payloads.select(*FETCH_KEYS, "page", "delivery_id")
    latest = light.groupBy(*REPORT_KEYS).agg(F.max("fetched_at").alias("fetched_at"))
    winners = (
        light.join(latest, FETCH_KEYS, "left_semi")
        .groupBy(*FETCH_KEYS, "page")
        .agg(F.min("delivery_id").alias("delivery_id"))
        .select("delivery_id")
    )
    # Outdated and repeated pages are the fewer ones, and no body moves while their ids can be broadcast.
    others = light.select("delivery_id").join(winners, "delivery_id", "left_anti")
    return payloads.where(F.col("delivery_id").isNotNull()).join(others, "delivery_id", "left_anti").select(
        "delivery_id", "network", "account", "report_date", "page", "fetched_at", "body"
    )


def facebook_redelivery_changes(payloads: DataFrame) -> DataFrame:
    """Per facebook (account, report_date) with two or more good fetches: spend of the first and of the last."""
    spend = F.aggregate(
        data_records(F.col("v")),
        F.lit(None).cast("decimal(38,4)"),
        lambda acc, r: F.when(
            typed_leaf(r, "spend", "decimal(18,4)").isNull(), acc
        ).otherwise(F.coalesce(acc, F.lit(0).cast("decimal(38,4)")) + typed_leaf(r, "spend", "decimal(18,4)")),
    )
    # A good fetch has no differing copies of a page, so any copy's spend is the page's.
    per_fetch, _ = assess_fetches(payloads, "facebook", {"spend": spend})
    per_fetch = per_fetch.where("good")
    per_key = per_fetch.groupBy("account", "report_date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("spend", "fetched_at").alias("first_spend"),
        F.max_by("spend", "fetched_at").alias("last_spend"),
    ).where(F.col("fetches") >= 2)
    return per_key.select(
        "account", "report_date", "fetches", "first_fetched_at", "last_fetched_at",
        F.col("first_spend").cast("decimal(38,4)").alias("first_spend"),
        F.col("last_spend").cast("decimal(38,4)").alias("last_spend"),
        (F.col("last_spend") - F.col("first_spend")).cast("decimal(38,4)").alias("change"),
    )


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Every fetch a loader would set aside, across networks, with its pages and the reason.

    Reasons, first match wins: 'malformed' (a page is not JSON), 'too_large'
    (valid, but beyond what can be parsed),
    'no_records_key', 'conflicting_pages' (copies of a page differ),
    'bad_number', 'wrong_date' (a facebook record of another day) and 'empty'.
    """
    fetches, _ = assess_fetches(payloads)
    return fetches.where(~F.col("good")).select(*FETCH_KEYS, "pages", "reason")


def missing_report_days(payloads: DataFrame) -> DataFrame:
    """Per account, every unbroken stretch of days without a good fetch, so that they can be requested again.

    Looked at are the days from the account's first report to the last report
    of its network.  ``bad_days`` counts the days of a stretch that have a
    fetch, though no good one.  Each good day opens a stretch that ends before
    the next good day, so no calendar is built.
    """
    fetches, _ = assess_fetches(payloads)
    days = fetches.groupBy(*REPORT_KEYS).agg(F.max("good").alias("good"))
    ends = days.groupBy("network").agg(F.max("report_date").alias("last_day"))
    account = Window.partitionBy("network", "account")
    stretch = F.count(F.when(F.col("good"), 1)).over(account.orderBy("report_date"))
    stretches = days.withColumn("stretch", stretch).groupBy("network", "account", "stretch").agg(
        F.min("report_date").alias("first_day"),
        F.max(F.when(F.col("good"), F.col("report_date"))).alias("good_day"),
        F.count(F.when(~F.col("good"), 1)).alias("bad_days"),
    )
    bounded = stretches.withColumn("next_good", F.lead("good_day").over(account.orderBy("stretch"))).join(ends, "network")
    gaps = bounded.select(
        "network", "account",
        F.coalesce(F.date_add("good_day", 1), "first_day").alias("gap_start"),
        F.coalesce(F.date_sub("next_good", 1), "last_day").alias("gap_end"),
        "bad_days",
    ).where(F.col("gap_start") <= F.col("gap_end"))
    return gaps.select(
        "network", "account", "gap_start", "gap_end",
        (F.datediff("gap_end", "gap_start") + 1).cast("bigint").alias("days"), "bad_days",
    )
