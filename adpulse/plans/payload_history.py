"""What changed over time in the vendors' reports: their fields, and the names of their campaigns."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.plans.payload_reports import normalize_digital_turbine, normalize_facebook, normalize_iron_source

_TYPES = {dict: "object", list: "list", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def fields_of(body: str | None) -> set[tuple[str, str]] | None:
    """Every (field, JSON type) of a body, None if it isn't valid JSON.

    A field is the keys that lead to it, joined by '.', with '[]' for a list's elements.
    """
    def refuse(text: str):
        raise ValueError(text)

    try:
        # NaN and Infinity aren't JSON.
        found, open_ = set(), [("", json.loads(body, parse_constant=refuse, parse_int=float))]
    except (TypeError, ValueError, RecursionError):
        return None
    while open_:
        path, value = open_.pop()
        if isinstance(value, dict):
            inner = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        elif isinstance(value, list):
            inner = [(f"{path}[]", v) for v in value]
        else:
            continue
        found.update((field, _TYPES[type(v)]) for field, v in inner)
        open_.extend(inner)
    return found


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("field", pa.string()), ("type", pa.string())]))
    for batch in batches:
        fields = [[{"field": f, "type": t} for f, t in fields_of(body.as_py()) or ()] for body in batch["body"]]
        yield pa.record_batch([batch["network"], batch["report_date"], pa.array(fields, kind)], ["network", "report_date", "fields"])


def payload_field_history(payloads: DataFrame) -> DataFrame:
    """When every field of each network's reports first and last appeared, by JSON type.

    A field that vanished, appeared or changed its type shows by its dates, before
    a loader meets it.  `bodies` counts the bodies that hold it, however often.
    Bodies that aren't valid JSON count nowhere.
    """
    pages = payloads.select("network", "report_date", "body")
    described = pages.mapInArrow(_describe, "network string, report_date date, fields array<struct<field: string, type: string>>")
    # Sums by date come first, so that a field of every body meets as one row a date.
    daily = described.select("network", "report_date", F.inline("fields")).groupBy("network", "field", "type", "report_date").agg(F.count(F.lit(1)).alias("bodies"))
    return daily.groupBy("network", "field", "type").agg(
        F.min("report_date").alias("first_date"), F.max("report_date").alias("last_date"),
        F.count("report_date").alias("dates"), F.sum("bodies").alias("bodies"))


def campaign_name_history(payloads: DataFrame) -> DataFrame:
    """Under which name each vendor campaign ran, and from when to when.

    The newest report of a date decides the name on it.  valid_to is the day
    before the next name began and NULL for the current one; dates without a
    report don't end a name.
    """
    # The normalizers pass delivery_id on as it is, so here it carries when the page was fetched.
    dated = payloads.withColumn("delivery_id", F.col("fetched_at"))
    named = [rows.select("network", F.col(i).alias("campaign_id"), "date", F.col(name).alias("campaign_name"), F.col("delivery_id").alias("fetched_at"))
             for rows, i, name in ((normalize_facebook(dated), "campaign_id", "campaign_name"),
                                   (normalize_iron_source(dated), "campaign_id", "campaign_name"),
                                   (normalize_digital_turbine(dated), "campaignId", "campaignName"))]
    campaign = ["network", "campaign_id"]
    daily = reduce(DataFrame.unionByName, named).dropna(subset=[*campaign, "date", "campaign_name"]).groupBy(*campaign, "date").agg(
        F.max(F.struct("fetched_at", "campaign_name")).alias("last"))

    by_date = Window.partitionBy(*campaign).orderBy("date")
    name = F.col("last.campaign_name")
    changed = daily.select(*campaign, "date", name.alias("campaign_name"), (~name.eqNullSafe(F.lag(name).over(by_date))).cast("int").alias("new"))
    runs = changed.withColumn("run", F.sum("new").over(by_date)).groupBy(*campaign, "campaign_name", "run").agg(
        F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("days"))
    following = F.lead("valid_from").over(Window.partitionBy(*campaign).orderBy("valid_from"))
    return runs.select(*campaign, "valid_from", F.date_sub(following, 1).alias("valid_to"), "campaign_name", "days")
