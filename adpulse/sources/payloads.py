"""Landed vendor report pages.

A landed page is a row ``(delivery_id, network, account, report_date, page,
fetched_at, body)`` holding one HTTP response body.  Bodies are parsed once
into Spark's VARIANT type with ``try_parse_json`` (NULL for text that is not
JSON), so every later step - validity checks, envelope lookup, record
splitting and typed leaves - runs as JVM expressions without a schema guess
and without Python.

Each network wraps its records in an envelope key: ``performance`` for
Digital Turbine (one object or a list of objects) and ``data`` (a list) for
the others.  Leaves are read as text and cast by kind, because vendors send
numbers both as JSON numbers and as strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import decimal_text, integer_text, parse_grouped_integer

PERFORMANCE_NETWORK = "digital_turbine"

# Any valid body up to this size fits into a VARIANT, whose own limit is 128 MiB.
VARIANT_SURE_BYTES = 16 * 1024 * 1024

# Landed page columns.
PAGE_COLUMNS = ["delivery_id", "network", "account", "report_date", "page", "fetched_at", "body"]

# Facebook ad-level leaves, in stats_facebook column order, with their kind.
FACEBOOK_FIELDS = [
    ("account_name", "text"),
    ("account_id", "text"),
    ("campaign_name", "text"),
    ("campaign_id", "text"),
    ("adset_name", "text"),
    ("adset_id", "text"),
    ("ad_name", "text"),
    ("ad_id", "text"),
    ("frequency", "double"),
    ("impressions", "bigint"),
    ("clicks", "bigint"),
    ("reach", "bigint"),
    ("spend", "decimal(18,4)"),
]

# ironSource country child leaves (money arrives as integer cents in 'expense').
IRON_SOURCE_CHILD_FIELDS = [
    ("conversions", "bigint"),
    ("clicks", "bigint"),
    ("installs", "bigint"),
    ("country_code", "text"),
]

# Digital Turbine country leaves.
DIGITAL_TURBINE_COUNTRY_FIELDS = [
    ("spend", "decimal(18,4)"),
    ("installCount", "bigint"),
    ("preloadCount", "bigint"),
    ("clickCount", "bigint"),
    ("countryCode", "text"),
    ("cpi", "decimal(18,4)"),
    ("ctr", "double"),
]


def parsed(payloads: DataFrame, column: str = "v") -> DataFrame:
    """The pages with their body parsed to a VARIANT (NULL when the body is not one JSON value and nothing else).

    Spark's parser stops after the first value, so a body is parsed as the only
    element of a list and as the value of an object: text after it cannot close
    both.  An object may repeat a key, as JSON allows; the last value counts.
    That is a setting of the session, which this turns on.
    """
    payloads.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed, valued = F.try_parse_json(_in_list("body")), F.try_parse_json(_in_object("body"))
    values = payloads.withColumn("_values", F.try_variant_get(listed, "$", "array<variant>"))
    alone = (F.size("_values") == 1) & valued.isNotNull()
    return values.withColumn(column, F.when(alone, F.get("_values", F.lit(0)))).drop("_values")


def _in_list(body: Column | str) -> Column:
    return F.concat(F.lit("["), body, F.lit("]"))


def _in_object(body: Column | str) -> Column:
    return F.concat(F.lit('{"v":'), body, F.lit("}"))


def leaf_text(record: Column, name: str) -> Column:
    """A record's leaf as text (a JSON number gives its digits); NULL when missing or null."""
    return F.try_variant_get(record, f"$.{name}", "string")


def typed_leaf(record: Column, name: str, kind: str) -> Column:
    """A leaf cast by kind: text verbatim, integers and decimals only from numeric text."""
    text = leaf_text(record, name)
    if kind == "text":
        return text
    if kind == "bigint":
        return F.coalesce(integer_text(text), whole_number(record, name))
    return decimal_text(text, kind)


def whole_number(record: Column, name: str) -> Column:
    """A JSON number such as 1e3 or 12.0 by its value; NULL for a fraction and for any other leaf, text included."""
    kind = F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant"))
    value = F.try_variant_get(record, f"$.{name}", "double")
    return F.when(kind.rlike("^(FLOAT|DOUBLE|DECIMAL)") & (value == F.floor(value)), F.try_variant_get(record, f"$.{name}", "bigint"))


def grouped_count(record: Column, name: str) -> Column:
    """A count leaf that may be text with thousands separators."""
    return F.coalesce(parse_grouped_integer(leaf_text(record, name)), whole_number(record, name))


def leaf_is_bad_number(record: Column, name: str, kind: str) -> Column:
    """True when a numeric leaf is present but is not a number of its kind."""
    text = leaf_text(record, name)
    return text.isNotNull() & typed_leaf(record, name, kind).isNull()


def integer_id_text(record: Column, name: str) -> Column:
    """An integer id leaf as the integer's decimal text."""
    return typed_leaf(record, name, "bigint").cast("string")


def data_records(v: Column) -> Column:
    """The 'data' list as array<variant>; NULL when missing or not a list."""
    return F.try_variant_get(v, "$.data", "array<variant>")


def performance_records(v: Column) -> Column:
    """'performance' as array<variant>: a list as is, an object as a one-element list, else NULL."""
    as_list = F.try_variant_get(v, "$.performance", "array<variant>")
    as_object = F.try_variant_get(v, "$.performance", "map<string,variant>")
    return F.when(as_list.isNotNull(), as_list).when(
        as_object.isNotNull(), F.array(F.try_variant_get(v, "$.performance", "variant"))
    )


def envelope_records(v: Column, network: Column) -> Column:
    """The network's top-level records as array<variant>, NULL when its envelope key is missing."""
    return F.when(network == F.lit(PERFORMANCE_NETWORK), performance_records(v)).otherwise(data_records(v))


def too_large(v: Column, body: Column) -> Column:
    """True for a body that is valid JSON but larger than a VARIANT can hold.

    Only long bodies without a parsed value are looked at a second time.
    """
    suspect = v.isNull() & (F.octet_length(body) > VARIANT_SURE_BYTES)
    valid = (F.json_array_length(_in_list(body)) == 1) & F.json_object_keys(_in_object(body)).isNotNull()
    return F.when(suspect, F.coalesce(valid, F.lit(False))).otherwise(F.lit(False))


def record_count(v: Column, body: Column, network: Column) -> Column:
    """How many top-level records a page has, whatever its size; NULL without the network's envelope key."""
    key = F.when(network == F.lit(PERFORMANCE_NETWORK), F.get_json_object(body, "$.performance")).otherwise(F.get_json_object(body, "$.data"))
    counted = F.coalesce(F.json_array_length(key), F.when((network == F.lit(PERFORMANCE_NETWORK)) & key.startswith("{"), F.lit(1)))
    records = envelope_records(v, network)
    return F.when(records.isNotNull(), F.size(records)).when(too_large(v, body), counted)


def page_status(v: Column, body: Column, records: Column) -> Column:
    """'malformed', 'no_records_key', 'empty' or 'ok' for one page with that many records."""
    return (
        F.when(v.isNull() & ~too_large(v, body), F.lit("malformed"))
        .when(records.isNull(), F.lit("no_records_key"))
        .when(records == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
