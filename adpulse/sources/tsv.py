"""Headerless TSV staging lines.

The loaders stage rows as headerless tab-separated text in the table's column
order: '\\N' stands for NULL and a field holding a tab or a double quote is
wrapped in double quotes with inner quotes doubled.  Staged files are kept
as ``(stage_file, line_no, line)`` rows, so parsing is a column expression:

* one trailing carriage return is dropped;
* fields are cut with a single regular expression over the line plus a
  final tab: each match is either a quoted field (up to its closing quote)
  or a run of non-tab characters, followed by a tab, so every match
  consumes input and the matches tile the line;
* a quoted field loses its outer quotes and has doubled quotes read as one;
* any other text is kept verbatim, spaces and empty strings included.

Nothing leaves the JVM, so parsing scales with the number of lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN

NULL_TEXT = "\\N"
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^\t]*)\t'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"\z'
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# stats_facebook columns in staging order, with the kind each field is parsed as.
STATS_FACEBOOK_LAYOUT = [
    ("date", "date"),
    ("network", "text"),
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


def split_fields(line: Column) -> Column:
    """The raw fields of a TSV line as array<string>, quotes still on."""
    body = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_extract_all(F.concat(body, F.lit("\t")), F.lit(_FIELD), 1)


def field_value(raw: Column) -> Column:
    """A raw field's text: NULL for '\\N', unquoted for a quoted field, else verbatim."""
    unquoted = F.regexp_replace(F.regexp_replace(raw, r'^"|"$', ""), '""', '"')
    return F.when(raw == F.lit(NULL_TEXT), F.lit(None).cast("string")).when(raw.rlike(_QUOTED), unquoted).otherwise(raw)


def _typed(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) for one field text; NULL text is a valid NULL."""
    if kind == "text":
        return text, F.lit(True)
    if kind == "date":
        value = F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))
    elif kind == "bigint":
        value = F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
    else:
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(kind))
    return value, text.isNull() | value.isNotNull()


def parse_lines(lines: DataFrame, layout: Sequence[tuple[str, str]] = STATS_FACEBOOK_LAYOUT,
                line_col: str = "line", keep: Sequence[str] = ("stage_file", "line_no")) -> DataFrame:
    """Typed columns of ``layout`` plus ``error`` ('field_count', 'bad_value' or NULL) per line.

    On error every parsed column is NULL.
    """
    # Each step is its own projection so that a field's text is computed once
    # and the generated code of one step stays small.
    fields = lines.select(*keep, split_fields(F.col(line_col)).alias("_f"))
    unquoted = fields.select(*keep, F.size("_f").alias("_n"), F.transform("_f", field_value).alias("_t"))
    texts = unquoted.select(*keep, "_n", *[F.get(F.col("_t"), i).alias(f"_t{i}") for i in range(len(layout))])
    typed = [_typed(F.col(f"_t{i}"), kind) for i, (_, kind) in enumerate(layout)]
    values = texts.select(
        *keep,
        "_n",
        *[v.alias(name) for (v, _), (name, _) in zip(typed, layout)],
        *[ok.alias(f"_ok{i}") for i, (_, ok) in enumerate(typed)],
    )
    values_ok = F.lit(True)
    for i in range(len(layout)):
        values_ok = values_ok & F.col(f"_ok{i}")
    error = F.when(F.col("_n") != F.lit(len(layout)), F.lit("field_count")).when(~values_ok, F.lit("bad_value"))
    with_error = values.select(*keep, *[name for name, _ in layout], error.alias("error"))
    return with_error.select(
        *keep,
        *[F.when(F.col("error").isNull(), F.col(name)).alias(name) for name, _ in layout],
        "error",
    )
