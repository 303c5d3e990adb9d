"""TSV staging jobs for the facebook stats table: parsing, reloading a day and round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.dates import as_date
from adpulse.schemas import STATS_FACEBOOK_SCHEMA
from adpulse.sources.sinks import read_tsv, write_tsv
from adpulse.sources.tsv import STATS_FACEBOOK_LAYOUT, parse_lines

STATS_FACEBOOK_COLUMNS = [name for name, _ in STATS_FACEBOOK_LAYOUT]


def parse_stage_lines(lines: DataFrame) -> DataFrame:
    """One typed stats_facebook row per staged line, with an error for lines that cannot load."""
    return parse_lines(lines)


def stage_reload_rows(lines: DataFrame, day) -> tuple[DataFrame, DataFrame]:
    """(rows, quarantine) for reloading day D from staged lines.

    rows are the valid lines dated D, repeats included.  quarantine lists the
    invalid lines (stage_file, line_no, reason) of all files, since an invalid
    line may have been meant for any date.
    """
    d = as_date(day)
    parsed = parse_lines(lines)
    rows = parsed.where(F.col("error").isNull() & (F.col("date") == F.lit(d))).select(*STATS_FACEBOOK_COLUMNS)
    quarantine = parsed.where(F.col("error").isNotNull()).select(
        "stage_file", "line_no", F.col("error").alias("reason"), F.lit(d).alias("date")
    )
    return rows, quarantine


def tsv_roundtrip(spark: SparkSession, stats: DataFrame, path: str) -> DataFrame:
    """Write the rows as headerless TSV staging files under ``path`` and read them back typed."""
    write_tsv(stats.select(*STATS_FACEBOOK_COLUMNS), path)
    return read_tsv(spark, path, STATS_FACEBOOK_SCHEMA)
