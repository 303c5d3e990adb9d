"""The landing table: every fetched report page, as it came, under an id of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.schemas import PAYLOAD_SCHEMA
from adpulse.sources.sinks import append_rows
from adpulse.streaming.sinks import ensure_table, read_table


def land_pages(spark: SparkSession, fetched: DataFrame, landing_path: str) -> DataFrame:
    """Appends every fetched page to the landing table under a delivery_id of its own; returns the whole table.

    Ids lie above all ids landed before, so runs that land pages in one table
    must follow each other.
    """
    ensure_table(spark, landing_path, PAYLOAD_SCHEMA, None)
    last = read_table(spark, landing_path, PAYLOAD_SCHEMA).agg(F.max("delivery_id")).first()[0] or 0
    pages = fetched.withColumn("delivery_id", F.monotonically_increasing_id() + F.lit(last + 1))
    append_rows(pages.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOAD_SCHEMA.fields]), landing_path)
    return read_table(spark, landing_path, PAYLOAD_SCHEMA)
