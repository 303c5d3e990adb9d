"""Idempotent micro-batch sinks for Structured Streaming.

Every streaming job here writes through ``foreachBatch`` into Parquet tables
partitioned by a date column, and every write is a *merge by key* into the
partitions the micro-batch touches:

    new partition = (current rows of the partition not matching an update key)
                    + updates

staged under a per-batch folder and swapped in with a dynamic partition
overwrite.  Replaying a micro-batch (after a failure or a restart from the
checkpoint) therefore rewrites the same content, and replaying the whole
stream from scratch converges to the same table.  Key comparison is
null-safe, so a NULL key (for example a NULL network) is its own group.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adpulse.sources.sinks import fresh_folder, replace_partitions


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_col: str | None = "date") -> None:
    """Create an empty table at ``path`` (partitioned by ``partition_col``) unless one exists."""
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
    except Exception:
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        if partition_col:
            writer = writer.partitionBy(partition_col)
        writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def merge_by_key(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    schema: StructType,
    keys: Sequence[str],
    staging_path: str,
    partition_col: str = "date",
) -> DataFrame:
    """Upsert ``updates`` (complete rows of ``schema``) by ``keys`` into the table's touched partitions.

    The updates are computed once, into the staging folder; returns them as read from there.
    """
    staged = f"{fresh_folder(f'{staging_path}_updates')}/rows"
    updates.select(*[f.name for f in schema.fields]).write.parquet(staged)
    updates = read_table(spark, staged, schema)
    current = read_table(spark, table_path, schema)
    touched = updates.select(F.col(partition_col).alias("touched")).distinct()
    u = updates.alias("u")
    same_key = functools.reduce(operator.and_, [F.col(f"c.{k}").eqNullSafe(F.col(f"u.{k}")) for k in keys])
    kept = (
        current.join(touched, F.col(partition_col).eqNullSafe(F.col("touched")), "left_semi")
        .alias("c")
        .join(u.select(*keys).alias("u"), same_key, "left_anti")
    )
    content = kept.select(*[f.name for f in schema.fields]).unionByName(updates)
    replace_partitions(spark, content, table_path, staging_path, partition_col, schema=schema)
    return updates


def run_until_drained(writer_stream, checkpoint_path: str, batch_fn):
    """Run a streaming DataFrame through ``batch_fn`` until all available input is processed."""
    query = (
        writer_stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
