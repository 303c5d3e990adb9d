"""Writers: TSV staging files, the CSV extract and date-partitioned tables.

Text options are set per write, never through the session, so the output
does not depend on who configured the session:

* TSV staging: no header, tab separator, '\\N' for NULL, quotes doubled,
  and white space never trimmed, so tabs, quotes, padded text, empty strings
  and Unicode survive a round trip; only a literal '\\N' text reads back NULL.
* CSV extract: UTF-8 with a header row, quotes doubled inside quoted fields.
* Tables are Parquet partitioned by ``date``.  Replacing dates stages the new
  content first and then swaps only those date partitions with a dynamic
  partition overwrite, so a failure before the swap leaves the table as it was
  and other dates are never touched.

Writers that are handed an output folder never replace what is already there
(a second write to the same folder fails); staging always goes to a new
folder made for that write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TSV_OPTIONS = {
    "sep": "\t",
    "header": "false",
    "nullValue": "\\N",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def fresh_folder(root: str) -> str:
    """A new folder name under ``root`` for one write."""
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def write_tsv(df: DataFrame, path: str) -> None:
    """Headerless TSV files in the DataFrame's column order, into a new folder."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """TSV files written by ``write_tsv``, read back with the declared schema."""
    return spark.read.schema(schema).options(**TSV_OPTIONS).option("multiLine", "true").option(
        "mode", "FAILFAST"
    ).csv(path)


def write_csv_extract(df: DataFrame, path: str) -> None:
    """A CSV dataset with a header row, UTF-8, quotes doubled inside quoted fields, into a new folder."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def by_partition(df: DataFrame, partition_col: str = "date") -> DataFrame:
    """Group rows by ``partition_col`` before a partitioned write, with adaptive sizing.

    Without this every task writes a file into every partition it holds rows
    of (tasks x dates small files).  The rebalance hint hash-partitions by the
    column and lets adaptive execution merge small partitions and split a
    large one into pieces of the advisory size, so a small date becomes one
    file and a very large date is still written by several tasks.
    """
    return df.hint("rebalance", partition_col)


def write_partitioned(df: DataFrame, path: str, partition_col: str = "date") -> None:
    """Create a new Parquet table partitioned by ``partition_col``."""
    by_partition(df, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(path)


def replace_partitions(spark: SparkSession, content: DataFrame, table_path: str, staging_root: str,
                       partition_col: str = "date", schema: StructType | None = None, dates: list | None = None) -> None:
    """Replace exactly the partitions present in ``content`` with its rows, and empty those of ``dates`` without any.

    ``content`` must hold the complete new rows of every partition it touches.
    It is written to a new folder under ``staging_root`` first, which also cuts
    its lineage from the table being replaced, then swapped in with a dynamic
    overwrite.  With a ``schema`` an empty content replaces nothing.
    """
    staging_path = fresh_folder(staging_root)
    by_partition(content, partition_col).write.mode("errorifexists").partitionBy(partition_col).parquet(staging_path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    staged = reader.parquet(staging_path)
    columns = [c for c in staged.columns if c != partition_col] + [partition_col]
    (
        staged.select(*columns).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )
    if dates:
        held = {r[0] for r in staged.select(partition_col).distinct().collect()}  # a row per touched date
        nothing = staged.select(*columns[:-1]).limit(0)
        for date in set(dates) - held - {None}:
            nothing.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{partition_col}={date}")


def append_rows(df: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Append rows to a Parquet table (quarantine and status logs)."""
    w = df.write.mode("append")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)
