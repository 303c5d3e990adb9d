"""Reading the warehouse tables.

Every table is one Parquet dataset named after the table inside a tables
directory (a local path or any Hadoop-compatible URI).  Reads are lazy and
never collected: column pruning and date filters reach the scan through
Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FUNNEL = "network_funnel"
KPI_SEGMENTS = "kpi_segment_daily"
LOAD_RUNS = "load_runs"
PAYLOADS = "report_payloads"
STATS_FACEBOOK = "stats_facebook"
STATS_IRON_SOURCE = "stats_iron_source"
STATS_DIGITAL_TURBINE = "stats_digital_turbine"
STATS_PINSIGHT = "stats_pinsight"
TSV_STAGE_LINES = "tsv_stage_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The named table of a tables directory."""
    return spark.read.parquet(table_path(tables_dir, name))
