"""Structured Streaming jobs.

* Running totals (funnel spend and installs per date and network, KPI sums
  per date and edition): a streaming aggregation with no watermark, so a row
  arriving late for any earlier date still counts, emitted in update mode and
  merged by key into the result table.  The state is bounded by the number of
  (date, group) keys, not by the number of rows.
* Page validation: stateless; each landed page is judged alone and merged by
  ``delivery_id`` into the result table, non-'ok' pages also into a
  quarantine table.
* Loaders: each micro-batch appends its pages to a landing table and what can
  be said about each page without its body to a table of facts.  It then
  decides the load of every report date it touched from the facts of *all*
  pages landed so far for those dates, and reads only the bodies of the pages
  to load, starting from the rows the
  date had before its first load (kept in a baseline table).  So the newest
  good fetch wins whatever the arrival order, an older fetch arriving later
  never replaces a newer one, and a date that cannot load keeps its starting
  rows.

All jobs run with ``trigger(availableNow=True)`` over everything available
and keep their progress in ``checkpoint_path``; every table write is
idempotent, so a restart neither loses nor re-applies rows.  Quarantine and
load-status outputs are append-only logs tagged with the micro-batch id; a
replayed micro-batch may log the same entry twice, never a different one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from adpulse.functions.numbers import lenient_number
from adpulse.operators.fetches import LANDED_IN, page_facts
from adpulse.plans import kpi
from adpulse.plans.loads import STATS_TABLE, plan_loads
from adpulse.plans.payload_reports import page_checks
from adpulse.schemas import PAYLOAD_SCHEMA, STATS_SCHEMAS, schema
from adpulse.sources.sinks import append_rows, by_partition, replace_partitions
from adpulse.streaming.sinks import ensure_table, merge_by_key, read_table, run_until_drained

FUNNEL_TOTALS_SCHEMA = schema("date date, network string, rows bigint, spend decimal(28,2), installs double")
KPI_TOTALS_SCHEMA = schema(
    "date date, edition string, dau bigint, dau_28 bigint, mhdau bigint, mhu bigint, installs bigint, "
    "sessions bigint, revenue double"
)
PAGE_STATUS_SCHEMA = schema(
    "delivery_id bigint, network string, account string, report_date date, page int, "
    "fetched_at timestamp_ntz, status string, records bigint"
)
DATES_SCHEMA = schema("date date")
LANDING_SCHEMA = StructType([*PAYLOAD_SCHEMA.fields, StructField(LANDED_IN, LongType())])


def _source(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    source_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def funnel_network_totals(rows: DataFrame) -> DataFrame:
    """Per (date, network): rows, spend and lenient installs (batch or streaming input)."""
    return rows.groupBy("date", "network").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum(lenient_number("installs")).alias("installs"),
    )


def _stream_totals(spark, source_path, result_path, checkpoint_path, aggregate, result_schema, keys,
                   max_files_per_trigger):
    ensure_table(spark, result_path, result_schema)
    totals = aggregate(_source(spark, source_path, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch.sparkSession, batch, result_path, result_schema, keys,
                     f"{checkpoint_path}.staging/{batch_id}")

    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_table(spark, result_path, result_schema)


def stream_funnel_network_totals(spark: SparkSession, source_path: str, result_path: str, checkpoint_path: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily spend and install totals per network current as funnel rows land."""
    return _stream_totals(spark, source_path, result_path, checkpoint_path, funnel_network_totals,
                          FUNNEL_TOTALS_SCHEMA, ["date", "network"], max_files_per_trigger)


def stream_kpi_daily_totals(spark: SparkSession, source_path: str, result_path: str, checkpoint_path: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep daily engagement totals per edition current as KPI segment rows land."""
    return _stream_totals(spark, source_path, result_path, checkpoint_path, kpi.daily_edition_totals,
                          KPI_TOTALS_SCHEMA, ["date", "edition"], max_files_per_trigger)


def stream_payload_validation(spark: SparkSession, source_path: str, result_path: str, quarantine_path: str,
                              checkpoint_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge every landed page as it arrives; non-'ok' pages also go to the quarantine table."""
    ensure_table(spark, result_path, PAGE_STATUS_SCHEMA, "report_date")
    checked = page_checks(_source(spark, source_path, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        staging = f"{checkpoint_path}.staging/{batch_id}"
        judged = merge_by_key(s, batch, result_path, PAGE_STATUS_SCHEMA, ["delivery_id"], f"{staging}/result", "report_date")
        append_rows(judged.where(F.col("status") != "ok").withColumn("batch_id", F.lit(batch_id)), quarantine_path)

    run_until_drained(checked, checkpoint_path, merge)
    return read_table(spark, result_path, PAGE_STATUS_SCHEMA)


def stream_load_payloads(spark: SparkSession, network: str, source_path: str, table_path: str,
                         checkpoint_path: str, work_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the network's stats table current as report pages land, in any order and any batching.

    ``work_path`` holds the landing, facts, baseline, quarantine and status tables.
    """
    table_schema = STATS_SCHEMAS[STATS_TABLE[network]]
    landing, facts, baseline = f"{work_path}/landing", f"{work_path}/facts", f"{work_path}/baseline"
    baseline_dates, quarantine, status = f"{work_path}/baseline_dates", f"{work_path}/quarantine", f"{work_path}/status"
    ensure_table(spark, baseline, table_schema)
    ensure_table(spark, baseline_dates, DATES_SCHEMA, None)
    pages = _source(spark, source_path, max_files_per_trigger).where(F.col("network") == F.lit(network))

    def load(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        staging = f"{checkpoint_path}.staging/{batch_id}"
        # Landed pages are only appended.  A replayed micro-batch appends identical copies in a
        # landing of its own; facts name the landing, so that one copy of a page is read.
        number = uuid.uuid4().int >> 65
        fresh_pages = batch.select(*[f.name for f in PAYLOAD_SCHEMA.fields]).dropDuplicates(["delivery_id"])
        by_partition(fresh_pages, "report_date").write.partitionBy("report_date").parquet(f"{landing}/{LANDED_IN}={number}")
        landed = s.read.schema(LANDING_SCHEMA).parquet(landing)
        judged = f"{facts}/{LANDED_IN}={number}"
        page_facts(landed.where(F.col(LANDED_IN) == number), network).drop(LANDED_IN).write.parquet(judged)
        # The dates of one micro-batch are few (calendar days), so they are fetched to prune reads.
        dates = [r[0] for r in s.read.parquet(judged).select("report_date").distinct().collect() if r[0]]
        if not dates:
            return
        known = {r[0] for r in read_table(s, baseline_dates, DATES_SCHEMA).where(F.col("date").isin(dates)).collect()}
        fresh = [d for d in dates if d not in known]
        if fresh:
            before = read_table(s, table_path, table_schema).where(F.col("date").isin(fresh))
            replace_partitions(s, before, baseline, f"{staging}/baseline", schema=table_schema)
            s.createDataFrame([(d,) for d in fresh], DATES_SCHEMA).write.parquet(
                f"{baseline_dates}/batch={batch_id}-{uuid.uuid4().hex}"
            )
        known_facts = s.read.parquet(facts).where(F.col("report_date").isin(dates))
        start = read_table(s, baseline, table_schema).where(F.col("date").isin(dates))
        plan = plan_loads(landed.where(F.col("report_date").isin(dates)), start, network, min(dates), max(dates),
                          rebuild_delivered=True, assessment_path=f"{staging}/assessment", facts=known_facts)
        append_rows(plan.quarantine.withColumn("batch_id", F.lit(batch_id)), quarantine)
        append_rows(plan.status.withColumn("batch_id", F.lit(batch_id)), status)
        replace_partitions(s, plan.content, table_path, f"{staging}/table", schema=table_schema, dates=dates)

    run_until_drained(pages, checkpoint_path, load)
    return read_table(spark, table_path, table_schema)
