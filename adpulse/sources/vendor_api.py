"""Fetching vendor daily reports as a distributed Spark source.

``vendor_reports`` is a Python data source with one input partition per
(network, account, report date).  Each partition requests its report for
that single day, follows the vendor's paging until no successor is
announced, and yields one row per page:

    network, account, report_date, page, fetched_at, body

All pages of one fetch share ``fetched_at``.  Fetches run on the executors in
parallel; a retried task simply fetches again, and later loads keep the
newest good fetch, so repeats are harmless.

Pages come by GET requests with each network's date parameters.  Credentials
are read on the executor from environment variables whose *names* are given as
options, so secrets never appear in plans or logs.
"""

from __future__ import annotations

import datetime as _dt
import json
import os
import shutil
import tempfile
import urllib.parse
import urllib.request
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from adpulse.sources.landing import land_pages

SOURCE_NAME = "vendor_reports"
SCHEMA = "network string, account string, report_date date, page int, fetched_at timestamp_ntz, body string"

# Ad-level fields requested from the facebook insights endpoint, in table order.
FACEBOOK_FIELDS = (
    "account_name,account_id,campaign_name,campaign_id,adset_name,adset_id,"
    "ad_name,ad_id,frequency,impressions,clicks,reach,spend"
)
# Rows per facebook page; further rows come on the pages named by 'paging'.
FACEBOOK_PAGE_SIZE = 3000


class ReportRequest(InputPartition):
    def __init__(self, network: str, account: str, day: str):
        super().__init__((network, account, day))
        self.network, self.account, self.day = network, account, day


def request_params(network: str, account: str, day: str) -> dict[str, str]:
    """Query parameters of one network's report request for a single day."""
    if network == "facebook":
        return {"time_range[since]": day, "time_range[until]": day, "level": "ad",
                "limit": str(FACEBOOK_PAGE_SIZE), "fields": FACEBOOK_FIELDS}
    if network == "iron_source":
        return {"start_date": day, "end_date": day, "add_campaign_name": "1"}
    if network == "digital_turbine":
        return {"startDate": day, "endDate": day}
    return {"start_date": day, "end_date": day}


def next_page(body: str) -> str | None:
    """The successor announced by a page (facebook 'paging'), or None on the last page."""
    try:
        paging = json.loads(body).get("paging") or {}
    except (ValueError, AttributeError):
        return None
    if paging.get("next"):
        return paging["next"]
    return (paging.get("cursors") or {}).get("after")


class HttpTransport:
    def __init__(self, options: dict[str, str]):
        self.options = options

    def _auth(self, network: str) -> tuple[dict[str, str], dict[str, str]]:
        secret = os.environ.get(self.options.get(f"{network}.credential_env", ""), "")
        if network == "facebook":
            return {"access_token": secret}, {}
        if network == "pinsight":
            return {"api_key": secret}, {}
        return {}, {"Authorization": f"Basic {secret}"}

    def fetch(self, network, account, day, page, successor):
        if page > 1 and successor and successor.startswith("http"):
            url = successor
            headers: dict[str, str] = {}
        else:
            params, headers = self._auth(network)
            params.update(request_params(network, account, day))
            if successor:
                params["after"] = successor
            base = self.options[f"{network}.url"].replace("{account}", urllib.parse.quote(account))
            url = f"{base}?{urllib.parse.urlencode(params)}"
        req = urllib.request.Request(url, headers=headers)
        with urllib.request.urlopen(req, timeout=float(self.options.get("timeout", "60"))) as resp:
            return resp.read().decode("utf-8")


# Further transports may be added under a name of their own.
TRANSPORTS = {"http": HttpTransport}


class VendorReportReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)
        self.requests = json.loads(self.options.get("requests", "[]"))

    def partitions(self):
        return [ReportRequest(n, a, d) for n, a, d in self.requests]

    def read(self, partition: ReportRequest) -> Iterator[tuple]:
        transport = TRANSPORTS[self.options.get("transport", "http")](self.options)
        fetched_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        day = _dt.date.fromisoformat(partition.day)
        page, successor = 1, None
        seen = set()
        while True:
            body = transport.fetch(partition.network, partition.account, partition.day, page, successor)
            if body is None:
                return
            yield (partition.network, partition.account, day, page, fetched_at, body)
            successor = next_page(body)
            if not successor:
                return
            if successor in seen:
                raise RuntimeError(f"{partition.network} {partition.account} {partition.day}: page {page} leads back to an earlier page")
            seen.add(successor)
            page += 1


class VendorReportDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return VendorReportReader(self.options)


def _ship_code(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (cluster executors install it instead)."""
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_adpulse_code_shipped", False):
        return
    package_dir = Path(__file__).resolve().parent.parent
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="adpulse-code-"), "adpulse"), "zip",
        root_dir=package_dir.parent, base_dir=package_dir.name,
    )
    sc.addPyFile(archive)
    sc._adpulse_code_shipped = True


def fetch_reports(spark: SparkSession, requests: list[tuple[str, str, _dt.date]], **options: str) -> DataFrame:
    """Fetch the daily report of every (network, account, report_date) request, one partition each."""
    _ship_code(spark)
    spark.dataSource.register(VendorReportDataSource)
    payload = json.dumps([[n, a, _dt.date.isoformat(d) if isinstance(d, _dt.date) else str(d)] for n, a, d in requests])
    reader = spark.read.format(SOURCE_NAME).option("requests", payload)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def land_reports(spark: SparkSession, requests: list[tuple[str, str, _dt.date]], landing_path: str, **options: str) -> DataFrame:
    """Fetch reports and append their pages to the Parquet table at ``landing_path``; returns that table."""
    return land_pages(spark, fetch_reports(spark, requests, **options), landing_path)
