"""Spark session and scratch space.

Jobs that write (loaders, stream sinks, CSV extracts) need a folder every
executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the jobs read it from the running session and
never fall back to a machine-local temporary folder there.  Only a local
session without that setting gets a private temporary folder, which is then
also registered as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "adpulse", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE, UTC, no UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write")
    root = tempfile.mkdtemp(prefix="adpulse-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/adpulse/{name}-{uuid.uuid4().hex[:12]}"
