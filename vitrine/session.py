"""Spark session settings and shared scratch locations.

Jobs in this library run on any SparkSession. ``build_session`` is a
convenience for command-line use and tests; it turns on adaptive query
execution (runtime broadcast choice, partition coalescing and skew-join
splitting), pins the session time zone and keeps the web UI off.

Intermediate tables that cut lineage (keys, checkpoints, warehouse folders
written by the loading jobs) live under the folder the cluster names in
``spark.checkpoint.dir``. On a local master without that setting a fresh
temporary folder is used, which is only acceptable for tests and laptops.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app: str = "vitrine", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, shared by all executors.

    Taken from ``spark.checkpoint.dir``. When that is unset on a local master,
    a new temporary folder is created and registered; on a cluster the setting
    is required because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="vitrine-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "vitrine-work", f"{name}-{uuid.uuid4().hex[:12]}")
