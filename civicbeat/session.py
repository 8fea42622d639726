"""Spark session settings and the shared work folder.

Jobs that cut lineage (staged intermediates, stored state, quarantine and
warehouse tables) write below one shared folder.  On a cluster that folder is
the one the cluster names in ``spark.checkpoint.dir``; it must be on storage
every executor can reach.  A local session without that setting gets a fresh
folder of its own, which is the only place a default is ever invented.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WAREHOUSE_CONF = "spark.civicbeat.warehouse.dir"

# Settings a production session should carry; the builder below applies them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "civicbeat", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """A session with the recommended settings and the web UI switched off.

    ``driver_memory`` only matters for local sessions, where the driver JVM
    also runs every task.
    """
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts, read from ``spark.checkpoint.dir``.

    A local session without the setting gets a new folder of its own; a
    cluster session without it is a configuration error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage reachable by all executors")
        root = tempfile.mkdtemp(prefix="civicbeat-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Where the batch build writes warehouse tables unless told otherwise."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return f"{shared_root(spark)}/warehouse"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared root."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def local_os_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_os_path(path), exist_ok=True)
