"""Session settings and the shared storage locations the jobs write to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions, the
# session clock is UTC so dates never shift, and the UI server stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

WAREHOUSE_CONF = "palletline.warehouse.dir"


def build_session(app_name: str = "palletline", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables.

    ``palletline.warehouse.dir`` wins; otherwise the tables live under the
    session's own ``spark.sql.warehouse.dir``, which a cluster points at
    shared storage.
    """
    root = _conf(spark, WAREHOUSE_CONF)
    if not root:
        root = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
        root = root.rstrip("/") + "/palletline"
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and lineage-cutting tables.

    The cluster's ``spark.checkpoint.dir`` is used when set.  Only when it is
    unset does the session get one, placed under the warehouse root (shared
    storage, never a machine-local temporary folder).
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current.rstrip("/")
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def input_label(path: str) -> str:
    """Path-safe label for an input folder, used to keep outputs apart: its name and
    a digest of the whole path, as folders in different places may share a name."""
    name = os.path.basename(path.rstrip("/")) or "input"
    digest = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:12]
    return f"{re.sub(r'[^A-Za-z0-9_.-]', '_', name)}-{digest}"


def job_root(spark: SparkSession, source_dir: str, job: str) -> str:
    """Folder where one job keeps the tables it writes for one input folder."""
    return f"{warehouse_root(spark)}/{input_label(source_dir)}/{job}"
