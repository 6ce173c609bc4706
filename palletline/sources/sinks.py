"""Writers for warehouse tables on plain Parquet storage.

Without a table format that supports row-level changes, every rewrite goes
to a path nobody is reading: dimension loads write a new snapshot folder
each time, fact reloads replace whole month partitions with dynamic
partition overwrite, and append-only logs add new files.  Each writer
returns the table read back from storage, so callers continue from what
was actually written rather than re-running the plan.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_COLUMN = "snapshot"


def rebalanced(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows by the output partition column before a partitioned
    write: each partition value ends up in a few right-sized files (adaptive
    execution splits a hot value and merges small ones) instead of one file
    per task and value."""
    return df.hint("rebalance", partition_col)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    if partition_by:
        df = rebalanced(df, partition_by[0])
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> DataFrame:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite);
    all other partitions of the table stay as they are."""
    (rebalanced(df, partition_by[0]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    if partition_by:
        df = rebalanced(df, partition_by[0])
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def new_snapshot_id(load_ts: dt.datetime) -> str:
    """Sortable, unique id of one dimension load: load time, then a random suffix."""
    return f"{load_ts:%Y%m%dT%H%M%S}-{dt.datetime.now(dt.UTC):%Y%m%d%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, base: str, snapshot_id: str) -> DataFrame:
    """Write a dimension snapshot to its own folder under ``base`` and return it."""
    path = f"{base.rstrip('/')}/{SNAPSHOT_COLUMN}={snapshot_id}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_snapshot_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest snapshot under ``base``, or None when there is none.

    Snapshot ids sort by load time, so the newest is the greatest id found
    among the table's files."""
    try:
        files = spark.read.parquet(base).inputFiles()
    except Exception as err:  # a missing table reads as "no snapshot yet"
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    ids = sorted({m.group(1) for f in files
                  if (m := re.search(rf"{SNAPSHOT_COLUMN}=([^/]+)/", f))})
    return f"{base.rstrip('/')}/{SNAPSHOT_COLUMN}={ids[-1]}" if ids else None


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame | None:
    """The newest snapshot under ``base``, or None when there is none."""
    path = latest_snapshot_path(spark, base)
    return None if path is None else spark.read.parquet(path)

