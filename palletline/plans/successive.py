"""Loads that follow each other, night after night, on one warehouse.

Every load merges the extracts of its date into the stored dimensions and appends
the demand that arrived since the load before.  Demand lines that do not resolve wait
and are tried again by every later load, since their product or retailer may
only be sent afterwards.  Stored facts are never rewritten.

Two tables join those of a single load:

``dw/waiting_demand_rows/load=<date>``   lines still waiting after that load
``ops/finished_loads/load=<date>``       one row per finished load, with its counts

Facts lie in a folder per load.  The row in ``finished_loads`` is written last and
only finished loads are read, so a load that broke off is simply run again, and a
finished one is never repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from palletline.functions.arith import count_where
from palletline.operators.facts import is_fact, reject_reason, resolve_demand, with_fact_keys
from palletline.operators.run_log import RunRecorder
from palletline.plans.nightly import next_execution_id
from palletline.plans.star import ts_literal
from palletline.plans.warehouse import FACT_COLUMNS, Warehouse, load_dimension, month_key
from palletline.schemas import DEMAND_STAGE_DDL, FACT_DDL, column_names, struct_of
from palletline.sources.sinks import rebalanced
from palletline.sources.tables import StagedFeeds

JOB = "ETL_Successive_Load"
LOAD_TIME = dt.time(2)
FINISHED_DDL = ("load_date DATE, new_skus BIGINT, new_retailers BIGINT, staged_rows BIGINT, loaded_rows BIGINT, "
                "recovered_rows BIGINT, open_rejects BIGINT, next_fact_key BIGINT")
DEMAND_COLUMNS = column_names(DEMAND_STAGE_DDL)


def finished_loads(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The record of finished loads; empty before the first one."""
    schema = struct_of(FINISHED_DDL)
    try:
        return spark.read.schema(schema).parquet(wh.finished_loads).select(*schema.names)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def loaded_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The facts of all finished loads."""
    done = [r["load_date"] for r in finished_loads(spark, wh).select("load_date").collect()]
    if not done:
        return spark.createDataFrame([], struct_of(FACT_DDL))
    return spark.read.schema(struct_of(FACT_DDL)).option("basePath", wh.facts).parquet(
        *[f"{wh.facts}/load={day}" for day in sorted(done)]).select(*FACT_COLUMNS)


def waiting_rows(spark: SparkSession, wh: Warehouse, day: dt.date) -> DataFrame:
    """The demand lines still waiting after the load of ``day``, with a reason each."""
    schema = struct_of(f"{DEMAND_STAGE_DDL}, reason STRING")
    return spark.read.schema(schema).parquet(f"{wh.waiting}/load={day}")


def load_dates(feeds: StagedFeeds) -> list[dt.date]:
    """The date of every dimension extract, and the last day on which demand arrived."""
    extracts = feeds.sku.select("file_date").union(feeds.retailer.select("file_date"))
    last = feeds.demand.agg(F.max("file_date").alias("file_date"))
    return sorted(r["file_date"] for r in extracts.union(last).where("file_date is not null").distinct().collect())


def _merge_extract(spark: SparkSession, wh: Warehouse, which: str, stage: DataFrame, at: dt.datetime
                   ) -> tuple[DataFrame, int]:
    """The dimension after merging one date's extract, and the keys it gained."""
    before = wh.current_dim(spark, which)
    known = before.count() if before is not None else 0
    if before is not None and stage.isEmpty():
        return before, 0
    after = load_dimension(spark, wh, which, stage, at)
    return after, after.count() - known


def _load(spark: SparkSession, wh: Warehouse, feeds: StagedFeeds, day: dt.date, before: dict | None) -> tuple:
    """One load; returns its row in the record of finished loads."""
    at, today = dt.datetime.combine(day, LOAD_TIME), F.col("file_date") == day
    dim_sku, new_skus = _merge_extract(spark, wh, "sku", feeds.sku.where(today), at)
    dim_retailer, new_retailers = _merge_extract(spark, wh, "retailer", feeds.retailer.where(today), at)

    arrived = F.col("file_date") <= F.lit(day)
    if before:
        arrived &= F.col("file_date") > F.lit(before["load_date"])
    lines = feeds.demand.where(arrived).select(*DEMAND_COLUMNS, F.lit(False).alias("waited"))
    if before:
        lines = lines.unionByName(waiting_rows(spark, wh, before["load_date"]).drop("reason")
                                  .withColumn("waited", F.lit(True)))
    resolved = resolve_demand(lines, dim_sku, dim_retailer)
    first_key = before["next_fact_key"] if before else 0

    def write(rows: DataFrame, path: str, *by: str) -> Row:
        """Write rows and count, from the files, those that are new and those that waited."""
        (rebalanced(rows, by[0]) if by else rows).write.mode("overwrite").option(
            "partitionOverwriteMode", "static").partitionBy(*by).parquet(path)
        return spark.read.schema("waited BOOLEAN, fact_key BIGINT").parquet(path).agg(
            count_where(~F.col("waited")).alias("fresh"), count_where(F.col("waited")).alias("waited"),
            F.max("fact_key").alias("top_key")).first()

    facts = write(with_fact_keys(resolved.where(is_fact()), ts_literal(at), first_key, ["waited"])
                  .withColumn("month", month_key()), f"{wh.facts}/load={day}", "month")
    rejects = write(resolved.where(~is_fact()).select(*DEMAND_COLUMNS, reject_reason().alias("reason"), "waited"),
                    f"{wh.waiting}/load={day}")
    row = (day, new_skus, new_retailers, facts["fresh"] + rejects["fresh"], facts["fresh"], facts["waited"],
           rejects["fresh"] + rejects["waited"], first_key if facts["top_key"] is None else facts["top_key"] + 1)
    spark.createDataFrame([row], struct_of(FINISHED_DDL)).coalesce(1).write.mode("overwrite").parquet(
        f"{wh.finished_loads}/load={day}")
    return row


def run_loads(spark: SparkSession, feeds: StagedFeeds, wh: Warehouse) -> DataFrame:
    """Run every load that is due: those dated after the last finished one.

    Returns the record of all finished loads."""
    names = column_names(FINISHED_DDL)
    last = finished_loads(spark, wh).orderBy(F.desc("load_date")).first()
    before = last.asDict() if last else None
    due = [day for day in load_dates(feeds) if not before or day > before["load_date"]]
    if due:
        recorder = RunRecorder(spark, wh.run_log, JOB, next_execution_id(spark, wh))
        try:
            for day in due:
                def load(_observation: Observation) -> int:
                    nonlocal before
                    before = dict(zip(names, _load(spark, wh, feeds, day, before)))
                    return before["loaded_rows"] + before["recovered_rows"]

                recorder.run(f"Load {day}", load)
        finally:
            recorder.finish()
    return finished_loads(spark, wh).drop("next_fact_key")
