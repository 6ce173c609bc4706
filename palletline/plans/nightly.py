"""The nightly load: stage, upsert dimensions, load facts and rejects, gate.

Steps run strictly in order and each only after the previous one
succeeded.  Every step is logged in the run log with the rows it wrote,
observed on the write itself.  Each step reads what the previous step
wrote, so lineage is cut at every table boundary and a lost executor only
repeats the current step's tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.operators.quality import QualityGateFailed, quality_gate
from palletline.operators.run_log import RunRecorder
from palletline.plans.star import DEFAULT_FACT_LOAD_TS, Star
from palletline.plans.warehouse import Warehouse, load_dimension, write_facts, write_rejects
from palletline.schemas import RUN_LOG_DDL, struct_of
from palletline.sources.tables import StagedFeeds

MASTER_JOB = "ETL_00_Master_Nightly"
SUMMARY_DDL = "table_name STRING, row_count BIGINT, status STRING"


def next_execution_id(spark: SparkSession, wh: Warehouse) -> int:
    try:
        log = spark.read.schema(struct_of(RUN_LOG_DDL)).parquet(wh.run_log)
    except Exception as err:  # no run log yet: the first load starts at 1
        if "PATH_NOT_FOUND" in str(err):
            return 1
        raise
    return RunRecorder.next_execution_id(log)


def stage_feeds(spark: SparkSession, feeds: StagedFeeds, wh: Warehouse,
                recorder: RunRecorder) -> StagedFeeds:
    """Replace the staging tables with the incoming feeds; read them back."""
    written = {}
    for name, df in (("stg_dim_skus", feeds.sku), ("stg_dim_retailers", feeds.retailer),
                     ("stg_fact_sku_demand_daily", feeds.demand)):
        def action(obs, df=df, name=name):
            df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
                wh.staging(name))
            return int(obs.get["rows"])
        recorder.run(f"Stage {name}", action)
        written[name] = spark.read.schema(df.schema).parquet(wh.staging(name))
    return StagedFeeds(written["stg_dim_skus"], written["stg_dim_retailers"],
                       written["stg_fact_sku_demand_daily"])


def nightly_build(spark: SparkSession, feeds: StagedFeeds, wh: Warehouse,
                  load_ts: dt.datetime = DEFAULT_FACT_LOAD_TS) -> DataFrame:
    """Run the whole load and return rows held per written table.

    Raises ``QualityGateFailed`` after writing the gate result (and a
    summary marking the facts 'failed') when any gate check fails.
    """
    recorder = RunRecorder(spark, wh.run_log, MASTER_JOB, next_execution_id(spark, wh))
    try:
        summary = _load(spark, feeds, wh, load_ts, recorder)
    except Exception as err:
        recorder.finish(str(err).split("\n")[0])
        raise
    recorder.finish()
    return summary


def _load(spark: SparkSession, feeds: StagedFeeds, wh: Warehouse, load_ts: dt.datetime,
          recorder: RunRecorder) -> DataFrame:
    """The steps of the load, in order."""
    staged = stage_feeds(spark, feeds, wh, recorder)
    dims: dict[str, DataFrame] = {}

    def dimension(which: str, stage: DataFrame):
        def action(_obs):
            dims[which] = load_dimension(spark, wh, which, stage, load_ts)
            return dims[which].count()
        return action

    n_sku = recorder.run("Upsert product dimension", dimension("sku", staged.sku))
    n_ret = recorder.run("Upsert retailer dimension", dimension("retailer", staged.retailer))
    star = Star(staged.demand, dims["sku"], dims["retailer"])

    out: dict[str, DataFrame] = {}

    def facts_action(_obs):
        out["facts"], n = write_facts(star, wh, load_ts)
        return n

    def rejects_action(_obs):
        out["rejects"], n = write_rejects(star, wh)
        return n

    n_facts = recorder.run("Load demand facts", facts_action)
    n_rejects = recorder.run("Write rejected demand rows", rejects_action)

    gate_path = wh.path("quality", "quality_gate")

    def gate_action(_obs):
        gate = quality_gate(dims["sku"], dims["retailer"], out["facts"])
        gate.write.mode("overwrite").parquet(gate_path)
        return spark.read.parquet(gate_path).count()

    recorder.run("Quality gate", gate_action)
    failed = [r["check_name"] for r in spark.read.parquet(gate_path)
              .where(F.col("status") == "fail").select("check_name").collect()]
    fact_status = "failed" if failed else "loaded"
    summary = spark.createDataFrame(
        [("dim_sku", n_sku, "loaded"), ("dim_retailer", n_ret, "loaded"),
         ("fact_sku_demand_daily", n_facts, fact_status),
         ("rejected_demand_rows", n_rejects, "loaded")],
        struct_of(SUMMARY_DDL))
    summary_path = wh.path("ops", "last_load_summary")
    summary.write.mode("overwrite").parquet(summary_path)
    if failed:
        raise QualityGateFailed(f"quality gate failed: {', '.join(sorted(failed))}")
    return spark.read.schema(summary.schema).parquet(summary_path)
