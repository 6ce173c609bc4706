"""Fact loads whose keys are open: compare everything but the key, check the key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import source_dir
from frames import duck_connection
from palletline.schemas import TABLE_DDL

ROOT = source_dir("sf0.01")
VALUE_COLS = ["date", "sku_key", "retailer_key", "units_sold", "delivered_qty", "pallets_shipped",
              "weight_lbs_shipped", "stock_available", "avg_price", "revenue", "promotion_flag",
              "avg_delivery_days"]


def _duck(sql):
    return duck_connection(ROOT, list(TABLE_DDL)).execute(sql).df()


def test_record_run_appends_one_row_per_step_and_an_outcome(spark):
    from palletline.jobs.run_log import record_run

    first = record_run(spark, ROOT).orderBy("execution_id").collect()
    second = record_run(spark, ROOT).orderBy("execution_id").collect()
    assert [r["step_id"] for r in first] == [1, 2, 3, 0]
    assert first[0]["row_count"] == spark.read.parquet(f"{ROOT}/sku_stage.parquet").count()
    assert all(r["run_status"] == 1 for r in first)
    assert second[0]["execution_id"] == first[-1]["execution_id"] + 1


def test_retention_purges_the_log_that_later_runs_append_to(spark):
    from palletline.jobs import run_log as jobs

    recorded = jobs.record_run(spark, ROOT).count()
    jobs.run_history_retention(spark, ROOT)
    cutoff = jobs.MONITOR_NOW - dt.timedelta(days=jobs.RETENTION_DAYS)
    log = spark.read.parquet(jobs._log_in_use(spark, ROOT))
    assert log.where(F.col("execution_start_time") < F.lit(cutoff)).count() == 0
    assert log.where(F.col("job_name") == "ETL_01_Stage_Feeds").count() >= recorded
    before = log.count()
    assert jobs.record_run(spark, ROOT).count() == recorded
    assert spark.read.parquet(jobs._log_in_use(spark, ROOT)).count() == before + recorded
