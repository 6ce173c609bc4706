"""Daily revenue maintained continuously as demand files arrive.

Staged demand files are read as a stream, resolved against the current
dimensions with a stream-static join, and aggregated per date.  There is no
watermark: a late line still updates its own day, and the state holds one
row per calendar day, so it stays bounded by the calendar, not the data.
Each micro-batch writes the days it changed under its batch id (a replayed
batch overwrites its own output), and the current table takes, per day,
the row of the latest batch.  The checkpoint makes a restart resume
without losing or double-counting a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.functions.arith import sum_money
from palletline.operators.facts import is_fact, resolve_demand
from palletline.schemas import DEMAND_STAGE_DDL, struct_of


def _write_updates(out_root: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(f"{out_root}/daily_updates/batch_id={batch_id}"))
    return process


def daily_revenue_stream(spark: SparkSession, arrivals_dir: str, dim_sku: DataFrame,
                         dim_retailer: DataFrame, out_root: str, checkpoint_dir: str,
                         max_files_per_trigger: int = 8) -> None:
    """Process every arrived demand file not yet processed, then stop."""
    source = (spark.readStream.schema(struct_of(DEMAND_STAGE_DDL))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(arrivals_dir))
    facts = resolve_demand(source, dim_sku, dim_retailer).where(is_fact())
    totals = facts.groupBy("date").agg(
        sum_money("revenue").alias("revenue"),
        F.sum("units_sold").cast("bigint").alias("units"),
        F.count(F.lit(1)).cast("bigint").alias("fact_count"))
    query = (totals.writeStream.outputMode("update").foreachBatch(_write_updates(out_root))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_daily_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The daily totals as of the last committed batch."""
    updates = spark.read.parquet(f"{out_root}/daily_updates")
    latest = updates.groupBy("date").agg(F.max_by(
        F.struct("revenue", "units", "fact_count"), "batch_id").alias("_t"))
    return latest.select("date", F.col("_t.revenue").alias("revenue"),
                         F.col("_t.units").alias("units"),
                         F.col("_t.fact_count").alias("fact_count"))
