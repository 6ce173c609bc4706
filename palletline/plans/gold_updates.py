"""A stored gold summary that newly landed files update in place of a rebuild.

Work comes in numbered batches: batch 0 is the warehouse as first loaded, each later
one takes the landing files not loaded before.  A batch writes only folders of its own:

``dw/fact_sku_demand_daily/batch=<n>``   the facts it adds
``dw/rejected_demand_rows/batch=<n>``    good lines that did not resolve
``quarantine/landing_rejects/batch=<n>`` lines that did not parse
``gold/daily/month=<m>/batch=<n>``       new versions of the months it touches
``ops/loaded_files/batch=<n>``           the files it took
``ops/finished_batches/batch=<n>``       written last: the batch counts from here on

Readers see finished batches only, and of each gold month its latest version.  A batch
that broke off is therefore invisible, and the next run does it again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palletline.operators.facts import is_fact, rejected_lines, resolve_demand, with_fact_keys
from palletline.operators.gold import gold_daily_aggregate
from palletline.plans.star import Star, ts_literal
from palletline.plans.warehouse import FACT_COLUMNS, Warehouse, WarehouseStar, load_dimension, month_key
from palletline.schemas import FACT_DDL, struct_of
from palletline.sources import landing
from palletline.sources.sinks import rebalanced
from palletline.sources.tables import StagedFeeds

GOLD_DDL = ("date DATE, category STRING, us_region STRING, fact_count BIGINT, total_revenue DECIMAL(28,4), "
            "total_units BIGINT, total_delivered BIGINT, promo_revenue DECIMAL(28,4), stock_sum BIGINT, "
            "stock_count BIGINT")
CELL = ["date", "category", "us_region"]
_GOLD = struct_of(GOLD_DDL)
_CHANGED = struct_of(f"{GOLD_DDL}, new_facts BIGINT")
_BATCH = T.StructType([T.StructField("number", T.IntegerType()), T.StructField("next_fact_key", T.LongType()),
                       T.StructField("months", T.ArrayType(T.StringType()))])


def _read(spark: SparkSession, schema, base: str, *parts: str) -> DataFrame:
    """Rows of some partition folders; none without folders."""
    if not parts:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{part}" for part in parts])
            .select(*schema.names))


def _batches(spark: SparkSession, wh: Warehouse) -> list:
    """Finished batches in order: one short row each."""
    try:
        done = spark.read.schema(_BATCH).parquet(wh.path("ops", "finished_batches"))
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return []
    return done.orderBy("number").collect()


def _versions(batches: list) -> dict[str, int]:
    """The batch that last wrote each gold month."""
    return {month: batch["number"] for batch in batches for month in batch["months"]}


def facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return _read(spark, struct_of(FACT_DDL), wh.facts, *[f"batch={b['number']}" for b in _batches(spark, wh)])


def _gold(spark: SparkSession, wh: Warehouse, versions: dict[str, int]) -> DataFrame:
    return _read(spark, _GOLD, wh.path("gold", "daily"), *[f"month={m}/batch={n}" for m, n in sorted(versions.items())])


def gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The gold summary as it stands."""
    return _gold(spark, wh, _versions(_batches(spark, wh)))


def _finish(spark: SparkSession, wh: Warehouse, number: int, new_facts: DataFrame, batches: list) -> None:
    """Write the batch's facts, merge them into the gold months they touch, and
    record the batch as finished."""
    path = f"{wh.facts}/batch={number}"
    rebalanced(new_facts.withColumn("month", month_key()), "month").write.mode("overwrite").option(
        "partitionOverwriteMode", "static").partitionBy("month").parquet(path)
    written = _read(spark, struct_of(FACT_DDL), wh.facts, f"batch={number}")
    known = written.agg(F.max("fact_key").alias("top"), F.collect_set(month_key()).alias("months")).first()
    months, versions = sorted(known["months"]), _versions(batches)
    star = WarehouseStar(None, wh.current_dim(spark, "sku"), wh.current_dim(spark, "retailer"), written)
    added = gold_daily_aggregate(star).withColumn("new_facts", F.col("fact_count"))
    stored = _gold(spark, wh, {m: versions[m] for m in months if m in versions}).withColumn(
        "new_facts", F.lit(0).cast("bigint"))
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in _CHANGED.fields if f.name not in CELL]
    merged = stored.unionByName(added).groupBy(*CELL).agg(*sums)
    (rebalanced(merged.withColumn("month", month_key()).withColumn("batch", F.lit(number)), "month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch")
     .parquet(wh.path("gold", "daily")))
    before = batches[-1]["next_fact_key"] if batches else 0
    row = (number, before if known["top"] is None else known["top"] + 1, months)
    spark.createDataFrame([row], _BATCH).coalesce(1).write.mode("overwrite").parquet(
        wh.path("ops", "finished_batches", f"batch={number}"))


def start(spark: SparkSession, feeds: StagedFeeds, wh: Warehouse, load_ts: dt.datetime) -> None:
    """Load the staged feeds as batch 0, unless that has been done."""
    if _batches(spark, wh):
        return
    star = Star(feeds.demand, load_dimension(spark, wh, "sku", feeds.sku, load_ts),
                load_dimension(spark, wh, "retailer", feeds.retailer, load_ts))
    star.rejects().write.mode("overwrite").parquet(f"{wh.rejects}/batch=0")
    _finish(spark, wh, 0, star.fact_table(load_ts), [])


def load_files(spark: SparkSession, lines: DataFrame, wh: Warehouse, load_ts: dt.datetime) -> DataFrame:
    """Carry the landing files not loaded before into facts and gold.

    ``lines`` holds the lines of all landed files.  Returns the gold cells that the
    latest batch of files changed, with the facts each gained (``new_facts``)."""
    batches = _batches(spark, wh)
    names = struct_of("file_name STRING")
    loaded = _read(spark, names, wh.path("ops", "loaded_files"),
                   *[f"batch={b['number']}" for b in batches if b["number"]])
    number = batches[-1]["number"] + 1
    files = f"{wh.path('ops', 'loaded_files')}/batch={number}"
    lines.select("file_name").distinct().join(loaded, "file_name", "left_anti").write.mode("overwrite").parquet(files)
    taken = spark.read.schema(names).parquet(files)
    if not taken.isEmpty():
        # Kept while three tables are written from it, so that each line is parsed once.
        parsed = landing.parse_lines(lines.join(taken, "file_name", "left_semi")).persist()
        landing.rejected_lines(parsed).write.mode("overwrite").parquet(
            f"{wh.quarantine('landing_rejects')}/batch={number}")
        resolved = resolve_demand(landing.good_rows(parsed), wh.current_dim(spark, "sku"),
                                  wh.current_dim(spark, "retailer"))
        rejected_lines(resolved).write.mode("overwrite").parquet(f"{wh.rejects}/batch={number}")
        new = with_fact_keys(resolved.where(is_fact()), ts_literal(load_ts), batches[-1]["next_fact_key"])
        _finish(spark, wh, number, new.select(*FACT_COLUMNS), batches)
        parsed.unpersist()
        batches = _batches(spark, wh)
    last = batches[-1] if batches[-1]["number"] else None
    return _read(spark, _CHANGED, wh.path("gold", "daily"),
                 *([f"month={m}/batch={last['number']}" for m in last["months"]] if last else [])).where("new_facts > 0")
