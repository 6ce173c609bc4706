"""Typed ingest of comma-separated feed files.

Feed files are UTF-8 with one header row; columns bind by position to the
declared schema, never to inferred types.  Every column is first read as
text so a bad value is never silently turned into NULL by the reader; the
exact conversions of ``palletline.functions.convert`` then type the good
rows and reject the others with the first failing column; text longer than
its staging column is such a failure.  A line with the wrong number of fields
is rejected as ``field_count``.

Reading is splittable and runs in parallel over files and blocks; the
conversion is a projection in the same stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from palletline.functions.convert import convert_fields
from palletline.schemas import (
    CUSTOMER_ACCOUNTS_DDL,
    DC_SITES_DDL,
    DEMAND_COLUMNS_DDL,
    DEMAND_TEXT_LIMITS,
    MANUFACTURERS_DDL,
    ORDER_FEEDBACK_DDL,
    REGION_MAP_DDL,
    RETAILER_LENGTH_LIMITS,
    RETAILER_STAGE_DDL,
    SKU_LENGTH_LIMITS,
    SKU_STAGE_DDL,
    struct_of,
)
from palletline.sources.sinks import write_table

CORRUPT = "_malformed_line"

# Extract files carry every staged column except the extract date, which
# comes from the file's path (``.../2024-03-31/...``) or is given.
SKU_FILE_DDL = SKU_STAGE_DDL.rsplit(",", 1)[0]
RETAILER_FILE_DDL = RETAILER_STAGE_DDL.rsplit(",", 1)[0]
DEMAND_FILE_DDL = DEMAND_COLUMNS_DDL

AUXILIARY_DDL = {
    "manufacturers": MANUFACTURERS_DDL,
    "dc_sites": DC_SITES_DDL,
    "customer_accounts": CUSTOMER_ACCOUNTS_DDL,
    "region_map": REGION_MAP_DDL,
    "order_feedback": ORDER_FEEDBACK_DDL,
}


def _text_schema(ddl: str) -> T.StructType:
    fields = [T.StructField(f.name, T.StringType(), True) for f in struct_of(ddl).fields]
    return T.StructType([*fields, T.StructField(CORRUPT, T.StringType(), True)])


# A quote inside quoted text is doubled.  Dated subfolders are part of the path
# alone, not partition columns.
CSV_OPTIONS = {
    "header": True, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "encoding": "UTF-8",
    "quote": '"', "escape": '"', "recursiveFileLookup": True,
}


def read_text_columns(spark: SparkSession, path: str, ddl: str, line_breaks: bool = False) -> DataFrame:
    """Every column as text, bound by position, plus the malformed-line marker.

    ``line_breaks`` allows them inside quoted text; each file is then read by
    one task, so leave it off for files too large for that."""
    return (spark.read.schema(_text_schema(ddl)).options(**CSV_OPTIONS).option("enforceSchema", True)
            .option("multiLine", line_breaks).csv(path)
            .withColumn("source_file", F.input_file_name()))


def convert_types(raw: DataFrame, ddl: str, limits: dict[str, int] | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows with ``reason``) from text columns."""
    fields = struct_of(ddl).fields
    names = [f.name for f in fields]
    values, failure = convert_fields([F.col(n) for n in names], fields, limits or {})
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("field_count")).otherwise(failure)
    tagged = raw.select("*", reason.alias("reason"), F.struct(*values).alias("_typed"))
    good = tagged.where(F.col("reason").isNull()).select("_typed.*", "source_file")
    rejected = tagged.where(F.col("reason").isNotNull()).select(*names, "source_file", "reason")
    return good, rejected


def _with_file_date(df: DataFrame, file_date=None) -> DataFrame:
    """The given date, or else the last one in the file's path."""
    if file_date is not None:
        return df.withColumn("file_date", F.lit(file_date))
    from_path = F.regexp_extract("source_file", r".*([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return df.withColumn("file_date", F.try_to_date(from_path, "yyyy-MM-dd"))


def ingest_feed(spark: SparkSession, path: str, ddl: str, file_date=None,
                limits: dict[str, int] | None = None, line_breaks: bool = False
                ) -> tuple[DataFrame, DataFrame]:
    """(typed rows with ``file_date``, rejected rows with ``file_date`` and ``reason``)."""
    good, rejected = convert_types(read_text_columns(spark, path, ddl, line_breaks), ddl, limits)
    return (_with_file_date(good, file_date).drop("source_file"),
            _with_file_date(rejected, file_date))


def ingest_skus(spark: SparkSession, path: str, file_date=None) -> tuple[DataFrame, DataFrame]:
    """Product extract files: 13 typed columns plus the extract date."""
    return ingest_feed(spark, path, SKU_FILE_DDL, file_date, SKU_LENGTH_LIMITS, line_breaks=True)


def ingest_retailers(spark: SparkSession, path: str, file_date=None
                     ) -> tuple[DataFrame, DataFrame]:
    """Retailer extract files: 9 typed columns plus the extract date."""
    return ingest_feed(spark, path, RETAILER_FILE_DDL, file_date, RETAILER_LENGTH_LIMITS, line_breaks=True)


def ingest_demand(spark: SparkSession, path: str, file_date=None) -> tuple[DataFrame, DataFrame]:
    """Daily demand files: 15 typed columns plus the file date."""
    return ingest_feed(spark, path, DEMAND_FILE_DDL, file_date, DEMAND_TEXT_LIMITS)


def replace_staging(loaded: tuple[DataFrame, DataFrame], staging: str, quarantine: str) -> DataFrame:
    """Replace a staging table and its quarantine by what was just ingested, and
    return the staging table.  Loading the same files again changes nothing."""
    good, rejected = loaded
    write_table(rejected, quarantine)
    return write_table(good, staging)


def split_list(col: str):
    """A comma list as an array: elements trimmed, empty ones dropped, order kept."""
    from palletline.functions.normalize import strip_ws
    return F.filter(F.transform(F.split(F.col(col), ","), lambda x: strip_ws(x)),
                    lambda x: x != "")


def ingest_auxiliary(spark: SparkSession, name: str, path: str) -> tuple[DataFrame, DataFrame]:
    """One of the reference feeds, typed; the region map's state list becomes an array."""
    good, rejected = convert_types(read_text_columns(spark, path, AUXILIARY_DDL[name]),
                                   AUXILIARY_DDL[name])
    good = good.drop("source_file")
    if name == "region_map":
        good = good.withColumn("us_states", split_list("us_states"))
    return good, rejected


def _csv_batch_writer(out_root: str, ddl: str, limits: dict[str, int]):
    def process(batch: DataFrame, batch_id: int) -> None:
        good, rejected = convert_types(batch, ddl, limits)
        suffix = f"batch_id={batch_id}"
        _with_file_date(good).write.mode("overwrite").parquet(f"{out_root}/loaded/{suffix}")
        rejected.write.mode("overwrite").parquet(f"{out_root}/rejected/{suffix}")
        (batch.select("source_file").distinct().withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").parquet(f"{out_root}/loaded_files/{suffix}"))
    return process


def ingest_new_files(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                     ddl: str = DEMAND_FILE_DDL, max_files_per_trigger: int = 10,
                     limits: dict[str, int] = DEMAND_TEXT_LIMITS) -> None:
    """Load every date-stamped CSV file that arrived in ``landing_dir`` since
    the last run, each exactly once, then stop.

    Structured Streaming's file source remembers processed files in the
    checkpoint, so a restart picks up only new files; typed rows, rejects
    and the names of loaded files are written per micro-batch id, so a
    replayed batch overwrites its own output instead of duplicating it."""
    source = (spark.readStream.schema(_text_schema(ddl)).options(**CSV_OPTIONS)
              .option("maxFilesPerTrigger", max_files_per_trigger).csv(landing_dir)
              .withColumn("source_file", F.input_file_name()))
    query = (source.writeStream.foreachBatch(_csv_batch_writer(out_root, ddl, limits))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
