"""Typed parsing of landing CSV lines, with a quarantine for lines that fail.

A landing file arrives as line records ``(file_name, line_no, line)``.  Line
1 is the header.  Each other line is split on commas outside double quotes,
quotes are removed, and every field is converted to its demand column type
with JVM-side expressions (``try_cast`` and friends, no Python per row).  A
line is good when it has exactly 15 fields and every field converts; an
empty field is NULL, never a failure.  Otherwise the line is quarantined
with the first reason it failed, in column order.

``ingest_stream`` runs the same parsing as a Structured Streaming job over
a folder where line records arrive: each micro-batch skips the lines (by
file name and number) that were already loaded, appends good rows to demand staging and bad lines to
the quarantine, and records the lines it loaded.  Outputs are written
per micro-batch id, so a batch that is replayed after a failure rewrites
its own output instead of duplicating it, and the checkpoint makes a
restart resume where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.functions.convert import convert_fields
from palletline.schemas import DEMAND_COLUMNS_DDL, DEMAND_TEXT_LIMITS, LANDING_LINES_DDL, struct_of

FIELDS = struct_of(DEMAND_COLUMNS_DDL).fields
N_FIELDS = len(FIELDS)

# A comma ends a field only when an even number of quotes follows it.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """The line's fields, enclosing quotes removed and doubled quotes undone
    (a trailing carriage return is dropped first)."""
    text = F.regexp_replace(line, "\r$", "")
    quoted = F.transform(F.split(text, _SPLIT, -1), lambda f: F.when(
        f.rlike(r'^".*"$'), F.regexp_replace(F.regexp_extract(f, r'^"(.*)"$', 1), '""', '"'))
        .otherwise(f))
    # Without quotes every comma ends a field, and none has to look at the rest of the line.
    return F.when(F.contains(line, F.lit('"')), quoted).otherwise(F.split(text, ",", -1))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Non-header landing lines with typed demand columns, ``file_date`` from
    the file name, and ``reason`` (NULL for a good line)."""
    # As the one row of a generator, a line's fields are made once.  As a plain column, a filter on the
    # reason would be pushed below it and split the line again for every mention of a field.
    body = lines.where(F.col("line_no") > 1).select(
        "file_name", "line_no", "line", F.explode(F.array(split_fields(F.col("line")))).alias("_fields"))
    raw = [F.try_element_at(F.col("_fields"), F.lit(i + 1)) for i in range(N_FIELDS)]
    values, failure = convert_fields(raw, FIELDS, DEMAND_TEXT_LIMITS)
    reason = F.when(F.size("_fields") != N_FIELDS, F.lit("field_count")).otherwise(failure)
    file_date = F.try_to_date(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                          "yyyy-MM-dd")
    return body.select("file_name", "line_no", "line", *values, file_date.alias("file_date"),
                       reason.alias("reason"))


DEMAND_OUTPUT = ["file_name", "line_no", *[f.name for f in FIELDS], "file_date"]


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*DEMAND_OUTPUT)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                            "reason")


def _batch_writer(out_root: str):
    loaded_path = f"{out_root}/loaded_lines"
    line = ["file_name", "line_no"]

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # An arrived file is read by one task; its lines are parsed by all of them.
        fresh = batch.repartition(spark.sparkContext.defaultParallelism, *line)
        names = [r["file_name"] for r in batch.select("file_name").distinct().collect()]
        try:
            # Of the lines loaded before, only those of this batch's files are read.
            earlier = spark.read.parquet(loaded_path).where(
                (F.col("batch_id") < batch_id) & F.col("file_name").isin(names))
            fresh = fresh.join(earlier.select(*line), line, "left_anti")
        except Exception as err:  # nothing loaded yet
            if "PATH_NOT_FOUND" not in str(err):
                raise
        fresh = fresh.persist()
        parsed = parse_lines(fresh)
        suffix = f"batch_id={batch_id}"
        try:
            good_rows(parsed).write.mode("overwrite").parquet(f"{out_root}/demand_stage/{suffix}")
            rejected_lines(parsed).write.mode("overwrite").parquet(f"{out_root}/landing_rejects/{suffix}")
            (fresh.select(*line).distinct().withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").parquet(f"{loaded_path}/{suffix}"))
        finally:
            fresh.unpersist()

    return process


def ingest_stream(spark: SparkSession, landing_dir: str, out_root: str, checkpoint_dir: str,
                  max_files_per_trigger: int = 1) -> None:
    """Load every landing file not yet loaded, then stop (``availableNow``).

    Runs again later to pick up newly arrived files; the checkpoint and the
    registry of loaded lines make sure that no line is loaded twice and that
    a file arriving in parts is loaded whole."""
    source = (spark.readStream.schema(struct_of(LANDING_LINES_DDL))
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    query = (source.writeStream.foreachBatch(_batch_writer(out_root))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def loaded_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """All good rows appended to demand staging so far."""
    return spark.read.parquet(f"{out_root}/demand_stage").select(*DEMAND_OUTPUT)


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/landing_rejects").select(
        "file_name", "line_no", "line", "reason")
