"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept, and all but the last
return documents with the same columns.  Stages are written as Parquet between
each other, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palletline.llm.decontamination import without_benchmark_items
from palletline.llm.jobs import tokenizer_path
from palletline.llm.line_dedup import drop_site_boilerplate
from palletline.llm.near_dedup import one_of_each_group
from palletline.llm.packing import pack
from palletline.llm.tables import saved
from palletline.llm.toxicity import train, without_toxic
from palletline.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return without_toxic(docs, train(docs, labels))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_site_boilerplate(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark_items(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
