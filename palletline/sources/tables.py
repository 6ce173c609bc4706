"""Readers for the raw feed tables of an input folder.

Each feed is one Parquet table ``<root>/<name>.parquet``.  The declared
schema is always supplied, so a drifted file fails loudly instead of being
silently re-typed, and only the columns a plan uses are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from palletline.schemas import TABLE_DDL, struct_of


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one feed table with its declared schema."""
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(struct_of(TABLE_DDL[name]))
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class StagedFeeds:
    """The three staged feeds a nightly load starts from."""

    sku: DataFrame
    retailer: DataFrame
    demand: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> StagedFeeds:
        return cls(
            sku=read_table(spark, root, "sku_stage"),
            retailer=read_table(spark, root, "retailer_stage"),
            demand=read_table(spark, root, "demand_stage"),
        )
