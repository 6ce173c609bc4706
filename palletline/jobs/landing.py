"""Landing-file jobs: product and retailer extract files into their staging tables,
and typed parsing of raw demand CSV lines with their quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palletline.session import job_root
from palletline.sources.csv_feeds import ingest_retailers, ingest_skus, replace_staging
from palletline.sources.landing import parse_lines, rejected_lines
from palletline.sources.sinks import write_table
from palletline.sources.tables import read_table


def load_product_files(spark: SparkSession, files: str, out_root: str) -> DataFrame:
    """Replace product staging by the extract files under ``files``; rows that do
    not fit its columns go to ``sku_rejects`` with their reason."""
    return replace_staging(ingest_skus(spark, files), f"{out_root}/sku_stage", f"{out_root}/sku_rejects")


def load_retailer_files(spark: SparkSession, files: str, out_root: str) -> DataFrame:
    """Replace retailer staging by the extract files under ``files``; rows that do
    not fit its columns go to ``retailer_rejects`` with their reason."""
    return replace_staging(ingest_retailers(spark, files), f"{out_root}/retailer_stage",
                           f"{out_root}/retailer_rejects")


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Landing lines that fail typed parsing, each with its first failure,
    written to the quarantine table."""
    parsed = parse_lines(read_table(spark, root, "landing_lines"))
    return write_table(rejected_lines(parsed), job_root(spark, root, "landing") + "/landing_rejects")
