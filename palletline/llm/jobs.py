"""Corpus jobs: each applies one operator to the tables of an input folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palletline.llm import decontamination, divergence, license_scan, line_dedup, near_dedup, packing
from palletline.llm import repeat_removal, substring_dedup, toxicity, url_templates, vector_search
from palletline.sources.tables import table_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def tokenizer_path() -> str:
    """The vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, _table(spark, sf_dir, "labels"))
    return (toxicity.with_scores(docs, model)
            .select("doc_id", toxicity.held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def group_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-identical documents."""
    return near_dedup.near_duplicates(_table(spark, sf_dir, "documents")).drop("key", "root")


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A verdict for the address of every page."""
    return url_templates.judge_pages(_table(spark, sf_dir, "pages"), _table(spark, sf_dir, "labels"))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    vectors = _table(spark, sf_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def pack_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as training sequences of 1024 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), tokenizer_path())


def drop_boilerplate_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines their source repeats."""
    return line_dedup.drop_site_boilerplate(_table(spark, sf_dir, "documents"), counts=True)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that an earlier one holds, as digests."""
    return (substring_dedup.remove_repeated_passages(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def find_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")).drop("key")


def scan_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices per document: fixed phrases counted, all labels listed."""
    found = license_scan.scan_licenses(_table(spark, sf_dir, "documents"))
    exact = F.filter("matches", lambda m: m["exact_phrase"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(F.transform(exact, lambda m: m["first_word"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda m: m["first_word"])).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"))


def remove_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without byte runs that stand earlier in the corpus, as digests."""
    return (repeat_removal.remove_repeated_bytes(_table(spark, sf_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def audit_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the word use of each source lies from others, and its telling words."""
    return divergence.source_divergence(_table(spark, sf_dir, "documents"))
