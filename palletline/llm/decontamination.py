"""Documents that contain benchmark items, found by MinHash containment.

An item and a document are compared as sets of five-word runs.  A short item
inside a long document leaves no trace in the document's own sketch, so only
items are sketched: by the shingles with the smallest hashes.  Items fall into
classes by size, each a doubling wide.  A class keeps as many minima as make a
miss impossible (more than the shingles a match may lack) or less likely than
1e-9.  Documents are probed for these minima, skipping items too large for
them, and each find is confirmed by the exact share of the item's shingles that
the document holds.

Words are runs of letters and digits in lower case, so changed punctuation does
not hide an item.  Odd rows: texts without words match nothing; an item of fewer
than five words only matches a document that consists of these words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.llm.tables import row_key, saved

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISS_ODDS = 1e-9


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, repeats included."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1))
        return (F.when(F.size(words) >= SHINGLE_WORDS,
                       F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS))))
                .when(F.size(words) > 0, F.array(F.xxhash64(words)))
                .otherwise(F.array().cast("array<bigint>")))

    # Passing the words through a one-element array splits the text only once.
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(F.array(words), runs)[0]


def _sketched_items(items: DataFrame, id_col: str, text_col: str, containment: float) -> DataFrame:
    """Items with their shingles and, by size class, their smallest hashes."""
    sets = (items.select(F.col(id_col).alias("item_id"), row_key(id_col, text_col).alias("item"),
                         F.array_distinct(_shingles(F.col(text_col))).alias("item_shingles"))
            .where(F.size("item_shingles") > 0).dropDuplicates(["item"]))
    size = F.size("item_shingles")
    largest = F.pow(F.lit(2), F.floor(F.log2(size)) + 1) - 1
    enough = math.ceil(math.log(MISS_ODDS) / math.log(1 - containment))
    minima = F.least(F.floor((1 - containment) * largest + 1e-9) + 1, F.lit(enough)).cast("int")
    ranked = F.sort_array(F.transform("item_shingles", lambda x: F.struct(F.xxhash64(x).alias("rank"), x.alias("x"))))
    return (sets.withColumn("least_size", F.ceil(containment * size - 1e-9))
            .withColumn("sketch", F.slice(ranked, F.lit(1), minima)["x"]))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    containment: float = CONTAINMENT) -> DataFrame:
    """Every (document, item) where the document holds at least ``containment``
    of the item's distinct shingles.

    Returns ``key`` (see ``tables.row_key``), ``doc_id``, ``item_id``,
    ``n_shared``, ``n_item`` and ``containment``.
    """
    sketched = saved(_sketched_items(items, item_id_col, item_text_col, containment), "items")
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    minima = sketched.select(F.explode("sketch").alias("shingle"), "item", "least_size")
    probed = rows.select("key", _shingles(F.col("text")).alias("all"))
    found = (probed.select("key", F.size("all").alias("size"), F.explode("all").alias("shingle"))
             .join(minima, "shingle").where("size >= least_size").select("key", "item").distinct())
    found = saved(found, "candidates")
    shared = F.size(F.array_intersect("item_shingles", "shingles"))
    return (rows.join(found, "key").select("key", "doc_id", "item", _shingles(F.col("text")).alias("shingles"))
            .join(sketched.select("item", "item_id", "item_shingles"), "item")
            .select("key", "doc_id", "item_id", shared.alias("n_shared"), F.size("item_shingles").alias("n_item"))
            .withColumn("containment", F.col("n_shared") / F.col("n_item"))
            .where(F.col("containment") >= containment - 1e-9))


def without_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                            containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, unchanged."""
    leaked = saved(contained_items(docs, items, id_col, text_col, containment=containment)
                   .select(F.col("key").alias("_row_key")).distinct(), "leaked")
    return (docs.withColumn("_row_key", row_key(id_col, text_col)).join(leaked, "_row_key", "left_anti")
            .drop("_row_key"))
