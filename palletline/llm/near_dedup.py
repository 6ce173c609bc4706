"""Near-duplicate documents by sketches of their word shingles.

Each document is the set of its distinct runs of five lower-cased words.  Sets
are sketched by fast similarity sketching: round after round, every shingle is
hashed into one of the sketch's bins and bins keep the smallest (round, hash)
they see, until no bin is empty; rounds past the bin count aim at one fixed bin
each, so every bin is sure to fill.  Bands of bins give candidate pairs, and
each candidate is confirmed by the exact overlap of the full sets.

Documents with equal sets form one node from the start, so a large group of
copies costs one comparison.  Inside a bucket every node is first compared with
a leader, the node that shares most buckets with others and so lies in the
middle of its group.  Only nodes that the links found have not joined yet are
then compared with each other, and of those only pairs that two exact bounds
leave open: their distances to the leader may differ by no more than a link
allows (the distance between sets obeys the triangle inequality), and so may
their parities, 1024 bits that each say whether a set has an odd number of
shingles there (every differing bit takes a differing shingle).  A skipped pair
is thus either in one component already or sure to be too different.

Odd rows: a document without words (or null text) has no shingles and is linked
with nothing; one with fewer than five words is a single shingle; repeated ids
and repeated rows each keep their own output row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palletline.llm.graph import components
from palletline.llm.tables import row_key, saved
from palletline.llm.words import LOWER, hash_words, mix, slices

SHINGLE_WORDS = 5
BINS = 128
# 25 bands of 5 bins: a pair of similarity 0.85 misses every band with
# probability 4e-7, one of similarity 0.8 with probability 5e-5.
BANDS, BAND_BINS = 25, 5
PARITY_LONGS = 16


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text: (hashes, bounds)."""
    words = hash_words(texts, LOWER)
    hashes, at = words.runs(SHINGLE_WORDS)
    owner = words.document_of(at)
    lengths = np.diff(words.bounds)
    for size in range(1, SHINGLE_WORDS):  # a short text is one shingle
        short = np.flatnonzero(lengths == size)
        if len(short):
            whole, first = words.runs(size)
            place = np.searchsorted(first, words.bounds[short])
            hashes, owner = np.append(hashes, whole[place]), np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[fresh], owner[fresh]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Fast similarity sketch of each non-empty set, one row of bins per set."""
    count = len(bounds) - 1
    bins = np.full(count * BINS, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(count), np.diff(bounds))
    seeds = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
    for turn in range(2 * BINS):
        if not len(owner):
            break
        value = mix(hashes + seeds[turn])
        place = value % np.uint64(BINS) if turn < BINS else np.uint64(turn - BINS)
        slot = owner * BINS + np.asarray(place, dtype=np.int64)
        np.minimum.at(bins, slot, (np.uint64(turn) << np.uint64(56)) | (value >> np.uint64(8)))
        open_sets = (bins.reshape(count, BINS) == np.iinfo(np.uint64).max).any(axis=1)
        still = open_sets[owner]
        hashes, owner = hashes[still], owner[still]
    return bins.reshape(count, BINS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per row: key, id, set size, the set's 128-bit fingerprint and band keys."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            prints = np.zeros((part.num_rows, 2), dtype=np.uint64)
            keys = np.zeros((0, BANDS), dtype=np.uint64)
            if len(full):
                first = bounds[full]
                prints[full, 0] = np.add.reduceat(mix(hashes), first)
                prints[full, 1] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), first)
                bins = sketches(hashes, np.append(first, len(hashes)))
                bands = bins[:, :BANDS * BAND_BINS].reshape(len(full), BANDS, BAND_BINS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
                for k in range(BAND_BINS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
            raw = np.ascontiguousarray(prints).tobytes()
            node = [raw[16 * i:16 * i + 16] if sizes[i] else None for i in range(part.num_rows)]
            ends = np.cumsum(np.where(sizes > 0, BANDS, 0))
            yield pa.RecordBatch.from_arrays([
                part.column("key"), part.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array(node, pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()),
                                         pa.array(keys.reshape(-1).view(np.int64))),
            ], names=["key", "doc_id", "n_shingles", "node", "bands"])


def parities(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set, the parity of its number of shingles in each of 64 *
    ``PARITY_LONGS`` hashed places, as bits of one row."""
    place = mix(hashes ^ np.uint64(0x5A5A5A5A5A5A5A5A)) % np.uint64(64 * PARITY_LONGS)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    bits = np.zeros((len(bounds) - 1) * PARITY_LONGS, dtype=np.uint64)
    np.bitwise_xor.at(bits, owner * PARITY_LONGS + (place >> np.uint64(6)).astype(np.int64),
                      np.uint64(1) << (place & np.uint64(63)))
    return bits.reshape(-1, PARITY_LONGS)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays([
                part.column("node"),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64))),
                pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * PARITY_LONGS, pa.int32()),
                                         pa.array(parities(hashes, bounds).reshape(-1).view(np.int64))),
            ], names=["node", "shingles", "parity"])


def _measured(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact overlap of the full sets of each pair (``u``, ``v``)."""
    left = sets.select(F.col("node").alias("u"), F.col("shingles").alias("su"))
    right = sets.select(F.col("node").alias("v"), F.col("shingles").alias("sv"))
    return (pairs.join(left, "u").join(right, "v")
            .select("u", "v", F.size(F.array_intersect("su", "sv")).alias("common"),
                    (F.size("su") + F.size("sv")).alias("sizes")))


def _linked(measured: DataFrame, percent: int) -> DataFrame:
    return measured.where(100 * F.col("common") >= percent * (F.col("sizes") - F.col("common"))).select("u", "v")


def _pair(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("u"), F.least(a, b).alias("v")]


def _remaining_pairs(placed: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share a bucket and may be linked.
    ``placed``: nodes by ``band`` with their ``distance`` to its leader."""
    placed = (placed.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    mixed = placed.groupBy("band").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a <> b")
    parity = sets.select("node", "parity", F.size("shingles").alias("size"))
    placed = saved(placed.join(mixed.select("band"), "band").join(parity, "node"), "placed")
    other = placed.select("band", *[F.col(c).alias(f"other_{c}") for c in placed.columns if c != "band"])
    near = F.abs(F.col("distance") - F.col("other_distance")) <= 1 - percent / 100 + 1e-9
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(PARITY_LONGS))
    alike = (100 + percent) * differing <= (100 - percent) * (F.col("size") + F.col("other_size"))
    return (placed.join(other, "band").where((F.col("root") < F.col("other_root")) & near & alike)
            .select(*_pair("node", "other_node")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a similarity of ``percent`` or more.

    Returns one row per input row: ``key`` (of id and text, see
    ``tables.row_key``), ``doc_id``, ``n_shingles``, ``root`` (the
    group's own key, null without words), ``component_id`` (the smallest id
    reachable over links, which groups can share where ids repeat or are null)
    and ``kept``.
    """
    rows = docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"),
                       F.col(text_col).alias("text"))
    described = saved(rows.mapInArrow(
        _describe, f"key bigint, doc_id {dict(rows.dtypes)['doc_id']}, n_shingles bigint, "
                   "node binary, bands array<bigint>"), "sketches")
    nodes = (described.where("node is not null").groupBy("node")
             .agg(F.min("key").alias("key"), F.first("bands").alias("bands")))
    buckets = nodes.select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = saved(buckets.join(shared, "band"), "buckets")
    weights = buckets.groupBy("node").agg(F.sum("n").alias("weight"))
    leaders = (buckets.join(weights, "node").groupBy("band").agg(F.max(F.struct("weight", "node")).alias("lead"))
               .select("band", F.col("lead.node").alias("leader")))
    placed = saved(buckets.join(leaders, "band").select("band", "node", *_pair("node", "leader")), "placed")

    # Full sets, only of nodes that share a bucket, from one row of each node.
    wanted = buckets.select("node").distinct().join(nodes.select("node", "key"), "node")
    sets = saved(rows.join(wanted, "key").dropDuplicates(["node"]).select("node", "text")
                 .mapInArrow(_sets, "node binary, shingles array<bigint>, parity array<bigint>"), "sets")

    apart = saved(_measured(placed.select("u", "v").distinct(), sets), "apart")
    links = _linked(apart, percent)
    distance = 1 - F.col("common") / (F.col("sizes") - F.col("common"))
    placed = placed.join(apart, ["u", "v"]).select("band", "node", distance.alias("distance"))
    found = _linked(_measured(_remaining_pairs(placed, links, sets, percent), sets), percent)
    links = links.union(saved(found, "links"))

    rooted = described.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted = rooted.select("key", "doc_id", "n_shingles", "root")
    smallest = (rooted.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least_id")))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    return (rooted.join(smallest, "root", "left")
            .select("key", "doc_id", "n_shingles", "root", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept")))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      percent: int = 80) -> DataFrame:
    """The documents with one row left of each group of near-duplicates.

    The row with the group's smallest id stays; of several such rows (a
    repeated id or row) one stays.  Rows without words are all kept.
    """
    key = row_key(id_col, text_col)
    groups = near_duplicates(docs, id_col, text_col, percent)
    with_words = groups.where("kept and n_shingles > 0")
    kept = (with_words.groupBy("root").agg(F.min("key").alias("_row_key"))
            .select("_row_key", F.lit(True).alias("_single")))
    empty = groups.where("n_shingles = 0").select(F.col("key").alias("_row_key"), F.lit(False).alias("_single"))
    stays = docs.withColumn("_row_key", key).join(kept.unionByName(empty.distinct()), "_row_key")
    # Equal rows share a key: one of them stays, unless they hold no words.
    copy = F.when(F.col("_single"), F.lit(0)).otherwise(F.monotonically_increasing_id())
    return (stays.withColumn("_copy", copy).dropDuplicates(["_row_key", "_copy"])
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
