"""Approximate nearest neighbours by an adaptive scan over dimensions.

Vectors are dealt into lists around k-means centres and turned by one random
rotation, after which any few dimensions stand for all.  Inside each probed list
a query reads its candidates a block of columns at a time; after each block a
hypothesis test abandons candidates whose partial distance already says they are
farther than the tenth nearest so far.  Survivors are measured exactly.

Centres are fitted on a bounded sample, every vector is indexed, and the number
of lists to probe is the smallest that finds the wanted share of true
neighbours in that sample; a query near small lists reads on until they hold as
many rows as it asks for.  There are more lists in larger tables.  Lists and their queries are cut into blocks of
bounded size, so a vector that a third of all rows share is split over tasks.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletline.llm.tables import saved

FEWEST_LISTS, MOST_LISTS = 64, 512
SAMPLE_ROWS = 8192
TARGET_RECALL = 0.98
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
COLUMNS = 16
# Abandon when the estimate exceeds the bound by this many deviations.
DOUBT = 2.1


class Index:
    """Rotation, list centres and number of lists to probe."""

    def __init__(self, sample: np.ndarray, lists: int, neighbours: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.rotation = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))[0]
        lists = max(1, min(lists, len(sample) // 16))
        self.centres = sample[rng.choice(len(sample), lists, replace=False)]
        for _ in range(12):
            home = self.nearest_lists(sample, 1)[:, 0]
            for k in range(lists):
                if (home == k).any():
                    self.centres[k] = sample[home == k].mean(axis=0)
        self.probes = self._needed_probes(sample, neighbours, rng)

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        far = (self.centres ** 2).sum(axis=1) - 2 * vectors @ self.centres.T
        return np.argsort(far, axis=1, kind="stable")[:, :count]

    def _needed_probes(self, sample: np.ndarray, neighbours: int, rng: np.random.Generator) -> int:
        asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
        far = (sample ** 2).sum(axis=1) - 2 * sample[asked] @ sample.T
        far[np.arange(len(asked)), asked] = np.inf
        true = np.argsort(far, axis=1)[:, :neighbours]
        home = self.nearest_lists(sample, 1)[:, 0]
        place = np.argsort(self.nearest_lists(sample[asked], len(self.centres)), axis=1)
        ranks = np.take_along_axis(place, home[true], axis=1)
        return int(np.quantile(ranks, TARGET_RECALL)) + 1


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray,
         ids: np.ndarray, neighbours: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's nearest rows of one block, by exact distance and id; never fewer
    than asked for if the block holds them."""
    width = vectors.shape[1]
    alive = np.arange(len(ids))
    first = ((vectors[:4 * neighbours] - query) ** 2).sum(axis=1)
    nearest_first = np.argsort(first, kind="stable")[:neighbours]
    bound = first[nearest_first[-1]] if len(first) >= neighbours else np.inf
    # Turned copies of one vector may differ by rounding, in proportion to its norm.
    slack = 1e-12 * ((query ** 2).sum() + bound)
    partial = np.zeros(len(ids))
    for begin in range(0, width, COLUMNS):
        end = min(begin + COLUMNS, width)
        partial = partial + ((turned[alive, begin:end] - turned_query[begin:end]) ** 2).sum(axis=1)
        limit = bound * end / width * (1 + DOUBT / np.sqrt(end)) ** 2 if end < width else bound * (1 + 1e-9)
        near = partial <= limit + slack
        alive, partial = alive[near], partial[near]
    alive = np.union1d(alive, nearest_first)
    score = np.sqrt(((vectors[alive] - query) ** 2).sum(axis=1))
    best = np.lexsort((ids[alive], score))[:neighbours]
    return alive[best], score[best]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", lists: int | None = None) -> DataFrame:
    """Each query's nearest vectors by Euclidean distance, its own id left out.

    ``queries`` are all rows of ``vectors`` with the wanted ids; a repeated id is
    asked once, with its smallest vector.  ``lists`` defaults to one for every
    20,000 vectors, within 64 and 512.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, nearest
    first and equal distances by the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("bigint").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
                .where("vector is not null and forall(vector, x -> x is not null and not isnan(x) "
                       "and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"))

    spark = vectors.sparkSession
    out = "query_id bigint, rank int, vec_id bigint, score double"
    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if common is None:
        return spark.createDataFrame([], out)
    width = common["width"]
    rows, asked = (df.where(F.size("vector") == width) for df in (rows, usable(queries).where("vec_id is not null")))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    lists = lists or min(MOST_LISTS, max(FEWEST_LISTS, common["count"] // BLOCK_ROWS))
    index = Index(_matrix(sample.column("vector"), width), lists, neighbours)

    def deal(choose: Callable[[pa.RecordBatch], list]):
        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("vector"), pa.array(choose(batch), pa.list_(pa.int32()))],
                    names=["vec_id", "vector", "lists"])
        return dealt

    def home(batch: pa.RecordBatch) -> list:
        return index.nearest_lists(_matrix(batch.column("vector"), width), 1).tolist()

    def probed(batch: pa.RecordBatch) -> list:
        near = index.nearest_lists(_matrix(batch.column("vector"), width), len(index.centres))
        wanted = neighbours + np.asarray(batch.column("own"))[:, None]
        needed = (np.cumsum(held[near], axis=1) < wanted).sum(axis=1) + 1
        return [row[:max(index.probes, n)].tolist() for row, n in zip(near, needed)]

    ddl = "vec_id bigint, vector array<double>, lists array<int>"
    homes = saved(rows.mapInArrow(deal(home), ddl).select("vec_id", "vector", F.explode("lists").alias("list")), "vectors")
    held = np.zeros(len(index.centres), np.int64)
    for row in homes.groupBy("list").count().collect():  # one row per list
        held[row["list"]] = row["count"]
    once = asked.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.count("*").alias("own"))
    probing = saved(once.mapInArrow(deal(probed), ddl)
                    .select("vec_id", "vector", F.explode("lists").alias("list")), "queries")

    # One row per list says into how many blocks its vectors and queries go.
    blocks = (homes.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("row_blocks"))
              .join(probing.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("query_blocks")), "list"))
    blocks = saved(blocks, "blocks")

    def cut(df: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}s") - 1)).alias(other)
        at = F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.col(f"{own}s")).alias(own)
        return df.join(blocks, "list").select("list", "vec_id", "vector", at, spread)

    def search(candidates: pa.Table, group: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and group.num_rows:
            data, questions = (_matrix(t.column("vector"), width) for t in (candidates, group))
            turned, turned_questions = data @ index.rotation, questions @ index.rotation
            names = candidates.column("vec_id").to_pylist()
            ids = np.array([np.iinfo(np.int64).max if n is None else n for n in names])
            for query_id, q, t in zip(group.column("vec_id").to_pylist(), questions, turned_questions):
                own = np.count_nonzero(ids == query_id)
                at, score = scan(q, t, data, turned, ids, neighbours + own)
                found += [(query_id, names[a], s) for a, s in zip(at, score) if names[a] != query_id][:neighbours]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    keys = ["list", "row_block", "query_block"]
    found = (cut(homes, "row_block", "query_block").groupBy(*keys)
             .cogroup(cut(probing, "query_block", "row_block").groupBy(*keys))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    nearest = Window.partitionBy("query_id").orderBy("score", F.asc_nulls_last("vec_id"))
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
