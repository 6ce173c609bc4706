"""How far the word use of each source lies from the other sources of its language.

Word shares are smoothed counts in billionths, so all arithmetic is exact.  The
distance of two sources is the sum of their share differences over all words that
enough documents of the language hold.  With G sources and V words that is
G * G * V differences, cut into a three-dimensional grid: a task owns one cell
(block of sources, block of sources, block of words), gets the two slices of the
count table it needs, and returns partial sums.  These are added up along the word
axis.  A slice is copied once per block of sources, and a cell holds a bounded
number of sources and words, whatever the corpus holds.

Words that neither source of a pair has are not sent: their difference is the
same for all of them, so it is added at the end by their number.

Odd rows: null text, language and source count as empty strings; repeated rows
count as often as they come; a language without frequent words has distances of 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palletline.llm.tables import saved
from palletline.llm.words import LOWER, hash_words, mix, slices

MIN_DOCUMENTS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
# Mean size of a block along the two kinds of axes.
BLOCK_SOURCES, BLOCK_TERMS = 64, 4096

# ASCII letters in lower case and all other characters stay; the rest are blanks.
_LETTERS = np.where([c >= 128 or chr(c).isalpha() for c in range(256)], LOWER, 32).astype(np.uint8)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, per slice."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = hash_words(part.column("text"), _LETTERS)
            if not len(words.hashes):
                continue
            codes: dict[tuple, int] = {}
            group = np.array([codes.setdefault(g, len(codes)) for g in
                              zip(part.column("lang").to_pylist(), part.column("source").to_pylist())])
            owner = np.repeat(np.arange(part.num_rows), np.diff(words.bounds))
            key = words.hashes ^ mix(group[owner].astype(np.uint64) + np.uint64(1))
            order = np.argsort(key, kind="stable")  # documents stay in order under each key
            key, owner = key[order], owner[order]
            fresh = np.ones(len(order), dtype=bool)
            fresh[1:] = key[1:] != key[:-1]
            first = np.flatnonzero(fresh)
            fresh[1:] |= owner[1:] != owner[:-1]
            text, starts = words.data.tobytes(), words.starts[order[first]]
            ends = starts + words.sizes[order[first]]
            of = pa.array(group[owner[first]])
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(names, pa.string()).take(of) for names in zip(*codes)),
                 pa.array([text[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()).cast(pa.string()),
                 pa.array(np.diff(np.append(first, len(order)))),
                 pa.array(np.add.reduceat(fresh.astype(np.int64), first))],
                names=["lang", "source", "term", "n", "documents"])


def _share(n: str, total: str) -> Column:
    """Smoothed share of a term in billionths; in decimals, so no count is too large."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(28, 0)) * {UNIT}) "
                  f"div (cast({total} as decimal(28, 0)) + {SMOOTHING} * terms)")


def _cell(rows: pa.Table) -> pa.Table:
    """Partial distances of one cell.  Each source has a row without a term, which
    holds its share of words that it never uses."""
    term = rows.column("term").combine_chunks().dictionary_encode()
    names = rows.column("source").combine_chunks().dictionary_encode()
    code, term = np.asarray(names.indices), np.asarray(term.indices.fill_null(-1))
    share, block = np.asarray(rows.column("share")), np.asarray(rows.column("block"))
    rare = np.zeros(len(names.dictionary), np.int64)
    rare[code[term < 0]] = share[term < 0]
    side = np.zeros(len(rare), np.int64)
    side[code] = block
    shares = np.repeat(rare[:, None], term.max(initial=-1) + 1, axis=1)
    shares[code[term >= 0], term[term >= 0]] = share[term >= 0]
    up, across = (rows.column(name)[0].as_py() for name in ("up", "across"))
    first, second, part, base = [], [], [], []
    others = np.flatnonzero(side == across)
    for k in np.flatnonzero(side == up):
        chosen = others[others > k] if up == across else others
        unseen = np.abs(rare[chosen] - rare[k])
        first += [k] * len(chosen)
        second.append(chosen)
        part.append(np.abs(shares[chosen] - shares[k]).sum(axis=1) - unseen * shares.shape[1])
        base.append(unseen)
    second, part, base = (np.concatenate([np.empty(0, np.int64), *x]) for x in (second, part, base))
    take = lambda at: names.dictionary.take(pa.array(at, pa.int64()))
    return pa.table({"lang": pa.array([rows.column("lang")[0].as_py()] * len(part), pa.string()), "source": take(first),
                     "item": take(second), "part": pa.array(part), "base": pa.array(base)})


def _pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, both ways."""
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / BLOCK_SOURCES).alias("blocks"), F.ceil(F.max("terms") / BLOCK_TERMS).alias("depth"))
    sizes = sizes.withColumn("depth", F.greatest("depth", F.lit(1)))
    placed = shares.join(sizes, "lang").withColumn("layer", F.expr("pmod(xxhash64(term), depth)"))
    unused = (groups.join(sizes, "lang").withColumn("layer", F.explode(F.expr("sequence(0, depth - 1)")))
              .select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("share"),
                      "blocks", "layer"))
    rows = placed.select("lang", "source", "term", "share", "blocks", "layer").unionByName(unused)
    rows = (rows.withColumn("block", F.expr("pmod(xxhash64(source), blocks)"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .select("lang", "source", "term", "share", "block", "layer", F.least("block", "other").alias("up"),
                    F.greatest("block", "other").alias("across")))
    cells = rows.groupBy("lang", "up", "across", "layer").applyInArrow(
        _cell, "lang string, source string, item string, part bigint, base bigint")
    # The order of two sources may differ from cell to cell.
    pair = F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")
    summed = (cells.groupBy("lang", *pair).agg(F.sum("part").alias("part"), F.max("base").alias("base"))
              .join(groups.select("lang", "terms").distinct(), "lang")
              .withColumn("value", F.col("part") + F.col("base") * F.col("terms")))
    return summed.select("lang", "value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")
    ).select("lang", "pair.*", "value")


def source_divergence(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
                      min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Compare the word use of all sources of each language.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; those in
    at least ``min_documents`` documents of a language count.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``.  Part ``pair`` has the
    distance to each other source; part ``term`` the ``top`` terms that the source uses
    more than its language does, with the difference of the shares.
    """
    rows = docs.select(*(F.coalesce(F.col(column), F.lit("")).alias(name) for column, name in
                         ((text_col, "text"), (lang_col, "lang"), (source_col, "source"))))
    counts = (rows.mapInArrow(_count, "lang string, source string, term string, n bigint, documents bigint")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))
    of_term = Window.partitionBy("lang", "term")
    kept = saved(counts.select("lang", "source", "term", "n", F.sum("n").over(of_term).alias("lang_n"),
                               F.sum("documents").over(of_term).alias("documents"))
                 .where(F.col("documents") >= min_documents), "frequent-terms")
    terms = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = saved(rows.select("lang", "source").distinct().join(terms, "lang", "left")
                   .join(totals, ["lang", "source"], "left").na.fill(0)
                   .withColumn("unused", F.when(F.col("terms") > 0, _share("0", "total")).otherwise(0)), "groups")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share("n", "total").alias("share"), _share("lang_n", "lang_total").alias("usual"))

    pairs = _pair_distances(shares, groups).withColumn("part", F.lit("pair"))
    own = (shares.where("share > usual")
           .select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"),
                   F.lit("term").alias("part")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
    return ranked.select("lang", "source", "part", "item", "value", "rank")
