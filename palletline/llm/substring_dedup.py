"""Removal of long passages that already stand in an earlier document.

A passage counts as repeated from 13 words on.  Hashing every 13-word window of
a corpus would shuffle several times its size, so windows are found through
anchors: 7-word runs hashed only at word positions 0, 1 and 3 modulo 7.  These
residues are a difference cover: for any two positions some shift below 7
brings both onto covered positions, so two equal 13-word windows always share
an anchor at the same place inside them.  Only windows around a shared anchor
are then extended to their full 13 words and matched exactly by hash.

Before each shuffle, repeats inside one slice of text are settled on the spot
and a single representative of each hash travels by its value.  A passage that
stands in a third of all documents thus reaches its task once per slice.

Odd rows: null and blank texts have no words; a row without an id is returned
whole and removes nothing; rows that share an id never remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.llm.words import hash_words, in_rows, mix, row_values, slices

WINDOW_WORDS = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR_WORDS = WINDOW_WORDS - PERIOD + 1
# Anchors only nominate windows, so 48 bits do; a false match costs a little work.
ANCHOR_BITS = np.uint64(0xFFFF_FFFF_FFFF_0000)


def _anchors(texts: pa.Array):
    """Anchor hashes with the document and the word position of each."""
    words = hash_words(texts)
    hashes, at = words.runs(ANCHOR_WORDS)
    hashes &= ANCHOR_BITS
    owner = words.document_of(at)
    covered = np.isin((at - words.bounds[owner]) % PERIOD, COVER)
    return words, hashes[covered], at[covered], owner[covered]


def _travelling(hashes: np.ndarray, ids: np.ndarray, with_first: bool) -> pa.RecordBatch:
    """Distinct (hash, id) rows of one slice.  Rows whose hash has a smaller id
    here are settled and spread evenly; the others travel by their hash.  With
    ``with_first`` the smallest id's row is settled too when others follow it."""
    order = np.lexsort((ids, hashes))
    hashes, ids = hashes[order], ids[order]
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
    hashes, ids = hashes[fresh], ids[fresh]
    settled = np.zeros(len(hashes), dtype=bool)
    settled[1:] = hashes[1:] == hashes[:-1]
    spread = settled.copy()
    if with_first:
        settled[:-1] |= settled[1:]
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(ids), pa.array(~spread), pa.array(settled)],
        names=["hash", "doc_id", "travels", "settled"])


def _emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, hashes, _, owner = _anchors(part.column("text"))
            yield _travelling(hashes, np.asarray(part.column("doc_id"))[owner], True)


def _emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extend shared anchors: every window that holds one."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, anchors, at, owner = _anchors(part.column("text"))
            shared = np.zeros(len(words.hashes) + 1, dtype=np.int64)
            shared[at[in_rows(anchors, owner, row_values(part.column("hashes")))] + 1] = 1
            shared = np.cumsum(shared)
            hashes, start = words.runs(WINDOW_WORDS)
            near = shared[start + PERIOD] > shared[start]
            # Rows without an id have no shared anchors, so their 0 is never used.
            ids = np.asarray(part.column("doc_id").fill_null(0))[words.document_of(start[near])]
            yield _travelling(hashes[near], ids, False)


def _repeated(batches: Iterator[pa.RecordBatch], with_first: bool) -> Iterator[pa.RecordBatch]:
    """Rows, sorted by hash and id, whose hash also has a smaller id; with
    ``with_first`` also that smallest id's row.  Holds one batch at a time."""
    last_hash = first_id = None
    told = False  # whether the open hash's first row has been given out
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes, ids = np.asarray(batch.column("hash")), np.asarray(batch.column("doc_id"))
        settled = np.asarray(batch.column("settled").cast(pa.uint8())).astype(bool)
        begins = np.ones(len(hashes), dtype=bool)
        begins[1:] = hashes[1:] != hashes[:-1]
        run = np.cumsum(begins) - 1
        firsts = ids[begins].copy()
        open_run = last_hash is not None and hashes[0] == last_hash
        if open_run:
            firsts[0] = first_id
        later = settled | (ids != firsts[run])
        out_hash, out_id = hashes[later], ids[later]
        if with_first:
            repeated = np.zeros(len(firsts), dtype=bool)
            repeated[run[later]] = True
            give = repeated.copy()
            give[0] &= not (open_run and told)
            out_hash = np.append(out_hash, hashes[begins][give])
            out_id = np.append(out_id, firsts[give])
            told = bool(repeated[-1] or (open_run and told and len(firsts) == 1))
        last_hash, first_id = hashes[-1], firsts[-1]
        yield pa.RecordBatch.from_arrays([pa.array(out_id), pa.array(out_hash)], names=["doc_id", "hash"])


def _found(travelling: DataFrame, with_first: bool) -> DataFrame:
    """Per document, the hashes it shares with an earlier one."""
    task = F.when(F.col("travels"), F.col("hash")).otherwise(F.xxhash64("hash", "doc_id"))
    return (travelling.repartition(task).sortWithinPartitions("hash", "doc_id")
            .mapInArrow(partial(_repeated, with_first=with_first), "doc_id bigint, hash bigint")
            .groupBy("doc_id").agg(F.collect_set("hash").alias("hashes")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            texts = part.column("text")
            words = hash_words(texts)
            hashes, start = words.runs(WINDOW_WORDS)
            gone = start[in_rows(hashes, words.document_of(start), row_values(part.column("hashes")))]
            depth = np.zeros(len(words.hashes) + WINDOW_WORDS + 1, dtype=np.int64)
            np.add.at(depth, gone, 1)
            np.add.at(depth, gone + WINDOW_WORDS, -1)
            covered = np.cumsum(depth)[:len(words.hashes)] > 0
            kept, removed = [], []
            for row, text in enumerate(texts.to_pylist()):
                cover = covered[words.bounds[row]:words.bounds[row + 1]]
                found = (text or "").encode().split()
                removed.append(int(cover.sum()))
                if removed[-1]:
                    found = [found[k] for k in np.flatnonzero(~cover)]
                kept.append(b" ".join(found).decode())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(words.bounds), pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word inside a 13-word window that also starts in a document
    with a smaller id, judged on the texts as given.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words
    left, joined by single spaces), one row per input row.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    travelling = "hash bigint, doc_id bigint, travels boolean, settled boolean"
    shared = _found(rows.where("doc_id is not null").mapInArrow(_emit_anchors, travelling), True)
    # Both joins keep all rows, so that they read one and the same exchange.
    windows = rows.join(shared, "doc_id", "left").mapInArrow(_emit_windows, travelling)
    return (rows.join(_found(windows, False), "doc_id", "left")
            .mapInArrow(_cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string"))
