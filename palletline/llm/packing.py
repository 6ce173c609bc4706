"""Packing of tokenized documents into fixed-length training sequences.

Bounded-space online packing: every partition keeps a fixed number of open
sequences.  A document (or what is left of it after cutting off full
sequences) goes where it fits best; when it fits nowhere, the fullest open
sequence is topped up with its first tokens and emitted.  The few sequences
still open at a partition's end are merged with those of other partitions.

Odd rows: a null or empty text is a document of the end token alone; repeated
rows are packed as often as they come.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.llm.tables import saved
from palletline.llm.words import slices

OPEN_SEQUENCES = 16
# A document is never cut to fill a gap smaller than this many tokens.
SMALLEST_PIECE = 8
# Leftovers of so many neighbouring partitions are merged in one group.
MERGED_PARTITIONS = 64


# How a byte-level vocabulary's splitter cuts texts before pairs are merged.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """The vocabulary as byte strings whose ids are their merge ranks; None if it
    isn't a plain byte-level one in that order."""
    model, before = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (before.get("type"), before.get("add_prefix_space"), before.get("use_regex", True), spec.get("normalizer"))
    if model["type"] != "BPE" or plain != ("ByteLevel", False, True, None) or model.get("dropout"):
        return None
    # Such files write a byte as itself if it is printable, else as the next code point from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    added = {token["content"] for token in spec["added_tokens"]}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    order = [model["vocab"][pair.replace(" ", "")] for pair in merges]
    if order != sorted(order):
        return None
    return {bytes(byte[c] for c in token): rank for token, rank in model["vocab"].items() if token not in added}


class Encoder:
    """Token ids of whole texts, by the vocabulary file of a tokenizer.

    Byte-level vocabularies are merged by tiktoken, which gives the same ids in a
    third of the time.  Texts that hold a control token, and all other
    vocabularies, go to the tokenizer itself.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.control = [token["content"] for token in spec["added_tokens"]]
        ranks = _merge_ranks(spec)
        self.merger = tiktoken.Encoding(path, pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={}) if ranks else None

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if self.merger is None or any(mark in text for mark in self.control):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self.merger.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept from task to task."""
    return Encoder(path)


class Packer:
    """Open sequences of one partition; finished ones are handed to ``emit``."""

    def __init__(self, size: int, emit):
        self.size, self.emit = size, emit
        self.open: list[list] = []  # [used tokens, pieces]

    def add(self, document: tuple, ids: memoryview) -> None:
        """Place one document; ``ids`` holds four bytes per token."""
        total, start = len(ids) // 4, 0
        while total - start >= self.size:
            self.emit([self.size, [self._piece(document, ids, start, self.size)]])
            start += self.size
        while start < total:
            left = total - start
            fitting = [s for s in self.open if s[0] + left <= self.size]
            if fitting:
                target = max(fitting, key=lambda s: s[0])
            elif len(self.open) < OPEN_SEQUENCES:
                target = [0, []]
                self.open.append(target)
            else:
                target = max(self.open, key=lambda s: s[0])
                left = self.size - target[0]
                if left < SMALLEST_PIECE:
                    self._close(target)
                    continue
            target[1].append(self._piece(document, ids, start, left))
            target[0] += left
            start += left
            if target[0] == self.size:
                self._close(target)

    def _piece(self, document: tuple, ids: memoryview, start: int, length: int) -> tuple:
        return (*document, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4)

    def _close(self, target: list) -> None:
        self.open = [s for s in self.open if s is not target]
        self.emit(target)


FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "group"]


def _pack(batches: Iterator[pa.RecordBatch], tokenizer_path: str, size: int, end_id: int,
          schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part = TaskContext.get().partitionId()
    encode, end = encoder(tokenizer_path), np.array([end_id], dtype="<u4").tobytes()
    rows: list[tuple] = []
    number = part << 33

    def emit(sequence: list, group: int | None = None) -> None:
        nonlocal number
        offset = 0
        for piece in sequence[1]:
            rows.append((*piece, number, offset, group))
            offset += piece[2]
        number += 1

    def flushed() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    packer = Packer(size, emit)
    for batch in batches:
        for piece in slices(batch, "text"):
            for doc_id, text in zip(piece.column("doc_id").to_pylist(), piece.column("text").to_pylist()):
                packer.add((doc_id,), memoryview(encode(text or "") + end))
            yield flushed()
    for sequence in packer.open:
        emit(sequence, part // MERGED_PARTITIONS)
    yield flushed()


def _merge(rows: pa.Table, size: int) -> pa.Table:
    """Join sequences left open by neighbouring partitions, fullest first, each
    into the fullest joint sequence that still has room."""
    sequences = rows.column("sequence_id").to_pylist()
    used: dict[int, int] = {}
    for sequence, length in zip(sequences, rows.column("length").to_pylist()):
        used[sequence] = used.get(sequence, 0) + length
    joint: list[list[int]] = []  # [used tokens, sequence id]
    moved = {}
    for sequence, length in sorted(used.items(), key=lambda x: (-x[1], x[0])):
        fitting = [j for j in joint if j[0] + length <= size]
        target = max(fitting, key=lambda j: j[0]) if fitting else [0, sequence]
        if not fitting:
            joint.append(target)
        moved[sequence] = (target[1], target[0])
        target[0] += length
    offsets = [moved[q][1] + o for q, o in zip(sequences, rows.column("offset").to_pylist())]
    names = rows.column_names
    rows = rows.set_column(names.index("sequence_id"), "sequence_id", pa.array([moved[q][0] for q in sequences], pa.int64()))
    return rows.set_column(names.index("offset"), "offset", pa.array(offsets, pa.int64()))


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = 1024, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Each document is its text's ids and then ``end_id``.  Returns a row per
    piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    schema = pa.schema([(name, pa.int64()) for name in FIELDS])
    ddl = ", ".join(f"`{name}` bigint" for name in FIELDS)
    pieces = saved(rows.mapInArrow(partial(_pack, tokenizer_path=tokenizer_path, size=size, end_id=end_id,
                                           schema=schema), ddl), "pieces")
    merged = (pieces.where("`group` is not null").groupBy("group")
              .applyInArrow(lambda group: _merge(group, size), ddl))
    return pieces.where("`group` is null").unionByName(merged).drop("group")

