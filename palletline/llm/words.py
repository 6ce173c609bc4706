"""Hashes of words and word runs for whole Arrow batches of text.

A word is a maximal run of bytes other than the ASCII blanks 0x20 and
0x09-0x0D, so multi-byte characters are always inside words.  All work is on
flat NumPy arrays covering many documents, never a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are hashed in slices of about this many bytes to bound memory.
SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
# Byte maps for ``hash_words``: upper to lower case, and also everything in
# ASCII but letters and digits to blanks.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = np.where([c >= 128 or chr(c).isalnum() for c in range(256)], LOWER, 32).astype(np.uint8)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive documents: a hash per word, where each document's
    words begin (``bounds`` has one entry more than documents), and the words'
    places in the joined text."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``length`` words inside one document, and the
        position of its first word among all words."""
        total = len(self.hashes) - length + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        value = np.full(total, length, dtype=np.uint64)
        for k in range(length):
            value = (value ^ self.hashes[k:k + total]) * _ODD
            value ^= value >> np.uint64(32)
        # Runs that would cross into the next document are left out.
        inside = np.ones(total, dtype=bool)
        for back in range(1, length):
            edge = self.bounds[1:-1] - back
            inside[edge[(edge >= 0) & (edge < total)]] = False
        at = np.flatnonzero(inside)
        return mix(value[at]), at

    def document_of(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, at, side="right") - 1


def joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts, and where each text begins (with the end of
    the last one); null texts have none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data_buffer = texts.buffers()
    if len(texts) == 0 or not data_buffer:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data_buffer, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def row_values(values: pa.Array | np.ndarray, rows: np.ndarray | None = None) -> np.ndarray:
    """One value per (row, hash), to test membership row by row: of hashes with
    their rows, or of a list column."""
    if rows is None:
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        sizes = np.asarray(pc.list_value_length(values).fill_null(0))
        rows = np.repeat(np.arange(len(values)), sizes)
        values = np.asarray(values.flatten()).view(np.uint64)
    return values ^ mix(rows.astype(np.uint64) + np.uint64(1))


def in_rows(hashes: np.ndarray, rows: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    return np.isin(row_values(hashes, rows), wanted)


def hash_words(texts: pa.Array, table: np.ndarray | None = None) -> Words:
    """Hash the words of each text, its bytes first mapped through ``table``;
    null texts have none."""
    data, offsets = joined(texts)
    if not len(data):
        none = np.empty(0, np.int64)
        return Words(none.view(np.uint64), offsets, none.view(np.uint8), none, none)
    if table is not None:
        data = table[data]
    solid = ~_BLANK[data]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    before = np.concatenate(([False], solid[:-1]))
    before[edges] = False
    after = np.concatenate((solid[1:], [False]))
    after[edges - 1] = False
    starts = np.flatnonzero(solid & ~before)
    sizes = np.flatnonzero(solid & ~after) + 1 - starts
    # Eight bytes at a time: an unaligned 64-bit view starting at every byte.
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = sizes.astype(np.uint64) * _ODD
    active, done = np.arange(len(starts)), 0
    while len(active):
        left = sizes[active] - done
        chunk = eight[starts[active] + done] & _MASKS[np.minimum(left, 8)]
        hashes[active] = mix(hashes[active] ^ chunk)
        done += 8
        active = active[left > 8]
    return Words(hashes, np.searchsorted(starts, offsets), data, starts, sizes)


def slices(batch: pa.RecordBatch, text_col: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text."""
    sizes = np.asarray(pc.binary_length(batch.column(text_col)).fill_null(0))
    total = np.cumsum(sizes, dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        base = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, base + size, side="right")))
        yield batch.slice(first, last - first)
        first = last
