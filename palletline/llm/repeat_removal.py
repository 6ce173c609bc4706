"""Removal of byte runs that already stand earlier in the corpus.

A run counts as repeated from ``size`` bytes on.  Repeats are found as maximal
repeats in enhanced suffix arrays (sorted suffixes with the common prefix of
neighbours), one small array per anchor instead of one for the whole corpus:

1. The anchor of a ``size``-byte window is its 32-byte piece with the smallest
   hash.  Equal windows have equal anchors at the same place, so every repeat is
   complete among the texts that share its anchor.  Consecutive windows with one
   anchor form a stretch.
2. Stretches are first compared by hash.  Copies of a stretch go as a whole, and
   anchors with a single form of stretch need no text at all.
3. The forms of the other anchors travel once each.  Their suffixes are sorted,
   and a scan with a stack walks the tree of common-prefix intervals.  An interval
   whose members differ in the byte before them is a maximal repeat; all its
   occurrences but the earliest are removed.

A passage in a third of all documents reaches the second step once per slice of
text and the third step once.

Odd rows: null and empty texts have no bytes; a row without an id is returned
whole and removes nothing; rows that share an id count as one document, and
identical ones among them never remove each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palletline.llm.tables import saved
from palletline.llm.words import in_rows, joined, mix, row_values, slices

SIZE = 100
ANCHOR = 32
# Texts are hashed in parts of so many bytes.  Positions in a part take the low
# bits of the value whose minimum selects an anchor.
PART = 1 << 20
_LOW = np.uint64((1 << 21) - 1)
_FACTORS = mix(np.arange(1, 5, dtype=np.uint64)) | np.uint64(1)
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64."""
    def rising(base: int) -> np.ndarray:
        values = np.full(count, base, dtype=np.uint64)
        values[0] = 1
        return np.cumprod(values, dtype=np.uint64)

    return rising(_BASE), rising(pow(_BASE, -1, 1 << 64))


@dataclass
class Stretches:
    """Runs of windows with one anchor: text row, first byte and end in the joined
    texts, place of the anchor, its hash, and the hash of all bytes."""

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    at: np.ndarray
    anchor: np.ndarray
    form: np.ndarray

    def take(self, chosen: np.ndarray) -> Stretches:
        return Stretches(*(getattr(self, name)[chosen] for name in self.__dataclass_fields__))

    def repeated_here(self) -> np.ndarray:
        """Whether the same stretch stands earlier in the same text."""
        order = np.lexsort((self.first, self.form, self.row))
        again = np.zeros(len(order), dtype=bool)
        again[order[1:]] = ((self.form[order[1:]] == self.form[order[:-1]])
                            & (self.row[order[1:]] == self.row[order[:-1]]))
        return again


def stretches(data: np.ndarray, bounds: np.ndarray, size: int) -> Stretches:
    crossing = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(crossing, np.maximum(bounds[1:] - size + 1, 0), 1)
    np.add.at(crossing, bounds[1:], -1)
    inside = np.cumsum(crossing[:-1]) == 0
    found: list[tuple[np.ndarray, ...]] = []
    up, down = _powers(PART + size)
    for begin in range(0, len(data) - size + 1, PART):
        part = data[begin:begin + PART + size - 1]
        grams = len(part) - ANCHOR + 1
        eight = np.ndarray((len(part) - 7,), "<u8", part, strides=(1,))
        anchor = eight[:grams] * _FACTORS[0]
        for k in range(1, ANCHOR // 8):
            anchor += eight[8 * k:8 * k + grams] * _FACTORS[k]
        anchor = mix(anchor)
        low = (anchor & ~_LOW) | np.arange(grams, dtype=np.uint64)
        width = 1
        while 2 * width <= size - ANCHOR + 1:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        rest = size - ANCHOR + 1 - width
        low = np.minimum(low[:len(low) - rest], low[rest:])
        at = (low & _LOW).astype(np.int64)
        good = inside[begin:begin + len(at)]
        new = good.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~good[:-1]
        over = good.copy()
        over[:-1] &= (at[1:] != at[:-1]) | ~good[1:]
        first, end = np.flatnonzero(new), np.flatnonzero(over) + size
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LETTERS[part] * up[:len(part)], dtype=np.uint64)))
        form = mix((total[end] - total[first]) * down[first] + (end - first).astype(np.uint64))
        found.append((first + begin, end + begin, at[first] + begin, anchor[at[first]], form))
    if not found:
        none = np.empty(0, np.int64)
        return Stretches(none, none, none, none, none.view(np.uint64), none.view(np.uint64))
    first, *others = map(np.concatenate, zip(*found))
    return Stretches(np.searchsorted(bounds, first, side="right") - 1, first, *others)


def _emit_forms(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Distinct (anchor, form, document) rows of each slice.  A form that a smaller
    id of the slice has is a copy already and needs no meeting at its anchor."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = stretches(*joined(part.column("text")), size)
            ids = np.asarray(part.column("doc_id"))[found.row]
            order = np.lexsort((ids, found.form, found.anchor))
            anchor, form, ids = found.anchor[order], found.form[order], ids[order]
            same = np.zeros(len(ids), dtype=bool)
            same[1:] = (form[1:] == form[:-1]) & (anchor[1:] == anchor[:-1])
            fresh = ~same
            fresh[1:] |= ids[1:] != ids[:-1]
            anchor, form, ids, copy = anchor[fresh], form[fresh], ids[fresh], same[fresh]
            meeting = np.where(copy, mix(form ^ ids.view(np.uint64)), anchor)
            yield pa.RecordBatch.from_arrays(
                [pa.array(meeting.view(np.int64)), pa.array(form.view(np.int64)), pa.array(ids), pa.array(copy)],
                names=["meeting", "form", "doc_id", "copy"])


def _compared(forms: DataFrame) -> DataFrame:
    """Per document, the stretches that an earlier one has (``copies``) and those
    that share their anchor with other forms (``open``)."""
    form, anchor = Window.partitionBy("meeting", "form"), Window.partitionBy("meeting")
    judged = forms.select(
        "doc_id", "form", (F.col("copy") | (F.col("doc_id") > F.min("doc_id").over(form))).alias("copy"),
        (F.min("form").over(anchor) != F.max("form").over(anchor)).alias("varied"))
    return (judged.where("copy or varied").groupBy("doc_id")
            .agg(F.collect_set(F.when(F.col("copy"), F.col("form"))).alias("copies"),
                 F.collect_set(F.when(~F.col("copy"), F.col("form"))).alias("open")))


def _emit_open(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The text of every open stretch, once per document."""
    for batch in batches:
        batch = batch.filter(pc.greater(pc.list_value_length(batch.column("open")), 0))
        for part in slices(batch, "text"):
            data, bounds = joined(part.column("text"))
            found = stretches(data, bounds, size)
            found = found.take(in_rows(found.form, found.row, row_values(part.column("open"))))
            found = found.take(~found.repeated_here())
            text = data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.anchor.view(np.int64)), pa.array(found.form.view(np.int64)),
                 pa.array(np.asarray(part.column("doc_id"))[found.row]), pa.array(found.first - bounds[found.row]),
                 pa.array(found.at - found.first),
                 pa.array([text[a:b] for a, b in zip(found.first.tolist(), found.end.tolist())], pa.binary())],
                names=["anchor", "form", "doc_id", "start", "before", "text"])


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "big") ^ int.from_bytes(b[:size], "big")
    return size - (differing.bit_length() + 7) // 8


def maximal_repeats(forms: list[tuple[int, int, int, bytes]], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Maximal repeats among the stretches around one anchor, each given as
    (doc_id, start, bytes before the anchor, text).

    Yields (stretch, offset in it, length, earliest stretch, offset there) for each
    occurrence but the earliest.  An occurrence inside a longer repeat that also
    has an earlier occurrence is given there alone.
    """
    # A maximal repeat begins where texts before the anchor part or end.
    lefts = sorted(text[:before][::-1] for _, _, before, text in forms)
    begins = {len(left) for left in lefts} | {_common(a, b) for a, b in zip(lefts, lefts[1:])}
    suffixes = sorted((text[before - back:], k, before - back) for k, (_, _, before, text) in enumerate(forms)
                      for back in begins if back <= before and len(text) - before + back >= size)
    # Open intervals: common prefix, earliest member, the byte before all members
    # (None once they differ), and members that are not the earliest.
    stack: list[list] = []
    found = []
    previous = b""
    for suffix, k, offset in [*suffixes, (b"", None, 0)]:
        common = _common(previous, suffix)
        while stack and stack[-1][0] > common:
            length, earliest, left, later = node = stack.pop()
            if left is None and length >= size:
                found += [(other, begin, length, earliest[2], earliest[3]) for _, _, other, begin in later]
            if stack and stack[-1][0] >= common:
                parent = stack[-1]
                parent[3].append(max(parent[1], earliest))
                parent[1] = min(parent[1], earliest)
                parent[2] = left if left == parent[2] else None
            elif common >= size:
                stack.append([common, earliest, left, []])
        if k is not None:
            doc, start, _, text = forms[k]
            stack.append([len(suffix), (doc, start + offset, k, offset), text[offset - 1] if offset else None, []])
        previous = suffix
    reached: dict[int, int] = {}  # by stretch, the end of the occurrences given so far
    for repeat in sorted(found, key=lambda repeat: (repeat[1], -repeat[2])):
        k, begin, length = repeat[:3]
        if begin + length > reached.get(k, 0):
            reached[k] = begin + length
            yield repeat


def _repeats(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Maximal repeats of rows that come sorted by anchor; holds one anchor's rows
    and one batch."""
    names = ["doc_id", "form", "begin", "length", "first_doc_id", "first_start"]

    def group(rows: list[tuple]) -> Iterator[tuple]:
        # Rows that share an id may hold the same stretch.
        rows = list({row[1]: row for row in sorted(rows, key=lambda row: row[3], reverse=True)}.values())
        for k, begin, length, first, offset in maximal_repeats([row[2:] for row in rows], size):
            yield rows[k][2], rows[k][1], begin, length, rows[first][2], rows[first][3] + offset

    rows: list[tuple] = []
    for batch in batches:
        found = []
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if rows and rows[0][0] != row[0]:
                found += group(rows)
                rows = []
            rows.append(row)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found) or ()] if found
                                         else [pa.array([], pa.int64())] * len(names), names=names)
    if rows and (found := list(group(rows))):
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)


def _cut(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            data, bounds = joined(part.column("text"))
            found = stretches(data, bounds, size)
            known = np.asarray(part.column("doc_id").is_valid())[found.row]
            again = found.repeated_here()
            gone = known & (again | in_rows(found.form, found.row, row_values(part.column("copies"))))
            depth = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(depth, found.first[gone], 1)
            np.add.at(depth, found.end[gone], -1)
            repeats = part.column("repeats")
            if len(inner := repeats.flatten()):
                firsts = found.take(~again)
                keys = row_values(firsts.form, firsts.row)
                order = np.argsort(keys)
                forms, begin, length = (np.asarray(inner.field(name)) for name in ("form", "begin", "length"))
                rows = np.repeat(np.arange(len(repeats)), np.asarray(repeats.value_lengths().fill_null(0)))
                wanted = row_values(forms.view(np.uint64), rows)
                place = order[np.minimum(np.searchsorted(keys[order], wanted), len(order) - 1)]
                # Of rows that share an id, only the one that holds the stretch matches.
                here = keys[place] == wanted
                begin = firsts.first[place[here]] + begin[here]
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + length[here], -1)
            covered = np.cumsum(depth[:-1]) > 0
            edge = np.diff(covered.astype(np.int8), prepend=np.int8(0)) > 0
            inner_bounds = bounds[:-1][bounds[:-1] < len(data)]
            edge[inner_bounds] = covered[inner_bounds]
            removed, spans = (np.diff(np.concatenate(([0], np.cumsum(x)))[bounds]) for x in (covered, edge))
            kept = data[~covered].tobytes()
            ends = np.cumsum(np.diff(bounds) - removed).tolist()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(removed), pa.array(spans),
                 pa.array([kept[a:b] for a, b in zip([0, *ends], ends)], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeat_groups(docs: DataFrame, compared: DataFrame, size: int = SIZE) -> DataFrame:
    """Maximal repeats among the open stretches of ``compared``: a row per occurrence
    but the earliest, with the stretch that holds it, and the place of the
    earliest, which names the group together with the length."""
    texts = docs.join(compared, "doc_id", "left").mapInArrow(
        partial(_emit_open, size=size), "anchor bigint, form bigint, doc_id bigint, start bigint, before bigint, text binary")
    return texts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        partial(_repeats, size=size),
        "doc_id bigint, form bigint, begin bigint, length bigint, first_doc_id bigint, first_start bigint")


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = SIZE) -> DataFrame:
    """Remove every byte inside a ``size``-byte string that also starts earlier: in a
    document with a smaller id, or before it in the same one.  Judged on the texts
    as given, in UTF-8; matches never cross documents.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (the bytes left), one row per input row.
    """
    if size < 2 * ANCHOR:
        raise ValueError(f"size must be at least {2 * ANCHOR}")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    forms = rows.where("doc_id is not null").mapInArrow(
        partial(_emit_forms, size=size), "meeting bigint, form bigint, doc_id bigint, copy boolean")
    compared = saved(_compared(forms), "compared-stretches")
    repeats = (repeat_groups(rows, compared, size).groupBy("doc_id")
               .agg(F.collect_list(F.struct("form", "begin", "length")).alias("repeats")))
    return (rows.join(compared, "doc_id", "left").join(repeats, "doc_id", "left")
            .mapInArrow(partial(_cut, size=size),
                        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))
