"""Licence and copyright notices in documents, exact or slightly damaged.

Text is reduced to lower-case words of letters and digits.  Fixed phrases are
found as they stand.  Longer notices may differ by a bounded number of edited
characters: a notice with at most k edits, cut into k + 1 pieces, keeps one
piece unharmed, so plain substring search for the pieces finds every candidate
place, and only there does an error-bounded pattern match decide.

Odd rows: null and blank texts have no words and no matches.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases whose every exact occurrence counts, with the label each one gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Notices searched with errors allowed: the label, and the words that tell one licence
# from another, which must stand there unharmed.
NOTICES = {
    "all rights reserved": ("reserved", "all"),
    "licensed under a creative commons attribution": ("cc-by", "attribution"),
    "licensed under cc by": ("cc-by", "cc by"),
    "licensed under cc by nc": ("cc-by-nc", "by nc"),
    "licensed under the apache license version 2 0": ("apache-2.0", "2 0"),
    "licensed under the gnu general public license": ("gpl", "gnu general"),
    "licensed under the mozilla public license": ("mpl", "mozilla"),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", ""),
    "redistribution and use in source and binary forms": ("bsd", ""),
    "released under the mit license": ("mit", "mit"),
}
CHARS_PER_ERROR = 9

# Upper case to lower case; everything in ASCII but letters and digits to blanks.
_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
               for c in range(256))


class _Notice:
    def __init__(self, text: str, label: str, telling: str):
        self.label, self.telling, self.size = label, telling, len(text)
        self.errors = len(text) // CHARS_PER_ERROR
        self.pattern = regex.compile(f"(?b)(?:{regex.escape(text, literal_spaces=True)}){{e<={self.errors}}}")
        cuts = [len(text) * k // (self.errors + 1) for k in range(self.errors + 2)]
        self.pieces = [(cut, text[cut:end]) for cut, end in zip(cuts, cuts[1:])]

    def regions(self, text: str) -> list[list[int]]:
        """Stretches of text around unharmed pieces, joined where they overlap."""
        found = []
        for cut, piece in self.pieces:
            at = text.find(piece)
            while at >= 0:
                begin = at - cut - self.errors
                found.append([max(0, begin), begin + self.size + 2 * self.errors])
                at = text.find(piece, at + 1)
        joined: list[list[int]] = []
        for begin, end in sorted(found):
            if joined and begin <= joined[-1][1]:
                joined[-1][1] = max(end, joined[-1][1])
            else:
                joined.append([begin, end])
        return joined

    def _tells(self, text: str, start: int, end: int) -> bool:
        """Whether the words touched by a match hold the telling ones."""
        last = text.find(" ", end - 1)
        return not self.telling or f" {self.telling} " in (
            f" {text[text.rfind(' ', 0, start + 1) + 1:last if last >= 0 else len(text)]} ")

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Start, end and number of edits of each match."""
        stretches = [(begin, min(end, len(text))) for begin, end in self.regions(text)]
        while stretches:
            begin, end = stretches.pop()
            if end - begin < self.size - self.errors:
                continue
            # The best match of a stretch comes first; others may stand on both sides.
            m = self.pattern.search(text, begin, end)
            if m:
                if self._tells(text, m.start(), m.end()):
                    yield m.start(), m.end(), sum(m.fuzzy_counts)
                stretches += [(begin, m.start()), (m.end(), end)]


def scan_text(text: str | None, notices: list[_Notice]) -> tuple[int, list[dict]]:
    words = (text or "").encode().translate(_WORDS).split()
    joined = b" ".join(words).decode()
    found: list[dict] = []
    starts: list[int] = []

    def add(label: str, start: int, end: int, errors: int, similarity: float, exact: bool) -> None:
        if not starts:  # where each word begins
            starts.extend(accumulate((len(word.decode()) + 1 for word in words), initial=0))
        first = min(bisect_right(starts, start + 1), len(words)) - 1
        last = first + joined[max(start, 0):end].strip().count(" ")
        found.append({"label": label, "first_word": first, "last_word": last, "errors": errors,
                      "similarity": similarity, "exact_phrase": exact})

    padded = f" {joined} "
    for phrase, label in PHRASES.items():
        at = padded.find(f" {phrase} ")
        while at >= 0:
            add(label, at, at + len(phrase), 0, 1.0, True)
            at = padded.find(f" {phrase} ", at + 1)
    for notice in notices:
        for start, end, errors in notice.matches(joined):
            add(notice.label, start, end, errors, 1 - errors / notice.size, False)
    return len(words), found


SCAN_DDL = ("doc_id bigint, n_words bigint, matches array<struct<label: string, first_word: bigint, "
            "last_word: bigint, errors: int, similarity: double, exact_phrase: boolean>>")
_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                               ("errors", pa.int32()), ("similarity", pa.float64()), ("exact_phrase", pa.bool_())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = [_Notice(text, *kind) for text, kind in NOTICES.items()]
    for batch in batches:
        results = [scan_text(text.as_py(), notices) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([n for n, _ in results], pa.int64()),
             pa.array([found for _, found in results], _MATCHES)], names=["doc_id", "n_words", "matches"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_words`` and ``matches``, each with
    its label, the words it spans (counted from 0), edits and similarity."""
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_scan, SCAN_DDL)
