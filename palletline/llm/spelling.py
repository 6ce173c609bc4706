"""Rare spellings of a vocabulary, each tied to the frequent word it is close to.

Two words are near if one inserted, deleted or replaced character turns one into
the other.  Comparing all pairs of words is out of the question, and sending every
possible edit of every word to a join would shuffle hundreds of rows a word.  So
the vocabulary goes into Bloom filters first, one per word length, whose entries
set a few bits of a single 64-bit block.  Every task asks them about all edits of
its words; only positive answers are written out as text and joined with the
vocabulary, which removes the false ones.

A filter takes about 16 bits a word.  What is broadcast at once has a fixed bound:
a larger filter is cut by blocks and sent in several rounds.

Odd rows: null and blank texts have no words; repeated rows count as often as they
come.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palletline.llm.tables import saved
from palletline.llm.words import mix

MIN_LENGTH, MIN_COUNT = 7, 2
# A spelling belongs to a near word that is so many times as frequent.
DOMINANCE = 10
WORDS_PER_BLOCK = 4
# Blocks of the filters that are broadcast at once (8 bytes each).
ROUND_BLOCKS = 1 << 21
# Words counted in a task before their counts are handed on, and edits tested at once.
COUNTED, TESTED = 300_000, 1 << 20

# For texts in Latin-1: A-Z in lower case, other letters as they are, the rest blanks.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 192 else 32 for c in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in Latin-1, whose letters are A-Z, a-z and U+00C0 to U+00FF."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """(word, n) of all words long and frequent enough."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flushed() -> pa.RecordBatch:
            kept = {word.decode("latin-1"): n for word, n in counts.items() if len(word) >= min_length}
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > COUNTED:
                    yield flushed()
        yield flushed()

    return (docs.select(F.col(text_col)).mapInArrow(counted, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


class Filter:
    """Where the words of each length have their blocks, and the blocks of one round."""

    def __init__(self, counts: dict[int, int], letters: bytes):
        self.letters = np.frombuffer(letters, np.uint8)
        self.sizes = {length: -(-n // WORDS_PER_BLOCK) for length, n in counts.items()}
        self.starts = dict(zip(self.sizes, np.cumsum([0, *self.sizes.values()]).tolist()))
        self.total = sum(self.sizes.values())

    def place(self, values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Block and bits of words of one length, from their sums of letter values."""
        values = mix(values)
        bits = np.zeros(values.shape, dtype=np.uint64)
        for k in range(4):
            bits |= np.uint64(1) << ((values >> np.uint64(6 * k)) & np.uint64(63))
        block = (values >> np.uint64(32)) % np.uint64(self.sizes[length])
        return block.astype(np.int64) + self.starts[length], bits


def _letter_values(length: int) -> np.ndarray:
    """A value for each position and letter; a word's value is their sum, so that an
    edit changes it by what it takes out and puts in."""
    return mix(_CODES[None, :] + np.arange(1, length + 1, dtype=np.uint64)[:, None] * _ODD)


def _by_length(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words of equal length as rows of letters, with their place in the batch;
    ``width`` is how many values each letter will need."""
    words = [word.encode("latin-1") for word in batch.column("word").to_pylist()]
    lengths = np.array([len(word) for word in words], dtype=np.int64)
    for length in np.unique(lengths).tolist():
        members = np.flatnonzero(lengths == length)
        step = max(1, TESTED // max(length, width))
        for begin in range(0, len(members), step):
            part = members[begin:begin + step]
            yield length, part, np.frombuffer(b"".join(words[k] for k in part), np.uint8).reshape(-1, length)


def _blocks(words: DataFrame, layout: Filter) -> DataFrame:
    """The filters' blocks that are not empty."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in _by_length(batch, 1):
                block, bits = layout.place(_letter_values(length)[np.arange(length), letters].sum(axis=1), length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return words.select("word").mapInArrow(placed, "block bigint, bits bigint").groupBy("block").agg(
        F.bit_or("bits").alias("bits"))


def _edits(letters: np.ndarray, layout: Filter) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Values of all words that lack one letter or have a greater one in its place:
    position, length, words, new letters, values.  Each near pair is met once."""
    count, length = letters.shape
    table = _letter_values(length)
    own = table[np.arange(length), letters]
    total = own.sum(axis=1)
    if length - 1 in layout.sizes:
        moved = table[np.arange(length) - 1, letters]  # as if one place further left
        value = total - own[:, 0]
        value = moved[:, 1:].sum(axis=1)
        for at in range(length):
            # Of equal neighbours only the last one goes; the result is the same.
            chosen = np.flatnonzero(letters[:, at] != letters[:, at + 1]) if at + 1 < length else np.arange(count)
            yield at, length - 1, chosen, None, value[chosen]
            if at + 1 < length:
                value = value + own[:, at] - moved[:, at + 1]
    for at in range(length):
        word, new = np.nonzero(layout.letters[None, :] > letters[:, at, None])
        new = layout.letters[new]
        yield at, length, word, new, total[word] - own[word, at] + table[at, new]


def _near(words: DataFrame, layout: Filter, first: int) -> DataFrame:
    """(word, n, other): edits of ``word`` that the filters of one round may hold."""
    last = min(first + ROUND_BLOCKS, layout.total)
    held = _blocks(words, layout).where(F.col("block").between(first, last - 1)).toArrow()
    blocks = np.zeros(last - first, dtype=np.uint64)
    blocks[np.asarray(held.column("block")) - first] = np.asarray(held.column("bits")).view(np.uint64)
    shared = words.sparkSession.sparkContext.broadcast(blocks)

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            rows, others = [], []
            for _, members, letters in _by_length(batch, len(layout.letters)):
                for at, length, word, new, value in _edits(letters, layout):
                    block, bits = layout.place(value, length)
                    here = (block >= first) & (block < last)
                    here[here] = (held[block[here] - first] & bits[here]) == bits[here]
                    word = word[here]
                    if new is None:
                        edited = np.delete(letters[word], at, axis=1)
                    else:
                        edited = letters[word].copy()
                        edited[:, at] = new[here]
                    text = edited.tobytes().decode("latin-1")
                    rows.append(members[word])
                    others += [text[k:k + length] for k in range(0, len(text), length)]
            found = batch.take(pa.array(np.concatenate([np.empty(0, np.int64), *rows])))
            yield pa.RecordBatch.from_arrays([*found.columns, pa.array(others, pa.string())], names=["word", "n", "other"])

    return words.select("word", "n").mapInArrow(probed, "word string, n bigint, other string")


def near_words(words: DataFrame) -> DataFrame:
    """All near pairs of a vocabulary (``word``, ``n``), in both directions:
    ``word``, ``other`` and ``other_n``."""
    lengths = words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).orderBy("length")
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct()
    layout = Filter({r["length"]: r["n"] for r in lengths.collect()},
                    "".join(sorted(r["letter"] for r in letters.collect())).encode("latin-1"))
    rounds = [_near(words, layout, first) for first in range(0, max(1, layout.total), ROUND_BLOCKS)]
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = reduce(DataFrame.unionByName, rounds).join(known, "other")
    return pairs.select(F.explode(F.array(
        F.struct("word", "n", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"),
                 F.col("n").alias("other_n")))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each one.  Every pass doubles the steps taken, and
    counts grow along the way, so a few passes are enough."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(reached.join(onward, "root", "left"), "spelling-roots")
        if step.where("further is not null").isEmpty():
            return reached
        reached = step.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Tie every word to the most frequent word near it, if that is at least
    ``dominance`` times as frequent.

    Returns a row per word of at least ``min_length`` letters and ``min_count``
    occurrences: ``word``, ``form`` (that near word, ties to the smallest; else
    null), ``root`` (where following the forms ends), ``n``, ``n_near`` (number of
    near words) and ``form_n``.
    """
    words = saved(count_words(docs, text_col, min_length, min_count), "vocabulary")
    best = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    strong = -F.col("best.n") >= dominance * F.col("n")
    near = saved(best.select("word", "n_near", F.when(strong, F.col("best.other")).alias("form"),
                             F.when(strong, -F.col("best.n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form is not null"))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n"))
