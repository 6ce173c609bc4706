"""Spelling variants against comparing all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from palletline.llm import spelling
from palletline.llm.spelling import spelling_variants

DOCS = "doc_id bigint, text string, word string, n bigint"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts, dominance):
    fold = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    counts = Counter(w.translate(fold) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    out, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(word, o))
        if others and -others[0][0] >= dominance * n:
            forms[word] = others[0][1]
        out[word] = [n, len(others)]
    for word, row in out.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        out[word] = (word, form, root, row[0], row[1], counts.get(form))
    return sorted(out.values())


def make_texts():
    rng = random.Random(8)
    words = ["".join(rng.choice("abéÉ") for _ in range(rng.randint(7, 9))) for _ in range(60)]
    words += ["aaaaaaaa", "aaaaaaa", "aaaaaaaaa", "ÿÀ×÷ßæø", "x" * 400, "x" * 399]
    pool = []
    for k, word in enumerate(words):
        pool += [word] * rng.choice([1, 2, 3, 30, 400])
        for _ in range(4):
            at = rng.randrange(len(word))
            pool += [word[:at] + rng.choice(["", "a", "bé"]) + word[at + 1:]] * rng.choice([1, 2, 5])
    rng.shuffle(pool)
    marks = [" ", "-", "1", "\n", "日", "€", " ", "¿"]
    texts = ["".join(w.upper() * (w.isascii() and rng.random() < 0.2) or w + rng.choice(marks) for w in pool[k::20])
             for k in range(20)]
    return [*texts, None, "", " ", "short", texts[0], texts[0]]


@pytest.mark.parametrize("blocks", [1 << 21, 7])
def test_variants_equal_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "ROUND_BLOCKS", blocks)
    texts = make_texts()
    docs = spark.createDataFrame([(k, t, "w", 1) for k, t in enumerate(texts)], DOCS)
    got = spelling_variants(docs, dominance=3)
    assert sorted(map(tuple, got.collect())) == expected(texts, 3)


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], DOCS)).collect() == []
