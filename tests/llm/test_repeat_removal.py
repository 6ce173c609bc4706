"""Removal of repeated bytes against brute force; all texts are made up for the tests."""

from __future__ import annotations

import random

from palletline.llm.repeat_removal import maximal_repeats, remove_repeated_bytes

SIZE = 64
DOCS = "doc_id bigint, text string, form string, copies int"


def make_rows(seed=3):
    rng = random.Random(seed)
    draw = lambda n: "".join(rng.choice("abcé \n") for _ in range(n))
    base = [draw(rng.randint(50, 600)) for _ in range(8)]
    texts = list(base)
    for text in base[:5]:
        for edits in (0, 1, 2, 4):
            copy = list(text)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice("xyz")
            texts.append("".join(copy))
    shared = draw(150)
    texts += [draw(30) + shared[:rng.randint(60, 150)] + draw(40) for _ in range(12)]
    texts += [draw(10) + shared[rng.randint(0, 80):] + draw(5) + shared for _ in range(4)]
    texts += [None, "", "short", "a" * 500, "ab" * 300, "é" * 200, base[0] * 3, "b" + "a" * 80]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def expected(rows, size):
    seen, result = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - size + 1):
            if data[k:k + size] in seen:
                gone[k:k + size] = [True] * size
            seen.add(data[k:k + size])
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result[doc] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return result


def got(df):
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in df.collect()}


def test_repeated_bytes_equal_brute_force(spark):
    for seed, size in ((3, SIZE), (4, 100)):
        rows = make_rows(seed)
        docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS).repartition(3)
        assert got(remove_repeated_bytes(docs, size=size)) == expected(rows, size)


def test_rows_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(1)
    text = "".join(rng.choice("abcdef") for _ in range(300))
    rows = [(None, text), (None, text), (5, text), (5, text), (5, "other " * 3), (9, "x" + text)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    removed = sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_repeated_bytes(docs).collect())
    assert removed == [(0, 0), (0, 0), (5, 0), (5, 0), (5, 0), (9, 300)]


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], DOCS)).collect() == []


def test_maximal_repeats_name_all_later_occurrences():
    # The anchor is "MM"; three texts share "cMMd", two of them also the "b" before it.
    forms = [(1, 0, 3, b"abcMMde"), (2, 0, 3, b"xbcMMdf"), (3, 0, 3, b"yzcMMdg")]
    assert sorted(maximal_repeats(forms, 4)) == [(1, 1, 5, 0, 1), (2, 2, 4, 0, 2)]
