"""Corpus operators against brute force on small texts, all made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from palletline.llm.decontamination import contained_items, without_benchmark_items
from palletline.llm.license_scan import NOTICES, _Notice, scan_licenses, scan_text
from palletline.llm.line_dedup import drop_site_boilerplate
from palletline.llm.near_dedup import near_duplicates, one_of_each_group
from palletline.llm.substring_dedup import remove_repeated_passages

DOCS = "doc_id bigint, text string, score double, site string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_texts(seed=1):
    """Random texts, edited copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    base = [[word() for _ in range(rng.randint(20, 120))] for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for b in base[:6]:
        for edits in (0, 1, 2, 5):
            copy = list(b)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(base[7][:15] + [word() for _ in range(20)] + base[8][3:18]) for _ in range(5)]
    texts += [None, "", " \n\t", "one", "one", "two words", "x" * 5000, "a b c d e " * 400]
    rows = [(i, t, 1.0, "s") for i, t in enumerate(texts)]
    return rows + [rows[0], rows[13], (5, "another text under an id in use", 1.0, None), (None, texts[2], None, "s")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(make_texts(), DOCS)


def shingles(text):
    w = words((text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def linked_groups(sets):
    """The group of each set, by comparing all pairs."""
    root = list(range(len(sets)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root[find(i)] = find(j)
    return [find(i) for i in range(len(sets))]


def test_near_duplicates_equal_brute_force(docs):
    rows = [(r["doc_id"], shingles(r["text"])) for r in docs.collect()]
    group = linked_groups([s for _, s in rows])
    smallest = {}
    for g, (doc, _) in zip(group, rows):
        smallest[g] = min((x for x in (smallest.get(g), doc) if x is not None), default=None)
    want = sorted(((doc, len(s), smallest[g]) for g, (doc, s) in zip(group, rows)), key=str)
    got = near_duplicates(docs).collect()
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got), key=str) == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_one_document_of_each_group_stays(spark, docs):
    unnamed = [(None, "a first text without an id", 1.0, "s"), (None, "some other words without any id", 1.0, "s")]
    docs = docs.union(spark.createDataFrame(unnamed, DOCS))
    left = one_of_each_group(docs, percent=85)
    assert left.columns == docs.columns
    texts = [r["text"] for r in left.collect()]
    full = [t for t in texts if words(t)]
    sets = [s for s in (shingles(r["text"]) for r in docs.collect()) if s]
    assert len(full) == len(set(linked_groups(sets))) and len(texts) - len(full) == 3


def test_repeated_passages_equal_brute_force(docs):
    rows = [(r["doc_id"], words(r["text"])) for r in docs.collect()]
    first = {}
    for doc, w in rows:
        for k in range(len(w) - 12 if doc is not None else 0):
            key = tuple(w[k:k + 13])
            first[key] = min(first.get(key, doc), doc)
    want = []
    for doc, w in rows:
        gone = set()
        for k in range(len(w) - 12 if doc is not None else 0):
            if first[tuple(w[k:k + 13])] < doc:
                gone |= set(range(k, k + 13))
        want.append((doc, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = [tuple(r) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_benchmark_items_inside_long_documents(spark, docs):
    item = "Seven green boats, sailing past the old harbour wall at noon today."
    hidden = "SEVEN green boats sailing past the old harbour wall at noon today"
    more = spark.createDataFrame([(100, "word " * 3000 + hidden + " end" * 3000, 1.0, "s"),
                                  (101, "seven green boats sailing elsewhere", 1.0, "s")], DOCS)
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "no such item in any of these texts")],
                                  "item_id bigint, text string")
    corpus = docs.unionByName(more)
    assert [(r["doc_id"], r["item_id"]) for r in contained_items(corpus, items).collect()] == [(100, 1)]
    left = without_benchmark_items(corpus, items)
    assert left.columns == corpus.columns and left.count() == corpus.count() - 1


def test_boilerplate_lines_are_judged_by_site(spark):
    rows = [(i, f"Menu\nstory {i}\n\nmore {i}", "a") for i in range(20)]
    rows += [(20, "Menu", "a"), (21, None, "a"), (22, "Menu\nother", "b"), (23, "", None)]
    pages = spark.createDataFrame(rows, "doc_id int, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_site_boilerplate(pages).collect()}
    assert got[3] == "story 3\n\nmore 3"
    assert (got[20], got[21], got[22], got[23]) == ("Menu", None, "Menu\nother", "")


def test_notices_with_errors_and_exact_phrases(spark):
    rows = [(1, "x All rights reserved. All Rights Reserved"), (2, "Relased under teh MIT license"),
            (3, "all the rights of spring"), (4, None),
            (5, "Relased undr the MIT license. Released under the MIT license")]
    got = {r["doc_id"]: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert sorted(m["first_word"] for m in got[1]["matches"] if m["exact_phrase"]) == [1, 4]
    assert {m["label"] for m in got[2]["matches"]} == {"mit"} and got[2]["matches"][0]["errors"] > 0
    assert not got[3]["matches"] and got[4]["n_words"] == 0
    assert sorted((m["first_word"], m["errors"]) for m in got[5]["matches"]) == [(0, 2), (5, 0)]


@pytest.mark.parametrize("operator", [near_duplicates, one_of_each_group, remove_repeated_passages, scan_licenses])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text,labels", [
    ("Released under the BSD license.", set()), ("Released under the ISC license.", set()),
    ("Released under the GPL license.", set()), ("Relaesed under the MIT licence.", {"mit"}),
    ("Licensed under CC BY 4.0", {"cc-by"}), ("Licensed under CC BY-SA 4.0", {"cc-by"}),
    ("Lisensed under CC BY-NC 4.0", {"cc-by", "cc-by-nc"}), ("No rights reserved", set()),
    ("Licensed under the Apache License, Version 1.1", set()),
    ("Licensed under the Apache Licence, Version 2.0", {"apache-2.0"}),
    ("Licensed under the GNU General Public Licence", {"gpl"}), ("Licensed under the Mozilla Public License", {"mpl"})])
def test_telling_words_decide_between_licences(text, labels):
    notices = [_Notice(words, *kind) for words, kind in NOTICES.items()]
    text = f"Some text before it. {text}\nAnd more."
    count, found = scan_text(text, notices)
    assert {match["label"] for match in found} == labels
    assert all(4 <= match["first_word"] <= match["last_word"] < count - 1 for match in found)
