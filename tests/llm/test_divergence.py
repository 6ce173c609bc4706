"""Divergence of sources against plain counting; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from palletline.llm import divergence
from palletline.llm.divergence import source_divergence

DOCS = "doc_id bigint, text string, lang string, source string, term string, n bigint"


def expected(rows, least, top):
    words = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
             for _, text, lang, source, *_ in rows]
    fold = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    words = [(lang, source, [w.translate(fold) for w in found]) for lang, source, found in words]
    out = []
    for lang in {w[0] for w in words}:
        inside = Counter(t for l, _, found in words if l == lang for t in set(found))
        kept = {t for t, n in inside.items() if n >= least}
        counts = defaultdict(Counter)
        for l, source, found in words:
            if l == lang:
                counts[source].update(t for t in found if t in kept)
        counts[None] = sum(list(counts.values()), Counter())

        def share(source, term):
            total = sum(counts[source].values())
            return 1 + 1_000_000_000 * (counts[source][term] + 5) // (total + 5 * len(kept))

        sources = [s for s in counts if s is not None]
        for s in sources:
            pairs = [(-sum(abs(share(s, t) - share(o, t)) for t in kept), o.encode(), o) for o in sources if o != s]
            own = [(share(None, t) - share(s, t), t.encode(), t) for t in kept if counts[s][t] and share(s, t) > share(None, t)]
            for part, found, most in (("pair", pairs, None), ("term", own, top)):
                out += [(lang, s, part, item, -value, k + 1) for k, (value, _, item) in enumerate(sorted(found)[:most])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(64, 4096), (2, 5)])
def test_divergence_equals_plain_counting(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", blocks[0])
    monkeypatch.setattr(divergence, "BLOCK_TERMS", blocks[1])
    rng = random.Random(5)
    vocabulary = ["Über", "über", "The", "the", "a", "b", "ça", "x1y", "日本", "end"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(k, " ".join(rng.choices(vocabulary[k % 3:], k=rng.randint(0, 40))), rng.choice(["en", "fr", None]),
             rng.choice(["s1", "s2", "s3", "s4", "S", "é", None]), "t", 1) for k in range(150)]
    rows += [(200, None, "en", "silent", "t", 1), (201, "only here", "rare", "s1", "t", 1),
             (202, "", "rare", "s2", "t", 1), (203, "9 9", "single", None, "t", 1), rows[3], rows[3]]
    got = source_divergence(spark.createDataFrame(rows, DOCS), min_documents=4, top=7)
    assert sorted(map(tuple, got.collect())) == expected(rows, 4, 7)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []
