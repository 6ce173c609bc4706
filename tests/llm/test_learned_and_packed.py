"""Models, vector search, packing, chats and addresses on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from palletline.llm.chat import conversation_digests, format_threads, read_turns
from palletline.llm.packing import Encoder, pack
from palletline.llm.toxicity import held_out, train, with_scores, without_toxic
from palletline.llm.url_templates import judge_pages
from palletline.llm.vector_search import nearest_neighbours

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs TOKENIZER_DIR")


def test_toxic_stems_are_found_in_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["ba", "ne", "to", "li", "sar"]) for _ in range(rng.randint(1, 4)))
    docs, labels = [], []
    for i in range(900):
        text = [word() for _ in range(rng.randint(20, 150))]
        if i % 5 == 0:
            for _ in range(3):  # an invented insult, each time with another ending
                text[rng.randrange(len(text))] = "grumzok" + word()
        docs.append((i, " ".join(text)))
        labels.append((i, 1, int(i % 5 == 0)))
    docs = spark.createDataFrame(docs + [(9000, None), (9001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    rows = with_scores(docs, train(docs, labels)).withColumn("held", held_out()).collect()
    assert all(0 <= r["score"] <= 1 for r in rows) and len(rows) == 902
    tested = [r for r in rows if r["held"] and r["doc_id"] < 9000]
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in tested]
    assert np.mean(right) > 0.95
    assert train(docs, labels.where("toxic = 0")) is None


def test_insults_late_in_text_without_spaces_count(spark):
    rng = random.Random(8)
    run = lambda n: "".join(rng.choice(["ba", "ne", "to", "li", "sar"]) for _ in range(n))
    docs, labels = [], []
    for i in range(400):
        # Two invented insults stand far behind the first 32 bytes of one long run.
        docs.append((i, run(60) + "grumzokvir" * 2 * (i % 4 == 0) + run(30), 7, 0.5))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, toxic int, score double")
    model = train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"), sample_chars=10_000)
    scored = with_scores(docs, model)
    assert scored.columns == ["doc_id", "text", "toxic", "score"]  # an older score is replaced
    tested = scored.where(held_out()).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in tested]) > 0.9
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and 250 < kept.count() < 350


def test_neighbours_reach_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((3000, 16))
    vectors[500:1500] = vectors[500]  # a third of all rows are one vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id % 100 = 0")).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), far)) if i != q][:10]
        hits += len(set(best) & {i for _, i, _ in found[q]})
        assert all(abs(far[i] - s) < 1e-9 for _, i, s in found[q])
    assert hits >= 0.9 * 300
    assert nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_one_query_finds_the_copies_of_its_vector(spark):
    vectors = np.random.default_rng(6).standard_normal((300, 128))
    vectors[:200] = vectors[0]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    got = nearest_neighbours(table, table.where("vec_id = 7")).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (i, 0.0) for i in range(11) if i != 7]


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(9)
    # Few vectors of many columns, and small groups far from each other.
    few = rng.standard_normal((31, 384))
    groups = np.repeat(rng.standard_normal((60, 24)) * 100, 4, axis=0) + rng.standard_normal((240, 24))
    for vectors in (few, groups):
        rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist())] * 5
        table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
        got = nearest_neighbours(table, table).groupBy("query_id").count().collect()
        assert {r["query_id"]: r["count"] for r in got} == dict.fromkeys(range(len(vectors)), 10)


@needs_tokenizer
def test_word_by_word_encoding_equals_the_tokenizer():
    encode, rng = Encoder(TOKENIZER), random.Random(3)
    parts = ["a", "é", ",", ".", " ", " ", "\n", "\t", "'s", "1", "²", "ß", " ", "-", "日"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        want = np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert encode(text) == want, repr(text)


@needs_tokenizer
def test_packing_is_a_round_trip_with_little_padding(spark):
    rng = random.Random(5)
    docs = [(i, " ".join(str(rng.randrange(99)) for _ in range(rng.choice([1, 50, 300, 3000])))) for i in range(200)]
    docs += [(200, None), (201, "")]
    pieces = pack(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(5), TOKENIZER).collect()
    encode, by_doc, by_sequence = Encoder(TOKENIZER), {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc, text in docs:
        ids, at = encode(text or "") + bytes(4), 0
        for p in sorted(by_doc[doc], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids) // 4
            at += p["length"]
            assert zlib.crc32(ids[4 * p["start"]:4 * at]) == p["ids_crc32"]
        assert at == len(ids) // 4
    total = 0
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
        total += at
    assert total > 0.95 * 1024 * len(by_sequence)


def test_chats_read_back_and_branches_rank(spark):
    said = "</s>[INST] ok [/INST] &lt; &amp;lt; <s>"
    rows = [(1, 0, "user", said), (1, 1, "assistant", said), (1, 2, None, None), (2, 0, "assistant", "a&"),
            (2, 1, "assistant", "lt;b")]
    got = {r["conv_id"]: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert (got[1]["n_turns"], got[1]["loss_chars"], got[2]["loss_chars"]) == (3, len(said), 6)
    tree = [("t", "r", None, "user", "hi", 0.0), ("t", "a", "r", "assistant", "low", 1.0),
            ("t", "b", "r", "assistant", "high", 2.0), ("t", "c", "b", "user", "bye", 0.0),
            ("t", "x", "y", "user", "round", 9.0), ("t", "y", "x", "user", "and round", 9.0)]
    messages = spark.createDataFrame(tree, "tree string, message string, parent string, role string, text string, score double")
    out = format_threads(messages, best=2).withColumn("turns", read_turns("formatted")).orderBy("branch").collect()
    assert [[t["text"] for t in r["turns"]] for r in out] == [["hi", "high", "bye"], ["hi", "low"]]


def test_addresses(spark):
    pages = [(i, f"https://Bad.example.com/spam/{i}") for i in range(60)]
    pages += [(100 + i, f"https://bad.example.com/good/{i}") for i in range(60)]
    pages += [(300, "http://a.net/x?y"), (301, "http://example.net/en/1"), (302, None), (303, "no scheme"),
              (304, "http://sub.org/fr/#z"), (305, "http://a.net")]
    labels = [(i, int(i >= 100), 0) for i in [*range(0, 60, 2), *range(100, 160, 2)]]
    got = {r["page_id"]: r for r in judge_pages(
        spark.createDataFrame(pages, "page_id bigint, url string"),
        spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()}
    assert (got[1]["verdict"], got[101]["verdict"]) == ("block", "allow") and got[1]["host"] == "bad.example.com"
    assert [got[i]["rule"] for i in range(300, 306)] == ["net/", "example.net/en/", None, None, "org/fr/", None]
    assert (got[302]["host"], got[303]["path"], got[300]["path"]) == ("", "", "/x")


def verdicts(spark, addresses, bad):
    """Verdict by address; every second page has a label."""
    pages = spark.createDataFrame(list(enumerate(addresses)), "page_id bigint, url string")
    labels = [(i, int(not bad(a)), 0) for i, a in enumerate(addresses) if i % 2]
    judged = judge_pages(pages, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int"))
    return {addresses[r["page_id"]]: r["verdict"] for r in judged.collect()}


def test_a_bad_section_among_many_is_named(spark):
    addresses = [f"http://big.example/section{s}/{i}" for s in range(80) for i in range(40)]
    got = verdicts(spark, addresses, lambda a: "/section7/" in a)
    assert all((v == "block") == ("/section7/" in a) for a, v in got.items())


def test_a_bad_branch_deep_in_the_path_is_named(spark):
    addresses = [f"http://deep.example/en/2024/{s}/{i}/page{i}" for s in ("news", "sport", "spam") for i in range(40)]
    addresses += [f"http://deep.example/en/2024/a/b/{s}/{i}" for s in ("fine", "junk") for i in range(40)]
    addresses += [f"http://short.example/list{end}{i}" for end in ("?spam/", "/") for i in range(40)]
    got = verdicts(spark, addresses, lambda a: "/spam/" in a or "/junk/" in a)
    assert all((v == "block") == ("/spam/" in a or "/junk/" in a) for a, v in got.items())


@needs_tokenizer
def test_token_ids_equal_the_tokenizers_own():
    """Random texts of letters, marks and blanks of many scripts, and one with a control token."""
    from tokenizers import Tokenizer
    encode, tokenizer, rng = Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER), random.Random(6)
    alphabet = [*map(chr, range(1, 0x250)), *" 　​日\U0001f600́", "  ", " \n", "'s", " don't "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(500)] + ["a <|endoftext|> b", "x" * 50_000]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert encode(text) == np.array(ids, dtype="<u4").tobytes()
