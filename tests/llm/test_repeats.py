"""Removal of repeated passages against all 50-byte strings."""

from __future__ import annotations

import random

import numpy as np

from aerolake.llm import repeats


def brute_force(texts: dict) -> dict:
    first: dict = {}
    for doc in sorted(texts):
        body = (texts[doc] or "").encode()
        for i in range(len(body) - 49):
            first.setdefault(body[i:i + 50], doc)
    out = {}
    for doc, text in texts.items():
        body = (text or "").encode()
        gone = np.zeros(len(body) + 1, bool)
        for i in range(len(body) - 49):
            if first[body[i:i + 50]] < doc:
                gone[i:i + 50] = True
        spans = int(gone[0]) + int((np.diff(gone.astype(int)) == 1).sum())
        out[doc] = (len(body), spans, bytes(b for b, g in zip(body, gone) if not g))
    return out


def test_matches_all_strings(spark):
    chosen = random.Random(9)
    words = ["alpha", "be", "gamma", "délta", "e", "zeta\n", "eta"]
    passages = [" ".join(chosen.choices(words, k=chosen.randint(9, 40))) for _ in range(6)]
    texts = {i: " ".join(chosen.choice(passages) if chosen.random() < 0.3 else " ".join(chosen.choices(words, k=12))
                         for _ in range(chosen.randint(0, 6))) for i in range(120)}
    texts |= {200: texts[5], 201: texts[5], 202: None, 203: "", 204: "a" * 500, 205: "a" * 300 + "b", 206: "x" * 49, 207: "x" * 49,
              208: "xyz " * 20, -3: passages[0][:50], 209: "z" + passages[1] * 300}
    docs = spark.createDataFrame([(*row, 0) for row in texts.items()], "doc_id long, text string, start long").repartition(5)
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept_bytes)) for r in repeats.without_repeats(docs).collect()}
    assert got == brute_force(texts)


def test_null_and_repeated_keys_and_empty_input(spark):
    line = "a passage that is longer than fifty bytes, as it has to be"
    docs = spark.createDataFrame([(None, line), (1, line), (1, line), (2, line)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, len(r.kept_bytes)) for r in repeats.without_repeats(docs).collect())
    assert got == [(0, len(line)), (1, len(line)), (1, len(line)), (2, 0)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_widely_used_passage_is_spread_over_tasks(spark):
    chosen = random.Random(4)
    passage = " ".join(chosen.choices(["alpha", "be", "gamma", "delta"], k=40))
    texts = {i: f"{chosen.random()} {chosen.random()} {passage} {chosen.random()} {chosen.random()}" for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    shared = repeats.shared_stretches(docs.selectExpr("doc_id doc", "text body", "0L mark"))
    sizes = [r["count"] for r in shared.where("anchor is not null").groupBy("anchor").count().collect()]
    assert max(sizes, default=0) < repeats.COMMON_STRETCHES
    got = {r.doc_id: (r.n_bytes, len(r.removed), bytes(r.kept_bytes)) for r in repeats.without_repeats(docs).collect()}
    assert got == brute_force(texts)


def test_rows_of_one_key_with_different_texts(spark):
    line, other = "a passage that is longer than fifty bytes, as it has to be", "some text of its own, which no other document has anywhere in it"
    docs = spark.createDataFrame([(1, line), (2, line), (2, other)], "doc_id long, text string")
    got = sorted((r.doc_id, bytes(r.kept_bytes).decode()) for r in repeats.without_repeats(docs).collect())
    assert got == [(1, line), (2, ""), (2, other)]


def test_blind_trie_tells_strings_apart():
    chosen, trie, seen = random.Random(1), repeats.BlindTrie(), {}
    for _ in range(3000):
        string = bytes(chosen.choices(b"ab", k=9))
        assert trie.place(string) == seen.setdefault(string, len(seen))
