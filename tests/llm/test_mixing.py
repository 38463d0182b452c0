"""Source mixes: targets against repeated sharing, whole words, ceilings and reruns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from aerolake.llm import mixing

WEIGHTS = (1, 2, 3)


def shared_targets(sizes: dict, weights=WEIGHTS, most=3) -> dict:
    """Shares the total by weight and shares every excess again until none is left."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    stopped: dict = {}
    while True:
        open_ = [s for s in order if s not in stopped]
        left = sum(sizes.values()) - sum(stopped.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s: most * sizes[s] for s in open_ if share[s] > most * sizes[s] + 1e-9}
        if not over:
            return stopped | share
        stopped |= over


def test_mix_meets_the_targets(spark):
    chosen = random.Random(4)
    rows = []
    for i in range(900):
        source = chosen.choice(["a"] * 20 + ["b", "c", "d", "e", None])
        rows.append((i, "w " * int(chosen.paretovariate(1)) if i % 50 else None, source, 1.0))
    rows += [(1000 + i, "the same text", "b", 1.0) for i in range(40)] + [(5, " \n ", "void", 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(5)
    got = mixing.mixed(docs, WEIGHTS).join(docs.select("doc_id", "source", F.col("text").alias("t")), "doc_id").collect()
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets = shared_targets(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source and (r.doc_id != 5 or (r.t == " \n ") == (r["size"] == 0))]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(targets[source])
        if source not in (None, "void"):
            assert abs(sum(r.taken for r in own) - targets[source]) <= max(2, 0.01 * targets[source])
    assert all(0 <= r.taken <= 3 * r["size"] for r in got)
    again = mixing.mixed(docs.repartition(3), WEIGHTS).select("doc_id", "taken").collect()
    assert sorted(map(tuple, again)) == sorted((r.doc_id, r.taken) for r in mixing.mixed(docs, WEIGHTS).collect())


def test_copies_share_one_rate_and_empty_input(spark):
    rows = [(i, "one two three four", "a") for i in range(4)] + [(9, "five six seven eight", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    rates = {r.doc_id: r.rate for r in mixing.mixed(docs, (1,)).collect()}
    assert rates[9] == pytest.approx(2.5 if rates[0] < 1 else 3) and sum(rates.values()) == pytest.approx(5)
    assert mixing.mixed(docs.limit(0), WEIGHTS).count() == 0


def test_first_words(spark):
    rows = spark.createDataFrame([(" a  b\nc d", 2), ("a b", 0), ("a b ", 5), ("a\tb c", 1)], "t string, n long")
    assert [r[0].strip() for r in rows.select(mixing.first_words(F.col("t"), F.col("n"))).collect()] == ["a  b", "", "a b", "a"]
