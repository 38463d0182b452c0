"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from aerolake.llm import nearest


def brute_force(queries, data, k):
    out = []
    for query, q in queries:
        scored = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in data if i != query)
        out += [(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 32)
    random = np.random.default_rng(6)
    centres = random.normal(0, 200, (5, 8))
    data = [(i, [int(x) for x in centres[i % 5] + random.normal(0, 30, 8)]) for i in range(600)]
    data += [(i, data[3][1]) for i in range(1000, 1300)] + [(2000, [0] * 8), (2001, [5, 7])]  # a crowd of ties, a short vector
    queries = data[::25] + [(2001, [5, 7]), (9999, [1] * 8)]
    frame = spark.createDataFrame(data + [(77777, None), (None, [1])], "id long, vector array<long>").repartition(5)
    asked = spark.createDataFrame(queries, "id long, vector array<long>")
    got = sorted(map(tuple, nearest.nearest(asked, frame, 5).collect()))
    assert got == brute_force(queries, data, 5)


def test_few_rows_large_numbers_and_empty_input(spark):
    data = [(1, [1 << 40, 3]), (2, [1 << 40, 4]), (3, [-1, 0])]
    frame = spark.createDataFrame(data, "id long, vector array<long>")
    got = sorted(map(tuple, nearest.nearest(frame, frame, 5).collect()))
    clipped = [(q, r, i, min(max(s, -(1 << 63)), (1 << 63) - 1)) for q, r, i, s in brute_force(data, data, 5)]
    assert got == clipped
    assert nearest.nearest(frame, frame.limit(0), 5).count() == nearest.nearest(frame.limit(0), frame, 5).count() == 0


def test_an_id_that_repeats_often(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 8)
    random = np.random.default_rng(3)
    data = [(i, [int(x) for x in random.normal(0, 100, 4)]) for i in range(200)]
    data += [(7, [400 + i, 400, 400, 400]) for i in range(60)]  # all nearer to row 7's query than any other id
    frame = spark.createDataFrame(data, "id long, vector array<long>")
    queries = [(7, [400, 400, 400, 400]), (8, [1, 2, 3, 4])]
    got = nearest.nearest(spark.createDataFrame(queries, "id long, vector array<long>"), frame, 5).collect()
    assert sorted((r.query_id, r.rank, -r.score) for r in got) == sorted((q, rank, -score) for q, rank, _, score in brute_force(queries, data, 5))
