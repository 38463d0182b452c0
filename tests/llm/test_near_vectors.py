"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import math

import numpy as np

from aerolake.llm import near_vectors

SCHEMA = "vec_id long, embedding array<double>, n_links string"


def brute_force(rows: list[tuple], least: float) -> list[tuple]:
    width = max(len(v or []) for _, v, _ in rows)

    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return np.zeros(width)
        x = np.array([*v, *[0.0] * (width - len(v))]) / np.abs(v).max()
        return x / np.linalg.norm(x)

    units = np.array([unit(v) if i is not None else np.zeros(width) for i, v, _ in rows])
    linked = units @ units.T >= least
    np.fill_diagonal(linked, False)
    component = [i for i, _, _ in rows]
    for _ in rows:
        component = [min([c, *(component[j] for j in np.flatnonzero(row))]) if row.any() else c for c, row in zip(component, linked)]
    return [(i, int(row.sum()), c) for (i, _, _), row, c in zip(rows, linked, component)]


def near(random, centre, cosine):
    """A vector at a given cosine from another."""
    aside = random.normal(size=len(centre))
    aside -= aside @ centre / (centre @ centre) * centre
    return cosine * centre / np.linalg.norm(centre) + math.sqrt(1 - cosine ** 2) * aside / np.linalg.norm(aside)


def test_classes_equal_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 64)  # so that crowded filters are compared in several cells
    random = np.random.default_rng(3)
    centres = random.normal(size=(400, 24))
    vectors = [*centres, *(near(random, centres[i % 40], c) for i, c in enumerate([0.99, 0.97, 0.94, 0.98] * 40)),
               *(near(random, centres[50], 0.985) for _ in range(150)), *[centres[60]] * 90, centres[61] * 1e200, -centres[61]]
    rows = [(5000 - i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    rows += [(1, None, "x"), (2, [], "x"), (3, [0.0] * 24, "x"), (4, [math.nan] * 24, "x"), (5, [1.0, None], "x"), (6, [3.0, 4.0], "x"),
             (7, [6.0, 8.0, 0.0], "x"), (7, [0.0, 0.0, 1.0], "x"), (None, [3.0, 4.0], "x")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = near_vectors.near_vector_classes(frame).select("vec_id", "n_links", "component_id")
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, brute_force(rows, 0.95)))
    assert near_vectors.near_vector_classes(frame.limit(0)).count() == 0


def test_recall_at_the_threshold():
    random = np.random.default_rng(8)
    codes, least = near_vectors.product_codes(64, 50_000)
    ones = random.normal(size=(1500, 64))
    ones /= np.linalg.norm(ones, axis=1)[:, None]
    twos = np.array([near(random, v, 0.95) for v in ones])
    found = [set(zip(*(a.tolist() for a in near_vectors.exceeded(v, codes, least)))) for v in (ones, twos)]
    assert len({row for row, _ in found[0] & found[1]}) >= 0.98 * len(ones)
    assert 10 < len(found[0]) / len(ones) < 40
