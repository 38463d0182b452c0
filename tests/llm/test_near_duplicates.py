"""Near-duplicate classes against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from aerolake.llm import near_duplicates
from aerolake.llm.components import components


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def brute_force(rows: list[tuple], size: int, percent: int) -> dict:
    sets = {i: shingles(t, size) for i, t in rows}
    lead = {i: i for i in sets}

    def root(i):
        while lead[i] != i:
            i = lead[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                lead[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_classes_match_all_pairs(spark, monkeypatch, size, percent):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 3000)
    chosen = random.Random(8)
    vocabulary = [f"Wort{i}é" for i in range(400)]
    rows = [(i, " ".join(chosen.choices(vocabulary, k=chosen.randint(20, 90)))) for i in range(40)]
    hot = chosen.choices(vocabulary, k=90)
    for i in range(100, 220):  # one large group whose members differ by up to a few words
        words = list(hot)
        for _ in range(chosen.randint(0, 3)):
            words[chosen.randrange(90)] = chosen.choice(vocabulary)
        rows.append((i, " ".join(words)))
    rows += [(300, "two WORDS"), (301, "Two words"), (302, "words two"), (303, None), (304, " \n"), (305, " "),
             (306, rows[0][1].upper().replace("É", "é")), (-5, rows[0][1] + "\n"), (307, "x y z " * 5000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component long").repartition(6)
    got = near_duplicates.near_duplicate_classes(docs, size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, size, percent)


def test_null_and_repeated_keys_and_empty_input(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (2, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in got) == [(0, 1), (1, 1), (1, 1), (2, 1)]
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_one_key_with_several_texts(spark):
    chosen = random.Random(5)
    first, second = ([f"w{chosen.randrange(900)}" for _ in range(80)] for _ in range(2))
    rows = [(4, " ".join(first)), (4, " ".join(second)), (4, " "), (4, " ".join(second).upper()), (6, " ".join([*first, "end"])),
            (5, " ".join([*second, "end"])), (3, " ".join(["begin", *second])), (9, "apart from all the others")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (3, 77, 3), (4, 0, 4), (4, 76, 3), (4, 76, 3), (4, 76, 4), (5, 77, 3), (6, 77, 4), (9, 1, 9)]


def test_signatures_estimate_similarity():
    random_ids = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    a, b = np.sort(random_ids[:2000]), np.sort(random_ids[500:2500])
    found = near_duplicates.signatures(np.concatenate([a, b]), np.array([0, 2000, 4000]), 2000)
    assert np.mean(found[:, 0] == found[:, 1]) == pytest.approx(0.6, abs=0.05)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 90, 95: 90, 90: 90}
