"""Spelling variants against all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from aerolake.llm import spelling


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def brute_force(counts: dict[str, int]) -> list[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if one_apart(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        near[word], form[word] = len(others), best if best and counts[best] >= 2 * n else None
    out = []
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.append((word, form[word], root, n, near[word], counts[form[word]] if form[word] else None))
    return sorted(out)


def test_variants_equal_all_pairs(spark):
    chosen = random.Random(4)
    counts = {"".join(chosen.choices("abà", k=chosen.randint(1, 6))): chosen.choice([3, 4, 7, 9, 20, 41]) for _ in range(500)}
    counts |= {"x" * 300: 3, "x" * 301: 8, "x" * 302: 17, "alone": 5, "😀a": 2, "😀b": 9}
    rows = spark.createDataFrame([*counts.items(), (None, 3), ("", 9)], "word string, n long").repartition(7)
    got = spelling.spelling_variants(rows).select("word", "form", "root", "n", "n_near", "form_n")
    assert sorted(map(tuple, got.collect())) == brute_force(counts)


def test_nodes_are_numbered_alike_across_tasks(spark):
    words = sorted({"".join(p) for p in ("ab", "abba", "abbb", "abc", "b", "ba", "bab", "bb")})
    frame = spark.createDataFrame(list(enumerate(words)), "id long, word string")
    by_prefix: dict[str, set] = {}
    for row in spelling.trie_nodes(frame, "word").collect():
        for depth, node in enumerate(row.nodes):
            by_prefix.setdefault(words[row.id][:depth], set()).add(node)
    assert all(len(nodes) == 1 for nodes in by_prefix.values())
    assert len({min(nodes) for nodes in by_prefix.values()}) == len(by_prefix)


def test_words_of_texts(spark):
    texts = ["Colour colour COLOUR, École été;école", "colour" + " colours" * 4000, None, "", "École École École abcd", "colour"]
    docs = spark.createDataFrame([(1, t, "x") for t in texts], "doc_id long, text string, word string")
    expected = Counter(w.translate(spelling.LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 5)
    got = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert got == {w: n for w, n in expected.items() if n >= 3} and "École".translate(spelling.LOWER) in got
    empty = spelling.word_counts(docs.where(F.lit(False)))
    assert spelling.spelling_variants(empty).count() == 0
