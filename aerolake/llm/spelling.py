"""Spelling variants: words one letter apart, found by joining pairs of trie nodes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.storage import kept

LETTERS = "A-Za-zÀ-ÿ"
LOWER = {c: c + 32 for c in range(65, 91)}
WORDS_HELD = 400_000
ROWS_HELD = 2_000
TASK_SPAN = 1 << 40
# What a pair of nodes says of its word: a letter is left out between them (the first of a run of
# equal letters, or a later one), or they are the whole word, into which a letter could be inserted.
SKIPPED, SKIPPED_AGAIN, WHOLE = 0, 1, 2


def lowered(word: str) -> str:
    """The word with A-Z in lower case; other letters stay."""
    return word.lower() if word.isascii() else word.translate(LOWER)


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3, text: str = "text") -> DataFrame:
    """`word` and `n`, its occurrences, for words of at least `shortest` letters that occur `least` times.

    A word is a longest run of Latin letters, of which only A-Z are lower-cased. Null and empty texts
    have none; repeated rows count each time; other columns aren't read. Tasks add up the words they
    meet and pass them on whenever they hold many, so neither frequent words nor long texts gather.
    """
    runs = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def emitted(counts: Counter) -> pa.RecordBatch:
        words = list(map(lowered, counts))
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(runs.findall(value.as_py() or ""))
                if len(counts) > WORDS_HELD:
                    yield emitted(counts)
                    counts = Counter()
        yield emitted(counts)

    found = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def border_paths(borders: list[tuple[int, str, str]]) -> dict[int, tuple[list[int], str, list[int]]]:
    """For every task: nodes shared with the task before, its last word, and nodes shared with the task after.

    borders: task, first and last word of each, in order. Only these words decide which nodes lie on both
    sides of a border, so their numbers are given here; all others are given by the task that holds them.
    """
    shared, path = [], []
    for (_, first, last), (task, following, _) in zip(borders, borders[1:]):
        depth = len(commonprefix([last, following]))
        path = path[:len(commonprefix([first, following]))][:depth]
        path = path + [-(task * TASK_SPAN + d + 1) for d in range(len(path), depth)]
        shared.append(path)
    return {task: (before, last, after) for (task, _, last), before, after in zip(borders, [[], *shared], [*shared, []])}


def node_paths(words: list[str], state: dict) -> list[np.ndarray]:
    """Numbers of the trie nodes that each word passes, the root (0) first. Words come in order; `state` goes on between calls."""
    out = []
    for word in words:
        path, border = state["path"], len(commonprefix([word, state["last"]]))
        common = len(path) if state["word"] is None else len(commonprefix([word, state["word"]]))
        del path[common:]
        path += state["after"][common:border]
        new = len(word) - len(path)
        path += range(state["next"], state["next"] + new)
        state["next"] += new
        state["word"] = word
        out.append(np.array([0, *path], np.int64))
    return out


def trie_nodes(words: DataFrame, spelled: str) -> DataFrame:
    """`id`, `nodes` (the trie nodes of every word under the spelling `spelled`) and `again` (letters equal to the one before).

    Words are sorted over all tasks. Along a sorted list a word shares the nodes of its common prefix
    with the word before it, so one pass numbers the whole trie.
    """
    ordered = kept(words.select("id", F.col(spelled).alias("word")).repartitionByRange("word").sortWithinPartitions("word")
                   .withColumn("task", F.spark_partition_id()))
    borders = ordered.groupBy("task").agg(F.min("word"), F.max("word")).orderBy("task").collect()
    paths = border_paths([tuple(b) for b in borders])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_HELD):
                part = batch.slice(start, ROWS_HELD)
                if state is None:
                    task = part.column("task")[0].as_py()
                    before, last, after = paths[task]
                    state = {"path": list(before), "word": None, "last": last, "after": after, "next": task * TASK_SPAN + 1}
                words = part.column("word").to_pylist()
                found = node_paths(words, state)
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                again = [[a == b for a, b in zip(" " + word, word)] for word in words]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(found)), pa.array(again, pa.list_(pa.bool_()))],
                    ["id", "nodes", "again"])

    return ordered.mapInArrow(number, "id long, nodes array<long>, again array<boolean>")


def node_pairs(numbered: DataFrame) -> DataFrame:
    """`id`, `n`, and for every place in the word the nodes before and after it, with and without its letter."""
    size, before, after = F.size("prefixes") - 1, F.col("prefixes"), F.col("suffixes")
    places = F.sequence(F.lit(0), size)

    def pair(first, second, kind):
        return F.struct(first.alias("before"), second.alias("after"), kind.cast("tinyint").alias("kind"))

    whole = F.transform(places, lambda i: pair(F.get(before, i), F.get(after, size - i), F.lit(WHOLE)))
    skipped = F.transform(F.slice(places, 1, size), lambda i: pair(
        F.get(before, i), F.get(after, size - 1 - i),
        F.when(F.get("again", i), SKIPPED_AGAIN).otherwise(SKIPPED)))
    return numbered.select("id", "n", F.inline(F.concat(whole, skipped)))


def near_words(words: DataFrame) -> DataFrame:
    """`id`, `n_near` and `best` for every word that has near ones. words: `id`, `word` and `n`.

    `best` is the near word of largest n, then of smallest id, as (n, minus id). Words that agree in the
    nodes around one place differ in that letter alone. At most one word has these nodes and no letter
    between them: the others are that word with a letter inserted. So a group holds no more words than the
    alphabet has letters, and each of its words takes its answer from the group's order, not from all pairs.
    """
    forward = trie_nodes(words, "word").withColumnRenamed("nodes", "prefixes")
    backward = trie_nodes(words.withColumn("reversed", F.reverse("word")), "reversed").select("id", F.col("nodes").alias("suffixes"))
    pairs = node_pairs(words.join(forward, "id").join(backward, "id"))
    groups = pairs.groupBy("before", "after").agg(F.sort_array(F.collect_list(
        F.struct("n", (-F.col("id")).alias("order"), "kind")), asc=False).alias("all")).where(F.size("all") > 1)

    none = F.lit(None).cast("struct<n:bigint,order:bigint>")

    def ranked(*kinds):
        return F.transform(F.filter("all", lambda m: m["kind"].isin(*kinds)), lambda m: F.struct(m["n"], m["order"]))

    lists = groups.select("all", ranked(SKIPPED, SKIPPED_AGAIN).alias("replaced"), ranked(SKIPPED).alias("longer"),
                          F.get(ranked(WHOLE), F.lit(0)).alias("shorter"))
    longer, replaced, shorter = F.col("longer"), F.col("replaced"), F.col("shorter")

    def answer(m):
        own = F.struct(m["n"], m["order"])
        other = F.when(F.get(replaced, F.lit(0)) == own, F.get(replaced, F.lit(1))).otherwise(F.get(replaced, F.lit(0)))
        deleted = F.when(m["kind"] == SKIPPED, shorter).otherwise(none)
        near = F.when(m["kind"] == WHOLE, F.size(longer)).otherwise(F.size(replaced) - 1 + deleted.isNotNull().cast("int"))
        best = F.when(m["kind"] == WHOLE, F.get(longer, F.lit(0))).otherwise(F.greatest(other, deleted))
        return F.struct((-m["order"]).alias("id"), near.alias("near"), best.alias("best"))

    answers = lists.select(F.inline(F.transform("all", answer))).where("near > 0")
    return answers.groupBy("id").agg(F.sum("near").alias("n_near"), F.max("best").alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """`id` and `root`, the end of the chain of forms that starts at it. forms: `id` and `form`, without circles."""
    steps = kept(forms.select("id", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = kept(steps.join(onward, "root", "left"))
        if joined.where("next is not null").isEmpty():
            return steps
        steps = joined.select("id", F.coalesce("next", "root").alias("root"))


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Every word with the more frequent spelling it may be a variant of. counts: `word`, distinct, and `n`.

    Near words differ by exactly one inserted, deleted or replaced letter. A word's `form` is its near
    word of largest n, the first in code-point order among equals, if that n is at least `times` (2 or
    more) its own; else null. `root` is the last of the forms that follow one another, the word itself if it has none. Also
    returned: `n`, `n_near` (number of near words) and `form_n`. Null and empty words are left out;
    no words give no rows.
    """
    words = kept(counts.where("word <> '' and n is not null").select("word", "n").repartitionByRange("word")
                 .sortWithinPartitions("word").withColumn("id", F.monotonically_increasing_id()))
    near = kept(near_words(words))
    formed = near.select("id", (-F.col("best.order")).alias("form"), F.col("best.n").alias("form_n")).join(
        words.select("id", "n"), "id").where(F.col("form_n") >= times * F.col("n")).select("id", "form", "form_n")
    formed = kept(formed)
    roots = last_forms(formed)
    names = words.select("id", "word")
    chains = formed.join(roots, "id").join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root").select(
        "id", "form_word", "root_word", "form_n")
    return words.join(near.select("id", "n_near"), "id", "left").join(chains, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
