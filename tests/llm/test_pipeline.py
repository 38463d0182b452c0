"""Pipeline stages on rows whose ids are null or repeat."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def found(frame):
    return sorted(((r.doc_id, r.text) for r in frame.collect()), key=str)


def test_mix_takes_every_row_once_at_equal_rates(spark):
    rows = [(None, "one two three"), (None, "four five"), (1, "six seven"), (1, "eight nine ten"), (2, "eleven")]
    assert found(corpus_pipeline.at_target_weights(spark, documents(spark, rows), "")) == sorted(rows, key=str)


def test_mix_keeps_its_size_with_equal_rows(spark):
    rows = [(1, "one two three four")] * 3 + [(2, "five six seven eight")]
    mixed = found(corpus_pipeline.at_target_weights(spark, documents(spark, rows), ""))
    assert sum(len(text.split()) for _, text in mixed) == 16


def test_one_row_of_each_group_stays(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (4, "a b c d e f"), (3, "g h i j k l"), (5, "g h i j k l"),
            (None, "m n o p q"), (None, "m n o p q"), (6, None), (6, None), (7, " ")]
    kept = found(corpus_pipeline.without_copies(spark, documents(spark, rows), ""))
    assert kept == sorted([(3, "a b c d e f"), (3, "g h i j k l"), (None, "m n o p q"), (6, None), (6, None), (7, " ")], key=str)
