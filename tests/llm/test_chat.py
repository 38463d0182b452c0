"""Chat formatting: exact round trips of made-up conversations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from aerolake.llm import chat

# Made-up turns that contain the template's own markers.
PARTS = ["hello", "<turn>", "</turn>", "\\", "\n", "<more>\n", "\n</turn>\n", "<says>", "é", "### Assistant:", " ", "$1"]


def test_texts_and_roles_come_back(spark):
    chosen = random.Random(2)
    rows = []
    for conv in range(60):
        for turn in range(chosen.randint(1, 7)):
            role = chosen.choice(["user", "assistant", "assistant", "system", None, "<turn>"])
            rows.append((conv, turn, role, None if turn == 5 else "".join(chosen.choices(PARTS, k=chosen.randint(0, 6))), "x"))
    rows.append((None, None, "user", "no key", "x"))
    shuffled = chosen.sample(rows, len(rows))
    turns = spark.createDataFrame(shuffled, "conv_id long, turn long, role string, text string, turns string")
    shaped = chat.format_conversations(turns)
    got = {r.conv_id: r for r in shaped.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                                               chat.trained_text(F.col("segments")).alias("trained")).collect()}
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        assert [tuple(t) for t in got[conv].turns] == own
        assert got[conv].trained == "".join(text for role, text in own if role == "assistant")
        blocks = 1 + sum(a[0] != b[0] for a, b in zip(own, own[1:]))
        assert got[conv].formatted.count(chat.END) == blocks
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_repeated_rows_have_a_fixed_order(spark):
    rows = [(1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "b")]
    shaped = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = shaped.select(chat.read_turns(F.col("formatted")).alias("turns")).first().turns
    assert [t.text for t in read] == ["a", "b", "b"]
