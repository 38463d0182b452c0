"""Conversations as training text with a loss mask, in Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every marker stands between line breaks, so a backslash at a text's end cannot touch it.
TURN, SAYS, MORE, END = "<turn>\n", "\n<says>\n", "\n<more>\n", "\n</turn>\n"
CONTROL = r"\\*<(?:turn|says|more|/turn)>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Puts one more backslash before each marker that stands in a text."""
    return F.regexp_replace(text, CONTROL, r"\\$0")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\({CONTROL})", "$1")


def format_conversations(turns: DataFrame, key: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: its key, `segments` (array of text and loss) and `formatted`, their concatenation.

    Turns are ordered by `order`, then role and text, so ties and repeated rows have a fixed order.
    Adjacent turns of one role share a turn block, parted by a marker that keeps each text apart.
    Null roles and texts are empty, rows with a null key form one conversation, and other columns
    are not read. Only texts of the assistant are under the loss. A conversation is one value, so
    it must fit in a task.
    """
    row = F.struct(F.col(order).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                   F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(key).alias(key)).agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def segments(turn: Column, i: Column) -> Column:
        continues = F.coalesce(F.get("turns", i - 1)["role"] == turn["role"], F.lit(False))
        goes_on = F.coalesce(F.get("turns", i + 1)["role"] == turn["role"], F.lit(False))
        opening = F.when(continues, F.lit(MORE)).otherwise(F.concat(F.lit(TURN), escaped(turn["role"]), F.lit(SAYS)))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"]).alias("text"), (turn["role"] == TRAINED_ROLE).alias("loss")),
            F.struct(F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("text"), F.lit(False).alias("loss")))

    shaped = grouped.select(key, F.flatten(F.transform("turns", segments)).alias("segments"))
    return shaped.withColumn("formatted", F.array_join("segments.text", ""))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    blocks = F.filter(F.split(formatted, END, -1), lambda block: block != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substr(block, F.lit(len(TURN) + 1)), SAYS, -1)
        return F.transform(F.split(parts[1], MORE, -1),
                           lambda text: F.struct(unescaped(parts[0]).alias("role"), unescaped(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
