"""Formatting conversations as training text, with Spark expressions only.

A formatted conversation is a list of segments: their texts joined are what a
model reads, and ``loss`` marks those it learns to write, the assistant's texts:

    ### user:
    How are you?</turn>
    ### assistant:
    Fine.</part>And you?</turn>

Turns of the same role in a row share one heading, parted by ``</part>``.  The
control strings can't occur inside texts: there a backslash sequence replaces
them, and ``turns`` restores them when reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADING, HEADING_END, PART, END = "### ", ":\n", "</part>", "</turn>\n"
#: What replaces control strings inside texts; the backslash comes first when writing and last when reading.
ESCAPES = {"\\": "\\b", "### ": "\\h", "</part>": "\\p", "</turn>": "\\t", ":\n": "\\c"}


def escaped(text: Column) -> Column:
    for string, code in ESCAPES.items():
        text = F.replace(text, F.lit(string), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for string, code in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(code), F.lit(string))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)``: one row per conversation, ``(conv_id, segments)``.

    ``segments`` is an array of ``(text, loss)``.  Turns go by number, ties by role
    and text; repeated rows are turns of their own.  Null roles and texts count as
    empty, null turn numbers come first, and rows without a ``conv_id`` form one
    conversation.  An empty table gives no rows.
    """
    blank = F.lit("")
    turn = F.struct("turn", escaped(F.coalesce("role", blank)).alias("role"), escaped(F.coalesce("text", blank)).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)
        heading = F.concat(F.lit(HEADING), t["role"], F.lit(HEADING_END))
        mark = F.when(i == 0, heading).when(before["role"] == t["role"], F.lit(PART)).otherwise(F.concat(F.lit(END), heading))
        return F.array(F.struct(mark.alias("text"), F.lit(False).alias("loss")), F.struct(t["text"].alias("text"), (t["role"] == "assistant").alias("loss")))

    last = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    return grouped.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), last).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The text that a model reads."""
    return F.array_join(F.col(segments)["text"], "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, with its control strings restored."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["loss"])["text"], ""))


def turns(text: Column) -> Column:
    """The turns of a formatted text as an array of ``(role, text)``, equal to those that went in."""

    def parts(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(HEADING) + 1)), HEADING_END, 1)
        body = F.substr(block, F.length(role) + len(HEADING) + len(HEADING_END) + 1)
        return F.transform(F.split(body, PART, -1), lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    blocks = F.filter(F.split(text, END, -1), lambda b: b != "")
    return F.flatten(F.transform(blocks, parts))
