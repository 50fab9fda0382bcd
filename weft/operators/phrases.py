"""Phrases of any length that many lines share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpointed


def frequent_phrases(df: DataFrame, tokens: Column, min_lines: int = 10) -> DataFrame:
    """``(phrase, words, lines)`` for every run of two or more tokens that at least ``min_lines`` rows hold.

    Phrases grow by one word at a time.  A phrase can only be frequent if it is so
    without its first and without its last word, so each step looks only where two
    frequent phrases overlap, and ends when none is left.  Phrases go by number, so
    a step moves no text, however long phrases become.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    rows = checkpointed(df.select(F.monotonically_increasing_id().alias("row"), tokens.alias("tokens")))
    words = rows.select("row", F.posexplode("tokens").alias("pos", "word"))
    places, known = _frequent(words, ["word"], min_lines)
    known = known.select("id", F.col("word").alias("phrase"), "word")
    found = []
    while not known.isEmpty():
        following = F.lead(F.struct("pos", "id")).over(Window.partitionBy("row").orderBy("pos"))
        overlaps = places.withColumn("next", following).where("next.pos = pos + 1").select("row", "pos", F.col("id").alias("a"), F.col("next.id").alias("b"))
        places, grown = _frequent(overlaps, ["a", "b"], min_lines)
        begins, ends = known.select(F.col("id").alias("a"), "phrase"), known.select(F.col("id").alias("b"), "word")
        grown = grown.join(begins, "a").join(ends, "b")
        known = checkpointed(grown.select("id", F.concat_ws(" ", "phrase", "word").alias("phrase"), "word", "lines"))
        found.append(known.select("phrase", F.lit(len(found) + 2).alias("words"), "lines"))
    return reduce(DataFrame.unionByName, found) if found else known.select("phrase", F.lit(2).alias("words"), F.lit(0).cast("long").alias("lines"))


def _frequent(places: DataFrame, key: list[str], min_lines: int) -> tuple[DataFrame, DataFrame]:
    """Number the ``key`` values that enough rows have: the places ``(row, pos, id)`` and the values ``(id, key, lines)``."""
    lines = places.groupBy(*key).agg(F.count_distinct("row").alias("lines")).where(F.col("lines") >= min_lines)
    numbered = checkpointed(lines.withColumn("id", F.monotonically_increasing_id()))
    return checkpointed(places.join(numbered, key).select("row", "pos", "id")), numbered
