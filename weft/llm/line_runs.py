"""Removing passages that documents share, as repeated runs of whole lines.

Lines become ids, and the documents together one long sequence of line ids.  A
suffix array of it is built by prefix doubling: the rank of the 2h lines from a
place on is the order of its pair of ranks for h lines, so each step sorts pairs
and needs no text.  Places whose block occurs once can't start a longer repeated
run and drop out, which leaves little to sort after the first step.

Suffixes with the same first n lines form an interval of the array.  Its ranks
for two overlapping blocks name it, so grouping by them reveals all copies of a
run and the first of them.  Runs are tested by their shortest windows of enough
words, taken forwards and backwards from every line: together these cover
exactly the lines of all maximal repeated runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from weft.llm.tables import apart, small_batches, stored
from weft.llm.words import chunks

MIN_WORDS = 50

_LINES = "doc_id long, doc_key long, place int, line int, rank long, ahead int, behind int"


def _line_rows(min_words: int):
    """Rows of lines with words: their place among those, the lines that reach ``min_words`` from there on and up to there (0: too few)."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                kept, sizes, numbers, ranks, ahead, behind = [], [], [], [], [], []
                for i, text in enumerate(texts[part], part.start):
                    lines = [(n, words, line) for n, line in enumerate(text.split("\n")) if (words := len(line.split()))]
                    total = np.concatenate(([0], np.cumsum([words for _, words, _ in lines], dtype=np.int64)))
                    if total[-1] < min_words:
                        continue
                    at = np.arange(len(lines))
                    end = np.searchsorted(total, total[:-1] + min_words)
                    start = np.searchsorted(total, total[1:] - min_words, side="right") - 1
                    kept.append(i)
                    sizes.append(len(lines))
                    numbers += [n for n, _, _ in lines]
                    ranks += [xxhash.xxh3_64_intdigest(line.strip()) for _, _, line in lines]
                    ahead.append(np.where(end <= len(lines), end - at, 0))
                    behind.append(np.where(start >= 0, at + 1 - start, 0))
                if kept:
                    rows = batch[["doc_id", "doc_key"]].iloc[np.repeat(kept, sizes)].reset_index(drop=True)
                    rows["place"] = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    rows["line"], rows["rank"] = numbers, np.array(ranks, np.uint64).view(np.int64)
                    rows["ahead"], rows["behind"] = np.concatenate(ahead), np.concatenate(behind)
                    yield rows

    return rows


def _suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of the repeated blocks of 1, 2, 4... lines up to ``longest``: rows ``(level, doc_key, place, rank)``."""
    repeated = stored(lines.groupBy("rank").count().where("count > 1").select("rank"), "repeated-lines")
    level = stored(lines.join(repeated, "rank").select("doc_key", "place", "rank").distinct(), "ranks")
    levels, size = [level], 1
    in_order = Window.partitionBy("doc_key").orderBy("place")
    while 2 * size <= longest and not level.isEmpty():
        pairs = (
            level.select("doc_key", "place", "rank", F.lead("rank", size).over(in_order).alias("next"), F.lead("place", size).over(in_order).alias("next_place"))
            .where(F.col("next_place") == F.col("place") + size)
        )
        order = pairs.groupBy("rank", "next").count().where("count > 1").orderBy("rank", "next")
        order = stored(order.select("rank", "next", F.monotonically_increasing_id().alias("new_rank")), "pair-order")
        level = stored(pairs.join(order, ["rank", "next"]).select("doc_key", "place", F.col("new_rank").alias("rank")), "ranks")
        levels.append(level)
        size *= 2
    out = levels[0].withColumn("level", F.lit(0))
    for i, more in enumerate(levels[1:], 1):
        out = out.union(more.withColumn("level", F.lit(i)))
    return out


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Lines inside later copies of runs of at least ``min_words`` words: rows ``(doc_key, line)``.

    ``docs`` has a ``doc_key`` beside ``doc_id`` and ``text``.  Copies are ordered
    by ``doc_id``, then place; a run may lie in one document twice.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "doc_key", F.coalesce("text", F.lit("")).alias("text"))
    lines = stored(texts.mapInPandas(_line_rows(min_words), _LINES), "lines")
    ranks = _suffix_ranks(lines, min_words)

    windows = lines.select("doc_id", "doc_key", F.explode(F.array(
        F.struct(F.col("place").alias("start"), F.col("ahead").alias("size")),
        F.struct((F.col("place") + 1 - F.col("behind")).alias("start"), F.col("behind").alias("size")),
    )).alias("run")).select("doc_id", "doc_key", "run.*").where("size > 0").distinct()
    windows = windows.withColumn("level", F.floor(F.log2("size")).cast("int"))
    windows = windows.withColumn("second", F.expr("start + size - shiftleft(1, level)"))
    runs = stored(
        windows.join(ranks.select("level", "doc_key", F.col("place").alias("start"), F.col("rank").alias("head")), ["level", "doc_key", "start"])
        .join(ranks.select("level", "doc_key", F.col("place").alias("second"), F.col("rank").alias("tail")), ["level", "doc_key", "second"])
        .select("doc_id", "doc_key", "start", "size", "head", "tail"),
        "runs",
    )
    place = F.struct("doc_id", "doc_key", "start")
    firsts = stored(runs.groupBy("size", "head", "tail").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1"), "first-copies")
    later = runs.join(firsts, ["size", "head", "tail"]).where(place > F.col("first"))
    places = later.select("doc_key", F.explode(F.expr("sequence(start, start + size - 1)")).alias("place")).distinct()
    return places.join(lines.select("doc_key", "place", "line").distinct(), ["doc_key", "place"]).select("doc_key", "line")


def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    def kept(t: str | None, numbers: np.ndarray | None) -> str | None:
        if numbers is None:
            return t
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([kept(t, r) for t, r in zip(text, removed)], dtype=object)


#: Called non-deterministic so that a filter on the shortened text doesn't compute it a second time, in a second Python process.
_shortened = F.pandas_udf(_without_lines, StringType()).asNondeterministic()


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, count_as: str = "removed_lines") -> DataFrame:
    """Delete every later copy of a run of lines that documents share, keeping the first.

    A run counts from ``min_words`` words on; lines compare without surrounding
    blanks, and lines without words neither count nor break a run.  The result has
    the columns of ``docs`` with the shortened ``text``, and ``count_as``, how many
    lines went; a column of that name is replaced.  A document that is one long copy
    ends up with an empty text or its blank lines.

    Null texts stay null, empty tables stay empty, other columns pass through whatever
    their names.  Rows repeated whole are one document: they get the same text.
    """
    keyed = docs.select(F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("doc_key"), F.struct("*").alias("row"))
    lines = repeated_lines(keyed.select("doc_key", "row.doc_id", "row.text"), min_words)
    removed = stored(lines.groupBy("doc_key").agg(F.collect_list("line").alias("gone")), "removed-lines")
    touched, whole = apart(keyed, F.col("doc_key"), removed.select("doc_key"))
    # Stored first, so that no task needs two Python processes at once.
    touched = stored(touched, "touched").join(removed, "doc_key", "left")
    text = _shortened("row.text", "gone").alias("text")
    count = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("count")
    both = touched.select("row", text, count).union(whole.select("row", "row.text", F.lit(0).cast("long")))
    others = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != count_as]
    return both.select(*others, F.col("count").alias(count_as))
