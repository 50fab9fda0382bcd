"""Searching documents through a written word index.

The index has one row per word and document with the word's score there, sorted by
word.  A search reads only the file parts that can hold its words, as Parquet keeps
the range of words of every part.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.operators import tfidf
from weft.operators.matrix import COL, ROW
from weft.operators.relational import top_k


def write_index(counts: DataFrame, path: str) -> None:
    """Write the TF-IDF scores of a document-by-word count matrix to ``path``, as ``(word, document, score)``.

    Files are ranges of words and documents, so even a word of every document is
    written by many tasks.
    """
    entries = tfidf.scores(counts).select(F.col(COL).alias("word"), F.col(ROW).alias("document"), "score")
    entries.repartitionByRange("word", "document").sortWithinPartitions("word", "document").write.parquet(path)


def search(index: DataFrame, words: Iterable[str], k: int = 10) -> DataFrame:
    """``(document, score, matched)``: the ``k`` documents with the best total score over ``words``.

    ``matched`` says how many of the words a document has; it needs one at least.
    Repeated search words count once, and ties go to the smaller document.
    """
    hits = index.where(F.col("word").isin(sorted(set(words))))
    found = hits.groupBy("document").agg(F.round(F.sum("score"), 9).alias("score"), F.count(F.lit(1)).cast("int").alias("matched"))
    return top_k(found, [F.desc("score"), F.asc("document")], k)
