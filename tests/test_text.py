"""Tokenizer and text-operator edge cases on rows built here."""

from __future__ import annotations


def lines(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id long, line string")


def as_dict(df, k="word", v="count"):
    return {r[k]: r[v] for r in df.collect()}


def test_packed_top_k_keeps_rank_order(spark):
    from pyspark.sql import functions as F

    from weft.operators.relational import top_k_packed

    counts = spark.createDataFrame([("a", 3), ("b", 5), ("c", 5), ("d", 1)], "word string, count long")
    row = top_k_packed(counts, [F.col("count").desc(), F.col("word")], 3, ["word", "count"]).first()
    assert [(s.word, s["count"]) for s in row.top] == [("b", 5), ("c", 5), ("a", 3)]
