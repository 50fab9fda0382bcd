"""The word index and phrases of any length."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weft.operators import phrases, search
from weft.plans.search_jobs import document_search
from weft_testing import data_dir


def test_later_searches_read_only_the_index(spark, scratch):
    first = document_search(spark, data_dir("sf0.01"), index_dir=f"{scratch}/index").collect()
    assert first == document_search(spark, "/no/tables/here", index_dir=f"{scratch}/index").collect()
    one = document_search(spark, "/no/tables/here", ("time", "time"), 3, f"{scratch}/index").collect()
    assert len(one) == 3 and all(r.matched == 1 for r in one)
    assert document_search(spark, "/no/tables/here", (), 3, f"{scratch}/index").count() == 0


def test_a_search_reads_only_the_parts_that_can_hold_its_words(spark, scratch):
    rows = [(d, f"w{w:03}", 1.0) for d in range(50) for w in range(100) if (d + w) % 3]
    search.write_index(spark.createDataFrame(rows, "row long, col string, val double"), f"{scratch}/index")
    found = search.search(spark.read.parquet(f"{scratch}/index"), ["w007"])
    assert "PushedFilters: [In(word, [w007])]" in found._jdf.queryExecution().toString() or "EqualTo(word,w007)" in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("least", [1, 3, 8])
def test_frequent_phrases_equal_brute_force(spark, least):
    rnd = random.Random(least)
    lines = [" ".join(rnd.choice("abcd") for _ in range(rnd.randint(0, 9))) for _ in range(60)] + ["a b a b a b c d"] * 8 + ["x " * 12] * 3 + [None]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    want = Counter()
    for line in lines:
        t = (line or "").split()
        want.update({tuple(t[i:j]) for i in range(len(t)) for j in range(i + 2, len(t) + 1)})
    got = phrases.frequent_phrases(df, F.filter(F.split("line", " "), lambda t: t != ""), least).collect()
    assert {(r.phrase, r.words, r.lines) for r in got} == {(" ".join(p), len(p), n) for p, n in want.items() if n >= least}
    assert len(got) == len({r.phrase for r in got})
