"""Readers and writers on files built here."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from weft.plans.common import publish_tsv
from weft.sources import delimited as dl
from weft.sources.text import read_lines, write_files_by_key


def write(path, name, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_line_numbers_span_input_splits(spark, scratch):
    lines = [f"line {i}" + ("\r" if i % 3 == 0 else "") for i in range(3000)]
    write(scratch, "a.txt", "\n".join(lines) + "\n")
    write(scratch, "b.txt", "x\n\ny\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_lines(spark, scratch, numbered=True, with_file=True).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file), []).append((r.num, r.line))
    a = sorted(by_file["a.txt"])
    assert [n for n, _ in a] == list(range(3000))
    assert [t for _, t in a] == [f"line {i}" for i in range(3000)]
    assert sorted(by_file["b.txt"]) == [(0, "x"), (1, ""), (2, "y")]


def test_raw_tsv_keeps_stray_quotes_and_empty_strings(spark, scratch):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType()), StructField("n", LongType())])
    # Made-up lines for the test: an unclosed quote, empty fields and a \N marker.
    write(scratch, "part-0", 'x\t"open\t1\n\t\t2\n\\N\tq"\t\n')
    got = [tuple(r) for r in dl.read_delimited(spark, scratch, schema, null_value="\\N").collect()]
    assert got == [("x", '"open', 1), ("", "", 2), (None, 'q"', None)]


def test_strict_read_fails_on_any_bad_line(spark, scratch):
    schema = StructType([StructField("a", StringType()), StructField("x", DoubleType())])
    write(scratch, "good.csv", "k,1.5\nm,\n")
    assert dl.read_strict(spark, scratch, schema).count() == 2
    bad = scratch + "/bad"
    # Deliberately malformed lines, made up for the test.
    write(bad, "bad.csv", "k,1.5\nm,oops\n")
    with pytest.raises(Exception):
        dl.read_strict(spark, bad, schema).select("a").collect()
    short = scratch + "/short"
    write(short, "short.csv", "k,1.5\nm\n")
    with pytest.raises(Exception):
        dl.read_strict(spark, short, schema).select("a").collect()


def test_validated_read_gives_reasons(spark, scratch):
    schema = StructType([StructField("ymd", StringType()), StructField("x", DoubleType())])
    # Made-up rows for the test: one good, one unparsable, one short, one negative.
    write(scratch, "AB C.csv", "d1,1.0\nd2,zz\nd3\nd4,-1\n")
    from pyspark.sql import functions as F

    checked = dl.read_validated(spark, scratch, schema, key_from_file=("symbol", ".csv"), rules=[("negative", F.col("x") < 0)])
    got = sorted((r.symbol, r.line, r._reason) for r in checked.collect())
    assert got == [("AB C", "d1,1.0", None), ("AB C", "d2,zz", "unparsable x"), ("AB C", "d3", "expected 2 fields"),
                   ("AB C", "d4,-1", "negative")]


def test_files_by_key_round_trip(spark, scratch):
    rows = [("A/B", 2, "second"), ("A/B", 1, "first"), ("lo ", 1, "only")]
    df = spark.createDataFrame(rows, "key string, n int, value string")
    out = scratch + "/by_key"
    write_files_by_key(df, "key", out, ".txt", fmt="text", order=["n"], keep=["value"])
    got = dl.read_delimited(spark, out, StructType([StructField("value", StringType())]), key_from_file=("key", ".txt"))
    assert sorted(tuple(r) for r in got.collect()) == [("A/B", "first"), ("A/B", "second"), ("lo ", "only")]
    assert sorted(n for n in os.listdir(out) if not n.startswith(".")) == ["A%2FB.txt", "lo .txt"]


def test_typed_read_with_other_separator_and_quotes(spark, scratch):
    schema = StructType([StructField("name", StringType()), StructField("x", DoubleType())])
    write(scratch, "p.txt", "name|x\n'a|b'|1.5\nc|\n")
    got = [tuple(r) for r in dl.read_csv(spark, scratch, schema, header=True, sep="|", quote="'").collect()]
    assert got == [("a|b", 1.5), ("c", None)]


def test_numbers_with_a_type_suffix_are_not_numbers(spark, scratch):
    # Made-up malformed fields.
    spark.createDataFrame([("12.5f",), ("3d",), ("12.5",), ("1e3",)], "value string").write.text(f"{scratch}/suffixes")
    rows = dl.read_delimited(spark, f"{scratch}/suffixes", StructType([StructField("x", DoubleType())])).collect()
    assert sorted(r.x for r in rows if r.x is not None) == [12.5, 1000.0]


def test_escaped_text_reads_back_unchanged(spark, scratch):
    parts = ["\\", "\t", "\n", "\r", "t", "n", "", "é"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(parts[:6], repeat=n)] + parts + ["I love\tthee", "I love \\N"]
    df = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "id long, text string, score double")
    read = publish_tsv(df, "escaped", f"{scratch}/out", escape=True)
    assert read.columns == df.columns and sorted(read.collect()) == sorted(df.collect())
    assert all(line.value.count("\t") == 2 for line in spark.read.text(f"{scratch}/out").collect())
