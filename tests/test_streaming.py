"""Streaming jobs resume after a stop without loss or double counting."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from weft_testing import data_dir
from weft.operators import records
from weft.plans import series_jobs, stream_jobs
from weft.plans.series_jobs import QUOTE_COLUMNS, QUOTE_TIE_BREAK
from weft.session import read_table


def test_quote_upsert_stream_resumes(spark, scratch):
    quotes = read_table(spark, data_dir("odd"), "stock_quotes").select(*QUOTE_COLUMNS)
    src = os.path.join(scratch, "src")
    late = F.col("ingested_at") >= F.lit("2015-01-01").cast("timestamp_ntz")
    quotes.where(~late).repartition(4).write.parquet(src + "/a")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = stream_jobs.streaming_quote_upsert(spark, src + "/*", table, ckpt)
    assert 0 < first.count() < quotes.count()
    quotes.where(late).repartition(4).write.parquet(src + "/b")
    got = stream_jobs.streaming_quote_upsert(spark, src + "/*", table, ckpt)
    want = records.latest_per_key(quotes, ["symbol", "ymd"], "ingested_at", QUOTE_TIE_BREAK)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_quote_days_delivered_later_are_merged_once(spark, scratch):
    quotes = read_table(spark, data_dir("odd"), "stock_quotes")
    early = F.col("ingested_at") < F.lit("2010-06-15 12:00:00").cast("timestamp_ntz")
    table = os.path.join(scratch, "table")
    quotes.where(early).write.parquet(scratch + "/first/stock_quotes.parquet")
    series_jobs.upsert_quotes(spark, scratch + "/first", table)
    for _ in range(2):
        got = series_jobs.upsert_quotes(spark, data_dir("odd"), table)
        want = records.latest_per_key(quotes.select(*QUOTE_COLUMNS), ["symbol", "ymd"], "ingested_at", QUOTE_TIE_BREAK)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
