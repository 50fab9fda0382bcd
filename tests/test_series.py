"""Grouped statistics, joins and record selection on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from weft.operators import records
from weft.operators.relational import group_stats
from weft.plans.series_jobs import align_closes


def test_population_deviation(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [2, 4, 4, 4, 5, 5, 7, 9]] + [(2, 3.0), (3, None)], "k int, v double")
    got = {r.k: (r.size, r.average, r.std_dev) for r in group_stats(df, ["k"], "v", "size", "average", "std_dev").collect()}
    assert got == {1: (8, 5.0, 2.0), 2: (1, 3.0, 0.0)}


def test_duplicate_keys_multiply_in_joins(spark):
    d = dt.date(2010, 1, 4)
    prices = spark.createDataFrame([(d, 10.0)], "ymd date, price_close double")
    divs = spark.createDataFrame([(d, 0.1), (d, 0.2), (dt.date(2010, 1, 9), 0.3)], "ymd date, dividend double")
    assert prices.join(divs, "ymd").count() == 2


def test_alignment_drops_dates_missing_from_any_series(spark):
    rows = [("A", dt.date(2010, 1, 4), 1.0), ("B", dt.date(2010, 1, 4), 2.0), ("A", dt.date(2010, 1, 5), 3.0),
            ("C", dt.date(2010, 1, 4), 4.0), ("C", dt.date(2010, 1, 4), 5.0)]
    quotes = spark.createDataFrame(rows, "symbol string, ymd date, price_close double")
    got = sorted(tuple(r) for r in align_closes(quotes, ["A", "B", "C"]).collect())
    assert got == [(dt.date(2010, 1, 4), "A", 1.0, "B", 2.0, "C", 4.0), (dt.date(2010, 1, 4), "A", 1.0, "B", 2.0, "C", 5.0)]


def test_upsert_is_idempotent_and_batch_independent(spark):
    t = dt.datetime
    rows = [
        ("k1", t(2020, 1, 1), 1.0, "x"), ("k1", t(2020, 1, 3), 2.0, "x"), ("k1", t(2020, 1, 3), 1.5, None),
        ("k2", t(2020, 1, 2), 7.0, "y"), ("k2", t(2020, 1, 2), 7.0, "y"),
    ]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, v double, tag string")
    once = records.upsert(None, df, ["key"], "at", ["tag", "v"])
    first, second = df.where(F.col("at") < t(2020, 1, 3)), df.where(F.col("at") >= t(2020, 1, 3))
    split = records.upsert(records.upsert(None, first, ["key"], "at", ["tag", "v"]), second, ["key"], "at", ["tag", "v"])
    again = records.upsert(once, second, ["key"], "at", ["tag", "v"])
    expect = {("k1", t(2020, 1, 3), 1.5, None), ("k2", t(2020, 1, 2), 7.0, "y")}
    for frame in (once, split, again):
        assert {tuple(r) for r in frame.collect()} == expect


def test_latest_delivery_ignores_session_time_zone(spark):
    t = dt.datetime
    # 02:30 does not exist on 2012-03-11 in New York; 03:15 is later and must win.
    rows = [("k", t(2012, 3, 11, 2, 30), "early"), ("k", t(2012, 3, 11, 3, 15), "late")]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, tag string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = records.latest_per_key(df, ["key"], "at", ["tag"]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.tag for r in got] == ["late"]
