"""Approximate jobs stay within their error bounds; side outputs hold the right counts."""

from __future__ import annotations

import math
import os

import pytest

from weft_testing import data_dir, duck
from weft.plans import series_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    base = data_dir(request.param)
    return base, duck(base)


def test_median_rank_within_one_percent(spark, tables):
    base, con = tables
    groups = {}
    for s, y, v in con.execute(
        "SELECT symbol, year(ymd), price_adj_close FROM stock_quotes WHERE price_adj_close IS NOT NULL"
    ).fetchall():
        groups.setdefault((s, y), []).append(v)
    got = {(r.symbol, r.year): r.median_adj_close for r in series_jobs.approx_yearly_median_close(spark, base).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[key]]
        assert ranks and any(abs(r - target) <= slack for r in ranks)


def test_unwritable_tweets_are_counted(spark, scratch):
    from weft.plans import io_jobs

    base = data_dir("odd")
    out = os.path.join(scratch, "tsv")
    rows = io_jobs.tweets_tsv_round_trip(spark, base, out_dir=out).count()
    reported = spark.read.json(out + "/unwritable").first().unwritable
    con = duck(base)
    total, bad = con.execute(
        "SELECT count(*), count(*) FILTER (WHERE regexp_matches(coalesce(text, ''), '[\\t\\n\\r]') "
        "OR regexp_matches(coalesce(user_name, ''), '[\\t\\n\\r]')) FROM tweets").fetchone()
    assert reported == bad and rows == total - bad
