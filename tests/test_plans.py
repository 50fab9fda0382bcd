"""Physical plans have the shape the operators promise."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from weft_testing import data_dir
from weft.session import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_symbol_filter_reaches_the_scan(spark):
    q = read_table(spark, data_dir("sf0.01"), "stock_quotes")
    p = plan(q.where(F.col("symbol") == "HAQJ").groupBy(F.year("ymd")).agg(F.avg("price_close")))
    assert "EqualTo(symbol,HAQJ)" in p
    assert "price_open" not in p.split("ReadSchema:")[1].splitlines()[0]


def test_spark_broadcasts_a_small_side_by_its_size(spark):
    q = read_table(spark, data_dir("sf0.01"), "stock_quotes").select("symbol", "ymd", "price_close")
    d = read_table(spark, data_dir("sf0.01"), "stock_dividends").select("symbol", "ymd", "dividend")
    assert "BroadcastHashJoin" in plan(q.join(d, ["symbol", "ymd"]))
