"""Examples of user code applied to the tables through the vectorized paths.

``user_scalar`` computes, per quote row, the day's range as a fraction of the
close (one value), a cleaned symbol and a flag (several values, as a struct),
and keeps only rows whose close is positive (a keep/drop decision).
``user_table`` turns each play line into its words in capitals and each tweet
into its mentions, one output row per match.
"""

from __future__ import annotations

import sys

import re

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import user_code
from weft.session import read_table

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USER_SCALAR_SQL = """
SELECT q.symbol, q.ymd, price_close,
       CASE WHEN price_high IS NULL OR price_low IS NULL THEN NULL ELSE (price_high - price_low) / price_close END AS day_range,
       upper(trim(q.symbol)) AS clean_symbol, q.symbol <> upper(trim(q.symbol)) AS was_dirty, coalesce(n, 0)::BIGINT AS long_tweets
FROM stock_quotes q
LEFT JOIN (SELECT created_at::DATE AS ymd, count(*) AS n FROM tweets WHERE length(text) >= 100 GROUP BY 1) t ON q.ymd = t.ymd
WHERE price_close > 0
"""


def _day_range(high: pd.Series, low: pd.Series, close: pd.Series) -> pd.Series:
    return (high - low) / close


def _clean(symbol: pd.Series) -> pd.DataFrame:
    clean = symbol.str.strip().str.upper()
    return pd.DataFrame({"clean_symbol": clean, "was_dirty": symbol != clean})


def _positive(close: pd.Series) -> pd.Series:
    return close > 0


def _long(text: pd.Series) -> pd.Series:
    return text.str.len().ge(100).fillna(False).astype(bool)


def user_scalar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row user code on quotes: a value, a pair of values, and a keep/drop decision.

    Another decision picks the long tweets, counted beside the quotes of their day.
    """
    quotes = read_table(spark, base_dir, "stock_quotes").select("symbol", "ymd", "price_high", "price_low", "price_close")
    kept = user_code.keep_where(quotes, _positive, ["price_close"])
    ranged = user_code.apply_scalar(kept, _day_range, "double", ["price_high", "price_low", "price_close"], "day_range")
    cleaned = user_code.apply_scalar(ranged, _clean, "clean_symbol string, was_dirty boolean", ["symbol"], "c")
    chatty = user_code.keep_where(read_table(spark, base_dir, "tweets").select("created_at", "text"), _long, ["text"])
    per_day = chatty.groupBy(F.to_date("created_at").alias("ymd")).agg(F.count("*").alias("n"))
    joined = cleaned.join(per_day, "ymd", "left").withColumn("long_tweets", F.coalesce("n", F.lit(0)).cast("long"))
    return joined.select("symbol", "ymd", "price_close", "day_range", "c.clean_symbol", "c.was_dirty", "long_tweets")


_MARKS = {"tweet": re.compile(r"@[A-Za-z0-9_]+"), "line": re.compile(r"[A-Z]{2,}")}

USER_TABLE_SQL = """
SELECT source, id, (generate_subscripts(m, 1) - 1)::INTEGER AS n, unnest(m) AS found
FROM (SELECT 'tweet' AS source, tweet_id AS id, regexp_extract_all(text, '@[A-Za-z0-9_]+') AS m FROM tweets WHERE text IS NOT NULL
      UNION ALL SELECT 'line', line_id, regexp_extract_all(line, '[A-Z]{2,}') FROM play_lines WHERE line IS NOT NULL)
"""


def _marks(row: dict):
    return [(row["source"], row["id"], i, m) for i, m in enumerate(_MARKS[row["source"]].findall(row["text"] or ""))]


def user_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-row user code that emits zero or more rows: @mentions of tweets and words in capitals of play lines."""
    tweets = read_table(spark, base_dir, "tweets").select(F.lit("tweet").alias("source"), F.col("tweet_id").alias("id"), "text")
    lines = read_table(spark, base_dir, "play_lines").select(F.lit("line").alias("source"), F.col("line_id").alias("id"), F.col("line").alias("text"))
    return user_code.apply_rows(tweets.union(lines), _marks, "source string, id long, n int, found string")
