"""Daily price series jobs over ``stock_quotes`` and ``stock_dividends``.

Symbols are compared exactly as stored, so a lower-case or space-padded variant
is a separate symbol.  Jobs that analyse one symbol (or a few) take them as
parameters; by default they use the busiest symbols, ranked by quote rows (ties
by symbol), or for dividends by dividend rows.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators import records
from weft.operators.relational import group_averages, group_stats, top_k_per_group
from weft.operators.series import correlations, daily_growth, next_value
from weft.plans.common import output_dir, publish_tsv
from weft.session import checkpointed, read_table
from weft.sources import appended

QUOTE_COLUMNS = [
    "exchange", "symbol", "ymd", "price_open", "price_high", "price_low",
    "price_close", "volume", "price_adj_close", "ingested_at",
]
# Order used to pick one of several deliveries with the same time.
QUOTE_TIE_BREAK = ["exchange", "price_close", "price_open", "price_high", "price_low", "volume", "price_adj_close"]


def busiest(df: DataFrame, key: str, n: int) -> list[str]:
    """The ``n`` key values with the most rows, ties by value ascending (``n`` small)."""
    top = df.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key).asc()).limit(n)
    return [r[0] for r in top.collect()]


_BUSIEST_SQL = "(SELECT symbol FROM {t} GROUP BY symbol ORDER BY count(*) DESC, symbol COLLATE \"binary\" LIMIT 1 OFFSET {i})"


def _busiest_sql(table: str = "stock_quotes", i: int = 0) -> str:
    return _BUSIEST_SQL.replace("{t}", table).replace("{i}", str(i))


YEARLY_STATS_SQL = f"""
SELECT year(ymd)::INTEGER AS year, count(*)::BIGINT AS size, avg(price_adj_close) AS average_close,
       stddev_pop(price_adj_close) AS std_dev
FROM stock_quotes WHERE symbol = {_busiest_sql()} AND price_adj_close IS NOT NULL
GROUP BY 1
"""


def yearly_stats(spark: SparkSession, base_dir: str, symbol: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Per calendar year: count, mean and population deviation of one symbol's adjusted close."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    symbol = symbol or busiest(quotes, "symbol", 1)[0]
    one = quotes.where(F.col("symbol") == symbol)
    stats = group_stats(one, [F.year("ymd").alias("year")], "price_adj_close", "size", "average_close", "std_dev")
    return publish_tsv(stats, "yearly_stats", out_dir)


YEARLY_AVERAGE_SQL = f"""
SELECT year(ymd)::INTEGER AS year, avg(price_close) AS average
FROM stock_quotes WHERE symbol = {_busiest_sql()}
GROUP BY 1
"""


def yearly_average(
    spark: SparkSession, base_dir: str, symbol: str | None = None, exchange: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per calendar year, the mean unadjusted close of one symbol (optionally one exchange)."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    symbol = symbol or busiest(quotes, "symbol", 1)[0]
    cond = F.col("symbol") == symbol
    if exchange is not None:
        cond = cond & (F.col("exchange") == exchange)
    avg = quotes.where(cond).groupBy(F.year("ymd").alias("year")).agg(F.avg("price_close").alias("average"))
    return publish_tsv(avg, "yearly_average", out_dir)


YEARLY_STATS_ALL_SYMBOLS_SQL = """
SELECT symbol, year(ymd)::INTEGER AS year, count(*)::BIGINT AS size, avg(price_adj_close) AS average_close,
       stddev_pop(price_adj_close) AS std_dev
FROM stock_quotes WHERE price_adj_close IS NOT NULL
GROUP BY 1, 2
"""


def yearly_stats_all_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly statistics of the adjusted close for every symbol at once."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    return group_stats(quotes, ["symbol", F.year("ymd").alias("year")], "price_adj_close", "size", "average_close", "std_dev")


YEARLY_FIELD_AVERAGES_SQL = """
SELECT symbol, year(ymd)::INTEGER AS year, count(*)::BIGINT AS rows,
       avg(price_open) AS avg_open, avg(price_high) AS avg_high, avg(price_low) AS avg_low,
       avg(price_close) AS avg_close, avg(price_adj_close) AS avg_adj_close, avg(volume) AS avg_volume
FROM stock_quotes GROUP BY 1, 2
"""


def yearly_field_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every symbol and year: row count and the mean of each price field and of volume."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    fields = {
        "avg_open": "price_open", "avg_high": "price_high", "avg_low": "price_low", "avg_close": "price_close",
        "avg_adj_close": "price_adj_close", "avg_volume": "volume",
    }
    return group_averages(quotes, ["symbol", F.year("ymd").alias("year")], fields, rows="rows")


def _dividend_symbol(dividends: DataFrame) -> str:
    return busiest(dividends, "symbol", 1)[0]


PRICE_DIVIDENDS_SQL = f"""
SELECT q.ymd, q.price_close, d.dividend
FROM stock_quotes q JOIN stock_dividends d ON q.symbol = d.symbol AND q.ymd = d.ymd
WHERE q.symbol = {_busiest_sql('stock_dividends')}
"""


def price_dividends(spark: SparkSession, base_dir: str, symbol: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Closing price beside the dividend on each dividend date of one symbol, written as TSV.

    Spark replicates the dividends to the quote scan when their real size allows;
    repeated keys multiply rows as in any join.
    """
    quotes = read_table(spark, base_dir, "stock_quotes")
    dividends = read_table(spark, base_dir, "stock_dividends")
    symbol = symbol or _dividend_symbol(dividends)
    q = quotes.where(F.col("symbol") == symbol).select("ymd", "price_close")
    d = dividends.where(F.col("symbol") == symbol).select("ymd", "dividend")
    joined = q.join(d, "ymd").select("ymd", "price_close", "dividend")
    return publish_tsv(joined, "price_dividends", out_dir)


PRICE_DIVIDENDS_LEFT_SQL = f"""
SELECT q.ymd, q.price_close, d.dividend
FROM (SELECT * FROM stock_quotes WHERE symbol = {_busiest_sql('stock_dividends')}) q
LEFT JOIN (SELECT * FROM stock_dividends WHERE symbol = {_busiest_sql('stock_dividends')}) d ON q.ymd = d.ymd
"""


def price_dividends_left(spark: SparkSession, base_dir: str, symbol: str | None = None, year: int | None = None) -> DataFrame:
    """Every trading day's close of one symbol with that day's dividend, if any (optionally one year)."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    dividends = read_table(spark, base_dir, "stock_dividends")
    symbol = symbol or _dividend_symbol(dividends)
    cond = F.col("symbol") == symbol
    if year is not None:
        # A date range rather than year(ymd) = Y, so the bound reaches the Parquet scan.
        cond = cond & (F.col("ymd") >= F.lit(f"{year:04d}-01-01").cast("date")) & (F.col("ymd") < F.lit(f"{year + 1:04d}-01-01").cast("date"))
    q = quotes.where(cond).select("ymd", "price_close")
    d = dividends.where(F.col("symbol") == symbol).select("ymd", "dividend")
    return q.join(d, "ymd", "left").select("ymd", "price_close", "dividend")


def _align_sql(n: int = 4) -> str:
    parts = [f"(SELECT ymd, symbol AS symbol_{i}, price_close AS close_{i} FROM stock_quotes WHERE symbol = {_busiest_sql('stock_quotes', i - 1)}) s{i}" for i in range(1, n + 1)]
    joins = parts[0] + "".join(f" JOIN {p} USING (ymd)" for p in parts[1:])
    cols = ", ".join(f"symbol_{i}, close_{i}" for i in range(1, n + 1))
    return f"SELECT ymd, {cols} FROM {joins}"


ALIGN_SERIES_SQL = _align_sql(4)


def align_closes(quotes: DataFrame, symbols: list[str]) -> DataFrame:
    """``(ymd, symbol_1, close_1, ..., symbol_N, close_N)`` on dates every symbol traded.

    One scan reads all N symbols (``symbol IN (...)`` reaches the Parquet
    reader) and one shuffle groups them by date; each date keeps the closes of
    each symbol as a small list, dates missing a symbol are dropped, and the
    lists are expanded so that repeated rows for a date multiply exactly as in
    an N-way join.  Each list is bounded by one symbol's deliveries for one day.
    """
    picked = quotes.where(F.col("symbol").isin(symbols)).select("ymd", "symbol", "price_close")
    lists = [
        F.collect_list(F.when(F.col("symbol") == s, F.struct(F.col("price_close").alias("v")))).alias(f"_c{i}")
        for i, s in enumerate(symbols, start=1)
    ]
    by_date = picked.groupBy("ymd").agg(*lists)
    for i in range(1, len(symbols) + 1):
        by_date = by_date.where(F.size(f"_c{i}") > 0)
    for i in range(1, len(symbols) + 1):
        by_date = by_date.withColumn(f"_c{i}", F.explode(f"_c{i}"))
    cols = ["ymd"]
    for i, s in enumerate(symbols, start=1):
        cols += [F.lit(s).alias(f"symbol_{i}"), F.col(f"_c{i}.v").alias(f"close_{i}")]
    return by_date.select(*cols)


def align_series(spark: SparkSession, base_dir: str, symbols: list[str] | None = None) -> DataFrame:
    """Closing prices of several symbols (default: the four busiest) aligned on shared dates."""
    quotes = read_table(spark, base_dir, "stock_quotes")
    symbols = symbols or busiest(quotes, "symbol", 4)
    if len(set(symbols)) != len(symbols):
        raise ValueError("symbols must be distinct")
    return align_closes(quotes, symbols)


def approx_yearly_median_close(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median adjusted close per symbol and year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank error
    about 1/accuracy), merged map-side, so no group is ever sorted whole.
    """
    quotes = read_table(spark, base_dir, "stock_quotes").where(F.col("price_adj_close").isNotNull())
    return quotes.groupBy("symbol", F.year("ymd").alias("year")).agg(
        F.percentile_approx("price_adj_close", 0.5, accuracy).alias("median_adj_close")
    )


UPSERT_QUOTES_SQL = f"""
SELECT {", ".join(QUOTE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ymd ORDER BY ingested_at DESC,
      exchange COLLATE "binary" ASC NULLS FIRST, price_close ASC NULLS FIRST, price_open ASC NULLS FIRST,
      price_high ASC NULLS FIRST, price_low ASC NULLS FIRST, volume ASC NULLS FIRST,
      price_adj_close ASC NULLS FIRST) AS rn
  FROM stock_quotes) WHERE rn = 1
"""


def upsert_quotes(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the daily quote deliveries into a table keyed by (symbol, ymd): the latest delivery wins.

    Deliveries come in ``ingested_at`` order, so the newest time in the table tells
    which days it has.  One pass adds all later days, and the newest day once more
    in case it was not complete; rows that are added twice change nothing.
    """
    quotes = read_table(spark, base_dir, "stock_quotes").select(*QUOTE_COLUMNS)
    table_dir = output_dir(spark, "upsert_quotes", table_dir)
    newest = appended.read(spark, table_dir, quotes.schema).agg(F.max("ingested_at")).first()[0]
    if newest is not None:
        day = F.lit(f"{newest:%Y-%m-%d}").cast("timestamp_ntz")
        quotes = quotes.where((F.col("ingested_at") >= day) | F.col("ingested_at").isNull())
    appended.append(table_dir, quotes)
    return records.latest_per_key(appended.read(spark, table_dir, quotes.schema), ["symbol", "ymd"], "ingested_at", QUOTE_TIE_BREAK)


DIVIDEND_YIELD_BY_YEAR_SQL = """
SELECT d.symbol, d.year, d.dividends, q.mean_close, d.dividends / q.mean_close AS yield
FROM (SELECT symbol, year(ymd)::INTEGER AS year, sum(dividend) AS dividends FROM stock_dividends GROUP BY 1, 2) d
JOIN (SELECT symbol, year(ymd)::INTEGER AS year, avg(price_close) AS mean_close FROM stock_quotes GROUP BY 1, 2) q
  USING (symbol, year)
WHERE q.mean_close > 0
"""


def dividend_yield_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per symbol and year: total dividends paid, mean close, and their ratio (the yield).

    Both sides are reduced to one row per (symbol, year) before they meet, so the
    join is between two small aggregates whatever the size of the tables.
    Repeated dividend rows all count; years without quotes or dividends are absent.
    """
    quotes = read_table(spark, base_dir, "stock_quotes")
    dividends = read_table(spark, base_dir, "stock_dividends")
    year = F.year("ymd").alias("year")
    paid = dividends.groupBy("symbol", year).agg(F.sum("dividend").alias("dividends"))
    closes = quotes.groupBy("symbol", year).agg(F.avg("price_close").alias("mean_close"))
    joined = paid.join(closes, ["symbol", "year"]).where(F.col("mean_close") > 0)
    return joined.select("symbol", "year", "dividends", "mean_close", (F.col("dividends") / F.col("mean_close")).alias("yield"))


LATEST_QUOTES_SQL = """(
  SELECT * FROM stock_quotes WHERE {0} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, ymd ORDER BY ingested_at DESC NULLS LAST, {0}) = 1)"""


def _latest_quotes(spark: SparkSession, base_dir: str, value: str) -> DataFrame:
    """One ``value`` per symbol and trading day: of the latest delivery that has it, the lowest on ties."""
    return _latest_values(read_table(spark, base_dir, "stock_quotes"), value)


def _latest_values(quotes: DataFrame, value: str) -> DataFrame:
    quotes = quotes.where(F.col(value).isNotNull()).select("symbol", "ymd", value, "ingested_at")
    latest = F.max(F.struct("ingested_at", (-F.col(value)).alias("negated")))
    return quotes.groupBy("symbol", "ymd").agg(latest.alias("latest")).select("symbol", "ymd", (-F.col("latest.negated")).alias(value))


PRICE_MOVING_AVERAGE_SQL = f"""
SELECT symbol, ymd, price_adj_close,
       CASE WHEN count(*) OVER w = 20 THEN avg(price_adj_close) OVER w END AS moving_average
FROM {LATEST_QUOTES_SQL.format("price_adj_close")}
WINDOW w AS (PARTITION BY symbol ORDER BY ymd ROWS 19 PRECEDING)
"""


def price_moving_average(spark: SparkSession, base_dir: str, days: int = 20) -> DataFrame:
    """Per symbol, the mean adjusted close of each trading day and the ``days - 1`` before it; null until there are as many."""
    window = Window.partitionBy("symbol").orderBy("ymd").rowsBetween(1 - days, 0)
    mean = F.when(F.count(F.lit(1)).over(window) == days, F.avg("price_adj_close").over(window))
    return _latest_quotes(spark, base_dir, "price_adj_close").withColumn("moving_average", mean)


YEARLY_VOLUME_LEADERS_SQL = f"""
SELECT year, row_number() OVER (PARTITION BY year ORDER BY volume DESC, symbol)::INTEGER AS rank, symbol, volume
FROM (SELECT year(ymd)::INTEGER AS year, symbol, sum(volume)::BIGINT AS volume FROM {LATEST_QUOTES_SQL.format("volume")} GROUP BY 1, 2)
QUALIFY rank <= 10
"""


def yearly_volume_leaders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per calendar year, the ``k`` symbols with the highest traded volume; corrected deliveries count a day once."""
    totals = _latest_quotes(spark, base_dir, "volume").groupBy(F.year("ymd").alias("year"), "symbol").agg(F.sum("volume").alias("volume"))
    leaders = top_k_per_group(totals, ["year"], [F.desc("volume"), F.asc("symbol")], k, rank="rank")
    return leaders.select("year", "rank", "symbol", "volume")


QUOTES_BY_DATE_PREFIX_SQL = "SELECT * FROM stock_quotes WHERE starts_with(strftime(ymd, '%Y-%m-%d'), '2016-12')"


def _dates_from_prefix(prefix: str) -> Column:
    """Whether a date, written ``yyyy-MM-dd``, starts with ``prefix``, with the range of dates that this implies."""
    starts = F.col("ymd").cast("string").startswith(prefix)
    known = re.fullmatch("([0-9]{1,4})|([0-9]{4})-(0[1-9]|1[0-2])?.*", prefix)
    if not known:
        return starts | F.lit(prefix == "")
    year, month = known[1] or known[2], known[3]
    first = F.lit(f"{year.ljust(4, '0')}-{month or '01'}-01").cast("date")
    last = F.last_day(F.lit(f"{year.ljust(4, '9')}-{month or '12'}-01").cast("date"))
    return F.col("ymd").between(first, last) & starts


def quotes_by_date_prefix(spark: SparkSession, base_dir: str, prefix: str = "2016-12") -> DataFrame:
    """All quotes whose date, written ``yyyy-MM-dd``, starts with ``prefix``; only their range of dates is read."""
    return read_table(spark, base_dir, "stock_quotes").where(_dates_from_prefix(prefix))


RETURN_CORRELATIONS_SQL = """
WITH q AS (SELECT symbol, ymd, price_adj_close AS price FROM stock_quotes WHERE price_adj_close > 0
           QUALIFY row_number() OVER (PARTITION BY symbol, ymd ORDER BY ingested_at DESC NULLS LAST, price_adj_close) = 1),
r AS (SELECT symbol, ymd, price / lag(price) OVER (PARTITION BY symbol ORDER BY ymd) - 1 AS r FROM q)
SELECT x.symbol AS symbol_a, y.symbol AS symbol_b, count(*) AS days,
       CASE WHEN max(x.r) - min(x.r) > 1e-14 AND max(y.r) - min(y.r) > 1e-14 THEN corr(x.r, y.r) END AS correlation
FROM r x JOIN r y ON x.ymd = y.ymd AND x.symbol COLLATE "binary" < y.symbol COLLATE "binary"
WHERE x.r IS NOT NULL AND y.r IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""


def return_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every two symbols, the correlation of their daily returns on the days that both have one."""
    quotes = read_table(spark, base_dir, "stock_quotes").where("price_adj_close > 0")
    # Checkpointed, as the number of pairs is counted first.
    growth = checkpointed(daily_growth(_latest_values(quotes, "price_adj_close"), "price_adj_close"))
    found = correlations(growth)
    return found.select(F.col("a").alias("symbol_a"), F.col("b").alias("symbol_b"), "days", "correlation")


DIVIDENDS_NEXT_TRADING_DAY_SQL = """
WITH q AS (SELECT upper(trim(symbol, ' ')) AS symbol, ymd, price_close FROM stock_quotes WHERE price_close IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' ')), ymd ORDER BY ingested_at DESC NULLS LAST, price_close) = 1),
d AS (SELECT upper(trim(symbol, ' ')) AS symbol, ymd, dividend FROM stock_dividends)
SELECT d.symbol, d.ymd, d.dividend, q.ymd AS trade_ymd, q.price_close
FROM d ASOF LEFT JOIN q ON d.symbol = q.symbol AND d.ymd <= q.ymd
"""


def dividends_next_trading_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every dividend with the first close at which it could be reinvested, weekend and holiday payouts included."""
    symbol = F.upper(F.trim("symbol")).alias("symbol")
    closes = _latest_values(read_table(spark, base_dir, "stock_quotes").withColumn("symbol", symbol), "price_close")
    return next_value(read_table(spark, base_dir, "stock_dividends").select(symbol, "ymd", "dividend"), closes, "price_close")


MARKET_INDEX_SQL = """
WITH q AS (SELECT upper(trim(symbol, ' ')) AS symbol, ymd, price_adj_close AS price FROM stock_quotes
           WHERE price_adj_close > 0 AND isfinite(price_adj_close)
           QUALIFY row_number() OVER (PARTITION BY upper(trim(symbol, ' ')), ymd ORDER BY ingested_at DESC NULLS LAST, price_adj_close) = 1),
r AS (SELECT ymd, price / lag(price) OVER (PARTITION BY symbol ORDER BY ymd) - 1 AS r FROM q),
d AS (SELECT ymd, count(*) AS symbols, avg(r) AS mean FROM r WHERE r IS NOT NULL GROUP BY 1)
SELECT ymd, symbols, 100 * product(1 + mean) OVER (ORDER BY ymd) AS index_level FROM d
"""


def market_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Growth of 100 dollars that are spread evenly over all traded symbols each day.

    Only one row for each trading day of the market goes through the last, ordered step.
    """
    quotes = read_table(spark, base_dir, "stock_quotes").where("price_adj_close > 0 and price_adj_close < double('infinity')")
    prices = _latest_values(quotes.withColumn("symbol", F.upper(F.trim("symbol"))), "price_adj_close")
    days = daily_growth(prices, "price_adj_close").groupBy("ymd").agg(F.count(F.lit(1)).alias("symbols"), F.avg("growth").alias("growth"))
    return days.select("ymd", "symbols", (100 * F.product("growth").over(Window.orderBy("ymd"))).alias("index_level"))
