"""File jobs: copies of text files, delimited round trips, per-symbol files, validated loads.

Jobs that read folders take the folder as a parameter; jobs that start from a
table write it out first and read it back, proving the format carries the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType,
)

from weft.plans.common import output_dir
from weft.plans.series_jobs import QUOTE_COLUMNS, align_closes
from weft.plans.tweet_jobs import TWEET_COLUMNS
from weft.session import checkpointed, read_table
from weft.sources import delimited as dl
from weft.sources.text import file_name_to_key, key_to_file_name, read_lines, write_lines

# Field layout of a per-symbol quote file (the symbol is the file name).
QUOTE_FILE_SCHEMA = StructType([
    StructField("ymd", DateType()), StructField("price_open", DoubleType()), StructField("price_high", DoubleType()),
    StructField("price_low", DoubleType()), StructField("price_close", DoubleType()), StructField("volume", LongType()),
    StructField("price_adj_close", DoubleType()),
])
# Field layout of a per-symbol dividend file.
DIVIDEND_FILE_SCHEMA = StructType([StructField("ymd", DateType()), StructField("dividend", DoubleType())])
# Field layout of a tab-separated tweet dump.
TWEET_DUMP_SCHEMA = StructType([
    StructField("tweet_id", LongType()), StructField("created_at", TimestampNTZType()), StructField("text", StringType()),
    StructField("user_id", LongType()), StructField("user_name", StringType()), StructField("language", StringType()),
])
WORD_COUNT_SCHEMA = StructType([StructField("word", StringType()), StructField("count", LongType())])


# ---------------------------------------------------------------- text copies

def numbered_copy(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Number the lines of every text file in ``text_dir`` from zero, per file.

    Returns ``(play, num, line)`` where ``play`` is the file name without
    ``.txt``; writes ``num<TAB>line`` for every line to the output folder.
    """
    lines = read_lines(spark, text_dir, numbered=True, with_file=True)
    named = lines.select(
        file_name_to_key(F.element_at(F.split("file", "/"), -1), ".txt").alias("play"), "num", "line"
    )
    named = checkpointed(named)
    write_lines(named, output_dir(spark, "numbered_copy", out_dir), ["num", "line"])
    return named


def plain_copy(spark: SparkSession, text_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the lines of every text file in ``text_dir`` without numbers."""
    lines = read_lines(spark, text_dir)
    path = output_dir(spark, "plain_copy", out_dir)
    write_lines(lines, path, ["line"])
    return read_lines(spark, path, strip_cr=False)


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a word-count output folder (headerless ``word<TAB>count`` part files).

    Files whose names start with ``_`` or ``.`` are bookkeeping and are skipped.
    The empty word reads back as an empty string; quotes are kept verbatim.
    """
    return dl.read_delimited(spark, folder, WORD_COUNT_SCHEMA)


# ---------------------------------------------------------------- round trips

QUOTES_ROUND_TRIP_SQL = f"SELECT {', '.join(QUOTE_COLUMNS)} FROM stock_quotes"


def quotes_csv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quotes as CSV files with a header line and read them back, header skipped."""
    quotes = read_table(spark, base_dir, "stock_quotes").select(*QUOTE_COLUMNS)
    path = output_dir(spark, "quotes_csv", out_dir)
    dl.write_csv(quotes, path, header=True)
    return dl.read_csv(spark, path, quotes.schema, header=True)


TWEETS_TSV_ROUND_TRIP_SQL = f"""
SELECT tweet_id, created_at, nullif(text, '') AS text, user_id, nullif(user_name, '') AS user_name,
       nullif(language, '') AS language, ingested_at
FROM tweets
WHERE NOT coalesce(regexp_matches(text, '[\\t\\n\\r]'), false) AND NOT coalesce(regexp_matches(user_name, '[\\t\\n\\r]'), false)
"""


def tweets_tsv_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write tweets as raw tab-separated text and read them back.

    Rows whose text or user name holds a tab or line break cannot be carried by
    the format; they are counted (``<out>/unwritable``) and not written.
    """
    tweets = read_table(spark, base_dir, "tweets").select(*TWEET_COLUMNS)
    path = output_dir(spark, "tweets_tsv", out_dir)
    flagged = tweets.withColumn("_bad", dl.unwritable(tweets, "\t"))
    bad = flagged.where("_bad").count()
    spark.createDataFrame([(int(bad),)], "unwritable long").coalesce(1).write.json(f"{path}/unwritable")
    dl.write_delimited(flagged.where(~F.col("_bad")).drop("_bad"), f"{path}/rows")
    return dl.read_delimited(spark, f"{path}/rows", tweets.schema, empty_as_null=True)


BINARY_ROUND_TRIP_SQL = f"SELECT {', '.join(TWEET_COLUMNS)} FROM tweets"


def binary_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store tweets as Parquet (typed, binary, columnar) and read them back."""
    tweets = read_table(spark, base_dir, "tweets").select(*TWEET_COLUMNS)
    path = output_dir(spark, "tweets_parquet", out_dir)
    tweets.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


SEQUENCE_FILE_ROUND_TRIP_SQL = "SELECT tweet_id, text FROM tweets WHERE text IS NOT NULL"


def sequence_file_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store (tweet_id, text) as Hadoop sequence files of LongWritable/Text and read them back.

    Sequence files are a key/value RDD format, so this is the one job that
    passes rows through Python objects; the conversion runs in parallel tasks.
    """
    tweets = read_table(spark, base_dir, "tweets").where(F.col("text").isNotNull()).select("tweet_id", "text")
    path = output_dir(spark, "tweets_seq", out_dir)
    pairs = tweets.rdd.map(lambda r: (int(r[0]), r[1]))
    pairs.saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.LongWritable",
        valueClass="org.apache.hadoop.io.Text",
    )
    back = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text")
    return spark.createDataFrame(back, "tweet_id long, text string")


WRITE_QUOTES_PARTITIONED_SQL = f"SELECT {', '.join(QUOTE_COLUMNS)}, year(ymd)::INTEGER AS year FROM stock_quotes"


def write_quotes_partitioned(spark: SparkSession, base_dir: str, out_dir: str | None = None, runs: int = 2) -> DataFrame:
    """Write the quotes into one folder per (symbol, year) and read the tree back.

    Partitions are overwritten dynamically, so running the job again replaces
    the partitions it writes instead of adding to them.  Rows are grouped by
    partition with a rebalance, so adaptive execution can split a very large
    (symbol, year) across several tasks and files.  The read uses an
    explicit schema so folder values keep their exact text (``"IJUC "`` stays
    padded) and ``year`` is an integer.
    """
    quotes = read_table(spark, base_dir, "stock_quotes").select(*QUOTE_COLUMNS)
    path = output_dir(spark, "quotes_by_symbol_year", out_dir)
    with_year = quotes.withColumn("year", F.year("ymd"))
    for _ in range(max(1, runs)):
        (
            with_year.hint("rebalance", "symbol", "year")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("symbol", "year")
            .parquet(path)
        )
    schema = StructType(
        [f for f in quotes.schema.fields if f.name != "symbol"]
        + [StructField("symbol", StringType()), StructField("year", IntegerType())]
    )
    return spark.read.schema(schema).parquet(path).select(*QUOTE_COLUMNS, "year")


# ---------------------------------------------------------------- per-symbol files

def read_symbol_files(spark: SparkSession, folder: str | list[str], schema: StructType = QUOTE_FILE_SCHEMA) -> DataFrame:
    """Read headerless per-symbol CSV files, tagging each row with its file's symbol."""
    return dl.read_delimited(spark, folder, schema, sep=",", empty_as_null=True, key_from_file=("symbol", ".csv"))


def combine_symbol_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge a folder of per-symbol quote files into one Parquet table tagged with the symbol."""
    rows = read_symbol_files(spark, folder)
    path = output_dir(spark, "combined_quotes", out_dir)
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _symbol_paths(folder: str, symbols: list[str]) -> list[str]:
    return [f"{folder}/{key_to_file_name(s)}.csv" for s in symbols]


def price_dividends_files(
    spark: SparkSession, quotes_dir: str, dividends_dir: str, symbols: list[str], out_dir: str | None = None
) -> DataFrame:
    """Closes on dividend dates for a list of symbols stored one file per symbol.

    Only the listed symbols' files are opened; both sides are read as one scan
    each, tagged with the symbol, and joined on (symbol, ymd).
    """
    quotes = read_symbol_files(spark, _symbol_paths(quotes_dir, symbols))
    dividends = read_symbol_files(spark, _symbol_paths(dividends_dir, symbols), DIVIDEND_FILE_SCHEMA)
    joined = quotes.select("symbol", "ymd", "price_close").join(dividends, ["symbol", "ymd"])
    out = joined.select("symbol", "ymd", "price_close", "dividend")
    path = output_dir(spark, "price_dividends_multi", out_dir)
    dl.write_delimited(out, path)
    return dl.read_delimited(spark, path, out.schema)


def align_series_files(spark: SparkSession, folder: str, symbols: list[str], out_dir: str | None = None) -> DataFrame:
    """The N-symbol date alignment read from one CSV file per symbol, written as TSV."""
    quotes = read_symbol_files(spark, _symbol_paths(folder, symbols))
    aligned = align_closes(quotes, symbols)
    path = output_dir(spark, "align_series_files", out_dir)
    dl.write_delimited(aligned, path)
    return dl.read_delimited(spark, path, aligned.schema)


def ingest_quote_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load per-symbol quote files into a table partitioned by symbol, quarantining bad rows.

    A row is bad when the field count is wrong, a field does not parse, the close
    is missing or not positive, or the high is below the low.  Bad rows go to
    ``<out>/quarantine`` with symbol, raw line and reason; good rows to
    ``<out>/quotes`` partitioned by symbol.
    """
    rules = [
        ("missing close", F.col("price_close").isNull()),
        ("close not positive", F.col("price_close") <= 0),
        ("high below low", F.col("price_high") < F.col("price_low")),
    ]
    checked = dl.read_validated(
        spark, folder, QUOTE_FILE_SCHEMA, sep=",", key_from_file=("symbol", ".csv"), rules=rules
    )
    return _publish_validated(spark, checked, "ingest_quotes", out_dir, "quotes", partition="symbol")


def ingest_dividend_files(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load per-symbol dividend files into one table, quarantining bad rows.

    Bad: not two fields, an unparsable date, or a dividend that is not a positive
    number.  Weekend dates, repeated rows and two amounts on one date are kept.
    """
    rules = [
        ("missing dividend", F.col("dividend").isNull()),
        ("dividend not positive", F.col("dividend") <= 0),
        ("missing date", F.col("ymd").isNull()),
    ]
    checked = dl.read_validated(
        spark, folder, DIVIDEND_FILE_SCHEMA, sep=",", key_from_file=("symbol", ".csv"), rules=rules
    )
    return _publish_validated(spark, checked, "ingest_dividends", out_dir, "dividends")


def _publish_validated(spark, checked: DataFrame, name: str, out_dir: str | None, table: str, partition: str | None = None) -> DataFrame:
    path = output_dir(spark, name, out_dir)
    checked = checkpointed(checked)
    keep = ["symbol"] if "symbol" in checked.columns else []
    dl.bad_rows(checked, keep).write.mode("errorifexists").parquet(f"{path}/quarantine")
    good = dl.good_rows(checked)
    writer = good.write.mode("errorifexists")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(f"{path}/{table}")
    return spark.read.schema(good.schema).parquet(f"{path}/{table}").select(*good.columns)


def validate_quote_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read quote files with the typed schema, failing the whole read on any malformed line."""
    return dl.read_strict(spark, path, QUOTE_FILE_SCHEMA, sep=",")


def load_tweet_dump(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Load a tab-separated tweet dump with the six-field schema, quarantining malformed lines.

    Ids and time are required.  Fields are kept verbatim (``\\N`` stays text).  Valid lines are appended to
    ``<out>/tweets``; malformed ones go to ``<out>/quarantine`` with their raw text.
    """
    rules = [(f"missing {c}", F.col(c).isNull()) for c in ("tweet_id", "created_at", "user_id")]
    checked = dl.read_validated(spark, folder, TWEET_DUMP_SCHEMA, sep="\t", empty_as_null=False, rules=rules)
    path = output_dir(spark, "tweet_dump", out_dir)
    checked = checkpointed(checked)
    dl.bad_rows(checked).write.mode("errorifexists").parquet(f"{path}/quarantine")
    dl.good_rows(checked).write.mode("append").parquet(f"{path}/tweets")
    return spark.read.parquet(f"{path}/tweets")
