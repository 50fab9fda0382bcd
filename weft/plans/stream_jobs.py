"""Streaming jobs over delivery folders: quote upserts, tweet ingestion, hourly language counts, word counts.

Each takes the folder the deliveries arrive in and, optionally, the folders for
its result table and checkpoint (fresh ones under the shared root by default;
pass the same ones again to resume after a stop).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.plans.common import output_dir
from weft.plans.series_jobs import QUOTE_COLUMNS, QUOTE_TIE_BREAK
from weft.plans.tweet_jobs import TWEET_COLUMNS, TWEET_TIE_BREAK
from weft.streaming import jobs


def _dirs(spark, name, table_dir, checkpoint_dir):
    root = output_dir(spark, name, None) if table_dir is None or checkpoint_dir is None else None
    return table_dir or f"{root}/table", checkpoint_dir or f"{root}/checkpoint"


def streaming_quote_upsert(spark: SparkSession, source_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Keep a quote table keyed by (symbol, ymd) current: the latest delivery wins."""
    schema = spark.read.parquet(source_dir).select(*QUOTE_COLUMNS).schema
    t, c = _dirs(spark, "streaming_quote_upsert", table_dir, checkpoint_dir)
    return jobs.latest_stream(spark, source_dir, schema, t, c, ["symbol", "ymd"], "ingested_at", QUOTE_TIE_BREAK)


def streaming_tweet_ingest(spark: SparkSession, source_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Ingest tweets keeping each tweet once: its earliest-arrived copy."""
    schema = spark.read.parquet(source_dir).select(*TWEET_COLUMNS).schema
    t, c = _dirs(spark, "streaming_tweet_ingest", table_dir, checkpoint_dir)
    return jobs.earliest_stream(spark, source_dir, schema, t, c, ["tweet_id"], "ingested_at", TWEET_TIE_BREAK)


def streaming_language_counts(spark: SparkSession, source_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Distinct tweets per language and clock hour of posting, maintained from the stream."""
    schema = spark.read.parquet(source_dir).select(*TWEET_COLUMNS).schema
    t, c = _dirs(spark, "streaming_language_counts", table_dir, checkpoint_dir)
    return jobs.hourly_distinct_stream(spark, source_dir, schema, t, c)


def streaming_word_count(spark: SparkSession, source_dir: str, table_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Running whitespace word count over streamed play lines."""
    schema = spark.read.parquet(source_dir).select("line_id", "play", "line").schema
    t, c = _dirs(spark, "streaming_word_count", table_dir, checkpoint_dir)
    return jobs.word_count_stream(spark, source_dir, schema, t, c)
