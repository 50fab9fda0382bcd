"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of Parquet files as a stream (new files are new
deliveries), records its progress in a checkpoint folder, and runs with
``trigger(availableNow=True)``: it processes everything present and stops, and
a later run resumes from the checkpoint.  Results land in tables that only grow
(``weft.sources.appended``): a micro-batch adds its own rows and rewrites nothing,
and one row per key is picked when the table is read.  A micro-batch replayed
after a stop therefore changes nothing.  Counting jobs keep exact state in Spark's
state store and add the counts that changed; no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weft.functions.text import whitespace_tokens
from weft.operators import records
from weft.sources import appended


def _stream(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _run(query_writer, checkpoint_dir: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    keys: list[str],
    time_col: str,
    tie_break: list[str],
    max_files: int = 8,
) -> DataFrame:
    """One row per key from a stream of deliveries: the latest by ``time_col``, then the least ``tie_break``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        appended.append(table_dir, records.latest_per_key(batch, keys, time_col, tie_break))

    _run(_stream(spark, source_dir, schema, max_files).writeStream.foreachBatch(add), checkpoint_dir)
    return records.latest_per_key(appended.read(spark, table_dir, schema), keys, time_col, tie_break)


def earliest_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    keys: list[str],
    time_col: str,
    tie_break: list[str],
    max_files: int = 8,
) -> DataFrame:
    """One row per key from a stream of deliveries: the earliest by ``time_col``, then the least ``tie_break``.

    Copies of a row that the table has from an earlier time are not added.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        first = records.earliest_per_key(batch, keys, time_col, tie_break).alias("new")
        known = appended.read(batch.sparkSession, table_dir, schema).select(*keys, time_col).alias("known")
        same = [F.col(f"new.{c}") == F.col(f"known.{c}") for c in keys]
        earlier = F.col(f"known.{time_col}") < F.col(f"new.{time_col}")
        appended.append(table_dir, first.join(known, [*same, earlier], "left_anti"))

    _run(_stream(spark, source_dir, schema, max_files).writeStream.foreachBatch(add), checkpoint_dir)
    return records.earliest_per_key(appended.read(spark, table_dir, schema), keys, time_col, tie_break)


def _count_stream(counts: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Run grouped counts, whose last column is the count; as counts only grow, the highest of a group is the current one."""

    def add(changed: DataFrame, batch_id: int) -> None:
        appended.append(table_dir, changed)

    _run(counts.writeStream.outputMode("update").foreachBatch(add), checkpoint_dir)
    *keys, count = counts.columns
    return appended.read(counts.sparkSession, table_dir, counts.schema).groupBy(*keys).agg(F.max(count).alias(count))


def word_count_stream(
    spark: SparkSession, source_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str, text: str = "line", max_files: int = 8
) -> DataFrame:
    """Running whitespace word count."""
    lines = _stream(spark, source_dir, schema, max_files)
    counts = lines.select(F.explode(whitespace_tokens(text)).alias("word")).groupBy("word").count()
    counts = counts.select("word", F.col("count").cast("long").alias("count"))
    return _count_stream(counts, table_dir, checkpoint_dir)


def hourly_distinct_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    key: str = "language",
    time_col: str = "created_at",
    id_col: str = "tweet_id",
    max_files: int = 8,
) -> DataFrame:
    """Distinct ids per key and clock hour of ``time_col``, exact, late rows included.

    Re-sent rows are removed by streaming de-duplication on (key, hour, id);
    without a watermark nothing is dropped for lateness, so the state grows with
    the distinct triples (use the RocksDB state store provider at scale).
    """
    rows = _stream(spark, source_dir, schema, max_files)
    t = F.col(time_col)
    # Field arithmetic keeps the hour free of any session time zone.
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0)).alias("window_start")
    distinct = rows.select(key, hour, id_col).dropDuplicates([key, "window_start", id_col])
    counts = distinct.groupBy(key, "window_start").agg(F.count(F.lit(1)).cast("long").alias("tweets"))
    return _count_stream(counts, table_dir, checkpoint_dir)
