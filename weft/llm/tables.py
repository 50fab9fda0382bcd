"""Intermediate tables and connected groups."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from weft.session import new_output_dir


#: Rows that Python tasks get at once when they hold whole texts.
TEXTS_PER_BATCH = 1_000


def small_batches(spark: SparkSession) -> None:
    """Let this session hand Python tasks few rows at once, as whole texts are long; a smaller setting stays."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= TEXTS_PER_BATCH:
        spark.conf.set(key, TEXTS_PER_BATCH)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    What follows starts from the files, so a lost executor costs one step and
    not the whole history, and several readers don't compute ``df`` again.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Size of the bit map that ``apart`` sends to all tasks: 8 MB, whatever the number of keys.
FILTER_BITS = 1 << 26


def apart(df: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in the one column of ``keys``, and rows whose isn't.

    Only the first part needs a join, so the long texts of the others are never
    shuffled.  Keys share the bits of a map of fixed size: the more keys there are,
    the more other rows join in vain, with the same result.
    """
    known = _in_map(key_map(keys))(key_bit(key))
    return df.where(known), df.where(~known)


def key_bit(key: Column) -> Column:
    """The place of a key in the map that ``key_map`` makes."""
    return F.pmod(F.xxhash64(key.cast("long")), F.lit(FILTER_BITS))


def key_map(keys: DataFrame) -> Broadcast:
    """The bit map of the one column of ``keys``, for all tasks; ``has_bits`` reads it."""
    bits = keys.select(key_bit(F.col(keys.columns[0])).alias("bit"))
    words = bits.groupBy(F.floor(F.col("bit") / 64).cast("int").alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return keys.sparkSession.sparkContext.broadcast(table)


def has_bits(table: np.ndarray, bits: pd.Series) -> np.ndarray:
    """Which of the ``bits`` are set in the map."""
    at = bits.to_numpy(np.int64)
    return (table[at >> 6] >> (at & 63)) & 1 == 1


def _in_map(table: Broadcast):
    @F.pandas_udf(BooleanType())
    def known(bits: pd.Series) -> pd.Series:
        return pd.Series(has_bits(table.value, bits))

    return known


def connected(edges: DataFrame) -> DataFrame:
    """Group ids linked by ``edges(a, b)``: rows ``(id, group)``, the group being its smallest id.

    Every round merges each id into its smallest neighbour and keeps the edges
    between what is left, so a graph of any size takes a few rounds.  Only
    minimums are taken per id; no id's neighbours ever meet in one place.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    groups = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct().withColumn("group", F.col("id"))
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        into = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("old"), F.least("a", "b").alias("new")), "merged")
        groups = stored(
            groups.join(into, groups["group"] == into["old"], "left").select("id", F.coalesce("new", "group").alias("group")),
            "groups",
        )
        a, b = into.toDF("a", "new_a"), into.toDF("b", "new_b")
        edges = stored(
            edges.join(a, "a").join(b, "b").where("new_a <> new_b")
            .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "edges",
        )
    return groups
