"""Parquet tables that only grow: every batch is a folder of its own.

A folder counts once Spark has marked its write as finished, so a stop at any
moment leaves the table as it was, and nothing is ever replaced or deleted.
Whoever reads such a table picks one row per key; a batch that is added twice
then changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weft.sources import fs


def append(table_dir: str, batch: DataFrame) -> None:
    """Add ``batch`` to the table."""
    batch.write.parquet(f"{table_dir}/batch-{uuid.uuid4().hex}")


def read(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The rows of all finished batches; none where there is no table yet."""
    names = [name for name, is_dir in fs.list_dir(spark, table_dir) if is_dir] if fs.exists(spark, table_dir) else []
    finished = [f"{table_dir}/{name}" for name in names if fs.exists(spark, f"{table_dir}/{name}/_SUCCESS")]
    return spark.read.schema(schema).parquet(*finished) if finished else spark.createDataFrame([], schema)
