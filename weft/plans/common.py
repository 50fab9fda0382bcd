"""Shared steps of the end-to-end jobs: locating output and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from weft.session import new_output_dir
from weft.sources.delimited import escaped_text, read_delimited, unescaped_text, write_delimited


def output_dir(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, name)


def publish_tsv(df: DataFrame, name: str, out_dir: str | None = None, escape: bool = False, compression: str | None = None) -> DataFrame:
    """Write ``df`` as headerless tab-separated text, and return the written folder as read back with ``df``'s schema.

    Set ``escape`` where a text field may hold a tab or line break: such fields are
    written as ``escaped_text`` says, and ``unescaped_text`` restores them.  Large tables
    can be compressed, say by ``gzip``.
    """
    spark = df.sparkSession
    path = output_dir(spark, name, out_dir)
    texts = [f.name for f in df.schema.fields if escape and isinstance(f.dataType, StringType)]
    write_delimited(df.withColumns({c: escaped_text(c) for c in texts}), path, compression=compression)
    return read_delimited(spark, path, df.schema).withColumns({c: unescaped_text(c) for c in texts})
