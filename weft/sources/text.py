"""Line-oriented text files: numbered reads, plain writes, one file per key."""

from __future__ import annotations

import urllib.parse
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.sources import fs

# File-name characters escaped when a key value names a file (besides "%" itself).
_UNSAFE_NAME_CHARS = '/\\:*?"<>|%[]{}\n\r\t'


def key_to_file_name(value: str) -> str:
    """Escape a key value so it can name a file; ``file_name_to_key`` inverts it."""
    return "".join(f"%{ord(ch):02X}" if ch in _UNSAFE_NAME_CHARS or ord(ch) < 0x20 else ch for ch in value)


def file_name_to_key(name: Column, ext: str) -> Column:
    """Key value of a file written by ``write_files_by_key``, from the URI-form file name."""
    def decode(c: Column) -> Column:
        return F.url_decode(F.regexp_replace(c, "\\+", "%2B"))

    # ``_metadata.file_name`` is in URI form: decode it to the real file name first.
    real = decode(name)
    stem = F.regexp_replace(real, "(?s)" + _regex_escape(ext) + "$", "") if ext else real
    return decode(stem)


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def read_lines(
    spark: SparkSession,
    path: str | list[str],
    numbered: bool = False,
    with_file: bool = False,
    strip_cr: bool = True,
) -> DataFrame:
    """Read text files as lines, split only at ``\\n``.

    A carriage return directly before the newline belongs to the terminator and
    is removed; every other character is kept.  With ``numbered`` each line gets
    ``num``, its zero-based position in its file, counted across every input
    split of the file: rows of one split are consecutive in
    ``monotonically_increasing_id`` order, so a line's number is its offset in
    the split plus the line counts of the file's earlier splits.  That small
    per-split table is the only extra work; no window runs over a whole file.
    With ``with_file`` the file path is kept as ``file``.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    line = F.regexp_replace("value", "\r\\z", "") if strip_cr else F.col("value")
    lines = raw.select(
        line.alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    if not numbered:
        return lines.select("file", "line") if with_file else lines.select("line")
    lines = lines.withColumn("_id", F.monotonically_increasing_id())
    splits = lines.groupBy("file", "_block").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered_lines = lines.join(splits, ["file", "_block"]).select(
        "file", (F.col("_id") - F.col("_first") + F.col("_offset")).alias("num"), "line"
    )
    return numbered_lines if with_file else numbered_lines.drop("file")


def write_lines(df: DataFrame, path: str, fields: list[str] | None = None, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Write each row as one line: its fields (all by default) joined by ``sep``, nulls empty."""
    cols = fields or df.columns
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_files_by_key(
    df: DataFrame,
    key: str,
    path: str,
    ext: str,
    fmt: str = "text",
    order: list[str | Column] | None = None,
    options: dict | None = None,
    keep: list[str] | None = None,
) -> None:
    """Write one file per distinct ``key`` value, named ``<value><ext>``, into ``path``.

    Rows are hash-partitioned by key and sorted within partitions by ``order``,
    written through ``partitionBy`` (one task per key, one file each), then the
    files are moved out of the partition folders.  Only ``keep`` columns (default:
    all but the key) are written, so sort-only columns can be dropped.  ``path``
    must not exist yet.
    """
    spark = df.sparkSession
    staging = f"{path}/_staging-{uuid.uuid4().hex[:8]}"
    sort_cols = [key] + list(order or [])
    written = [c for c in (keep or [c for c in df.columns if c != key]) if c != key]
    (
        df.repartition(key)
        .sortWithinPartitions(*sort_cols)
        .select(key, *written)
        .write.partitionBy(key)
        .format(fmt)
        .options(**(options or {}))
        .save(staging)
    )
    for name, is_dir in fs.list_dir(spark, staging):
        if not is_dir or not name.startswith(key + "="):
            continue
        value = urllib.parse.unquote(name[len(key) + 1 :])
        parts = [n for n, d in fs.list_dir(spark, f"{staging}/{name}") if not d and not n.startswith((".", "_"))]
        if len(parts) != 1:
            raise OSError(f"expected one file for {key}={value}, found {len(parts)}")
        fs.rename(spark, f"{staging}/{name}/{parts[0]}", f"{path}/{key_to_file_name(value)}{ext}")
    fs.delete_own(spark, staging)
