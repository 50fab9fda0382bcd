"""Small file-system helpers over the Hadoop FileSystem the session is configured with.

They work on any Hadoop-supported URI (local, HDFS, object stores) and are used
only for folder bookkeeping: listing, renaming, markers.  Data never passes
through them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """``(name, is_dir)`` for every entry of a folder."""
    p, fs = _path(spark, path)
    return [(st.getPath().getName(), bool(st.isDirectory())) for st in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _path(spark, src)
    d, _ = _path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"cannot rename {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    p, fs = _path(spark, path)
    fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    p, fs = _path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small bookkeeping file (names starting with "_" are invisible to Spark readers)."""
    p, fs = _path(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def modified_ms(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of a file or of any file below a folder."""
    p, fs = _path(spark, path)
    it = fs.listFiles(p, True)
    latest = int(fs.getFileStatus(p).getModificationTime())
    while it.hasNext():
        latest = max(latest, int(it.next().getModificationTime()))
    return latest
