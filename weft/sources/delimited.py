"""Delimited text: raw tab/comma-separated reads and writes, typed and validated.

Two families:

* ``write_delimited`` / ``read_delimited`` treat a line as raw fields joined by a
  separator, with no quoting, escaping or trimming.  Empty strings survive a
  round trip (an empty string field reads back as "" unless asked otherwise), a
  stray quote never swallows the rest of a line, and a missing-value marker such
  as ``\\N`` can stand for null.  Parsing happens in column expressions, so it is
  split across tasks like any scan.
* ``write_csv`` / ``read_csv`` use Spark's CSV source, for files with a header
  line and standard quoting.

``read_validated`` splits a read into good rows and quarantined rows with the
raw line and a reason; ``read_strict`` fails the whole read on any bad line,
checking every column even if the caller later prunes some.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, StructType, TimestampNTZType, TimestampType

from weft.sources.text import file_name_to_key

MICROS_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
ISO_DATE = "yyyy-MM-dd"


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def format_field(c: Column, dtype, null_value: str = "", timestamp_format: str = MICROS_TIMESTAMP) -> Column:
    """Text form of one value: dates as yyyy-MM-dd, timestamps to the microsecond,
    doubles in their shortest exact form, null as ``null_value``."""
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        text = F.date_format(c, timestamp_format)
    elif isinstance(dtype, DateType):
        text = F.date_format(c, ISO_DATE)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(null_value))


# What stands for a tab, line feed and carriage return in escaped text.
ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r"}


def escaped_text(name: str) -> Column:
    """Text that fits in one field: ``\\t``, ``\\n`` and ``\\r`` for tabs and line breaks, and every backslash doubled."""
    text = F.replace(F.col(name), F.lit("\\"), F.lit("\\\\"))
    for char, escape in ESCAPES.items():
        text = F.replace(text, F.lit(char), F.lit(escape))
    return text


def unescaped_text(name: str) -> Column:
    """The text that ``escaped_text`` was given."""
    def restored(part: Column) -> Column:
        for char, escape in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(name, r"\\\\", -1), restored), "\\")


def delimited_line(df: DataFrame, sep: str = "\t", null_value: str = "", fields: list[str] | None = None) -> Column:
    """One line of text per row: the fields joined by ``sep`` without quoting."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = fields or df.columns
    return F.concat_ws(sep, *[format_field(F.col(c), types[c], null_value) for c in cols])


def unwritable(df: DataFrame, sep: str = "\t", fields: list[str] | None = None) -> Column:
    """True for rows holding the separator or a line break in a string field."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cols = [c for c in (fields or df.columns) if isinstance(types[c], StringType)]
    pattern = "[" + _regex_literal(sep) + "\\n\\r]"
    flags = [F.coalesce(F.col(c).rlike(pattern), F.lit(False)) for c in cols]
    return F.greatest(*flags) if len(flags) > 1 else (flags[0] if flags else F.lit(False))


def write_delimited(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    null_value: str = "",
    fields: list[str] | None = None,
    mode: str = "errorifexists",
    compression: str | None = None,
) -> None:
    """Write headerless delimited text, one line per row, values verbatim."""
    writer = df.select(delimited_line(df, sep, null_value, fields).alias("value")).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


_MICROS_RE = "^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:[.][0-9]{1,6})?)$"


def _micros_ntz(raw: Column) -> Column:
    """Lenient, time-zone-free parse of ``yyyy-MM-dd HH:mm:ss[.ffffff]`` to TIMESTAMP_NTZ."""
    part = [F.regexp_extract(raw, _MICROS_RE, i) for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(*[p.try_cast("int") for p in part[:5]], part[5].try_cast("decimal(8,6)"))
    return F.when(raw.rlike(_MICROS_RE), ts)


def _parse(raw: Column, dtype, timestamp_format: str, strict: bool) -> Column:
    if isinstance(dtype, StringType):
        return raw
    if isinstance(dtype, DateType):
        return F.to_date(raw, ISO_DATE) if strict else F.try_to_date(raw, ISO_DATE)
    if isinstance(dtype, TimestampNTZType):
        if strict:
            return F.to_timestamp_ntz(raw, F.lit(timestamp_format))
        if timestamp_format == MICROS_TIMESTAMP:
            return _micros_ntz(raw)
        # Other layouts go through the session time zone and back (exact outside DST gaps).
        return F.try_to_timestamp(raw, F.lit(timestamp_format)).cast("timestamp_ntz")
    if isinstance(dtype, TimestampType):
        return F.to_timestamp(raw, timestamp_format) if strict else F.try_to_timestamp(raw, F.lit(timestamp_format))
    parsed = raw.cast(dtype) if strict else raw.try_cast(dtype)
    if isinstance(dtype, (DoubleType, FloatType)):
        # A cast also takes Java's type suffixes, as in "12.5f".
        return F.when(~raw.rlike(r"[0-9.][dDfF]\s*$"), parsed)
    return parsed


def _fields(
    lines: DataFrame,
    schema: StructType,
    sep: str,
    null_value: str | None,
    empty_as_null: bool,
    timestamp_format: str,
):
    """Raw field texts, null flags and lenient parses for every schema column."""
    parts = F.split(F.col("value"), _regex_literal(sep), -1)
    out = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        missing = raw.isNull()
        if null_value is not None:
            missing = missing | (raw == F.lit(null_value))
        if empty_as_null or not isinstance(f.dataType, StringType):
            missing = missing | (raw == F.lit(""))
        parsed = F.when(missing, F.lit(None).cast(f.dataType)).otherwise(_parse(raw, f.dataType, timestamp_format, strict=False))
        bad = ~missing & parsed.isNull()
        out.append((f, raw, missing, parsed, bad))
    return parts, out


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    sep: str = "\t",
    null_value: str | None = None,
    empty_as_null: bool = False,
    timestamp_format: str = MICROS_TIMESTAMP,
    key_from_file: tuple[str, str] | None = None,
) -> DataFrame:
    """Read headerless delimited text with fields named and typed by position.

    No quoting or trimming: each line is split at every ``sep``.  Text fields
    keep empty strings unless ``empty_as_null``; ``null_value`` (for example
    ``\\N``) reads as null; empty numeric or date fields are null.  Unparsable
    values become null (see ``read_strict`` to fail instead).
    ``key_from_file=(column, ext)`` adds a column holding the file name without
    ``ext``, for folders of per-key files.
    """
    lines = _lines(spark, path, key_from_file)
    _, fields = _fields(lines, schema, sep, null_value, empty_as_null, timestamp_format)
    cols = [parsed.alias(f.name) for f, _, _, parsed, _ in fields]
    if key_from_file:
        cols.insert(0, F.col(key_from_file[0]))
    return lines.select(*cols)


def _lines(spark: SparkSession, path, key_from_file) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(path)
    value = F.regexp_replace("value", "\r\\z", "").alias("value")
    if key_from_file:
        column, ext = key_from_file
        return raw.select(value, file_name_to_key(F.col("_metadata.file_name"), ext).alias(column))
    return raw.select(value)


def read_strict(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    sep: str = ",",
    null_value: str | None = None,
    empty_as_null: bool = True,
    timestamp_format: str = MICROS_TIMESTAMP,
) -> DataFrame:
    """Like ``read_delimited`` but any line with the wrong field count or an
    unparsable value fails the job.  The check sits in a filter, so it runs on
    every line and every column even when later steps prune columns."""
    lines = _lines(spark, path, None)
    parts, fields = _fields(lines, schema, sep, null_value, empty_as_null, timestamp_format)
    n = len(schema.fields)
    bad_any = F.size(parts) != F.lit(n)
    for _, _, _, _, bad in fields:
        bad_any = bad_any | bad
    guard = F.when(bad_any, F.raise_error(F.concat(F.lit("malformed line: "), F.col("value")))).otherwise(F.lit(True))
    return lines.where(guard.cast("boolean")).select(*[parsed.alias(f.name) for f, _, _, parsed, _ in fields])


def read_validated(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    sep: str = ",",
    null_value: str | None = None,
    empty_as_null: bool = True,
    timestamp_format: str = MICROS_TIMESTAMP,
    key_from_file: tuple[str, str] | None = None,
    rules: list[tuple[str, Column]] | None = None,
) -> DataFrame:
    """Parse every line and attach ``_reason``: null for a good row, else why it is bad.

    Checks, in order: field count, each field's parse, then ``rules`` given as
    ``(reason, bad_condition)`` over the parsed columns (a null condition passes).
    The result keeps the raw ``line`` so callers can quarantine bad rows; split
    it with ``good_rows`` and ``bad_rows``.
    """
    lines = _lines(spark, path, key_from_file)
    parts, fields = _fields(lines, schema, sep, null_value, empty_as_null, timestamp_format)
    n = len(schema.fields)
    reason = F.when(F.size(parts) != F.lit(n), F.lit(f"expected {n} fields"))
    for f, _, _, _, bad in fields:
        reason = reason.when(bad, F.lit(f"unparsable {f.name}"))
    cols = [parsed.alias(f.name) for f, _, _, parsed, _ in fields]
    keep = [F.col(key_from_file[0])] if key_from_file else []
    parsed_df = lines.select(*keep, F.col("value").alias("line"), *cols, reason.alias("_reason"))
    for why, cond in rules or []:
        parsed_df = parsed_df.withColumn(
            "_reason", F.when(F.col("_reason").isNull() & F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(F.col("_reason"))
        )
    return parsed_df


def good_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("_reason").isNull()).drop("_reason", "line")


def bad_rows(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return validated.where(F.col("_reason").isNotNull()).select(*(keep or []), "line", F.col("_reason").alias("reason"))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists", sep: str = ",", quote: str = '"') -> None:
    """Comma-separated files through Spark's CSV source, values verbatim.

    Leading and trailing blanks are kept, null is an empty field, an empty
    string is written as ``""``, dates are yyyy-MM-dd and times carry microseconds.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", ISO_DATE)
        .option("timestampNTZFormat", MICROS_TIMESTAMP)
        .option("timestampFormat", MICROS_TIMESTAMP)
        .csv(path)
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    header: bool = True,
    mode: str = "FAILFAST",
    sep: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Delimited files through Spark's CSV source with an explicit, typed schema.

    Any single-character separator and quote character; with ``header`` the
    first line of every file is skipped.  ``FAILFAST`` makes a malformed line
    fail the read; ``PERMISSIVE`` turns it into nulls.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", quote)
        .option("mode", mode)
        .option("dateFormat", ISO_DATE)
        .option("timestampNTZFormat", MICROS_TIMESTAMP)
        .option("timestampFormat", MICROS_TIMESTAMP)
        .csv(path)
    )
