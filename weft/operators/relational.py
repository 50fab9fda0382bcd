"""Relational building blocks: grouped statistics, concatenation, top-k, joins, unions.

Each function takes and returns DataFrames and names columns by parameter, so the
same operator serves every table.  Where a step could concentrate data in one task
(a hot key, a huge group) the function spreads it first; see the notes on each.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _cols(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def group_count(df: DataFrame, keys: Sequence[str | Column], out: str = "count") -> DataFrame:
    """Rows per key (partial counts are combined map-side before the shuffle)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(out))


def group_stats(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str | Column,
    size: str = "size",
    mean: str = "average",
    std: str = "std_dev",
) -> DataFrame:
    """Count, mean and *population* standard deviation of the non-null values per key.

    Rows whose value is null are skipped.  A one-row group has deviation 0.0.
    All three statistics come from one partial/final aggregation pair.
    """
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.where(v.isNotNull())
        .groupBy(*_cols(keys))
        .agg(F.count(v).alias(size), F.avg(v).alias(mean), F.stddev_pop(v).alias(std))
    )


def group_averages(df: DataFrame, keys: Sequence[str | Column], fields: dict[str, str], rows: str | None = None) -> DataFrame:
    """Mean of several fields per key; each mean skips only its own nulls."""
    aggs = [F.avg(F.col(src)).alias(out) for out, src in fields.items()]
    if rows:
        aggs.insert(0, F.count(F.lit(1)).alias(rows))
    return df.groupBy(*_cols(keys)).agg(*aggs)


def group_concat(
    df: DataFrame,
    key: str,
    value: str,
    out: str = "values",
    sep: str = "\t",
    spread_chars: int = 2,
) -> DataFrame:
    """Join each group's values into one string, sorted by code point.

    A group can hold far more values than one task should sort in memory, so the
    values are first packed into sorted chunks per (key, leading characters of the
    value).  Chunks are ranges of the sort order, so concatenating them by their
    leading characters yields the fully sorted string.  Only the final, already
    sorted chunks of one key meet in one task.
    """
    chunk_key = F.substring(F.col(value), 1, spread_chars)
    chunks = (
        df.select(F.col(key), F.col(value), chunk_key.alias("_chunk"))
        .groupBy(key, "_chunk")
        .agg(F.array_join(F.array_sort(F.collect_list(value)), sep).alias("_text"))
    )
    return chunks.groupBy(key).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))), lambda s: s["_text"]),
            sep,
        ).alias(out)
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The best ``k`` rows by ``order``; Spark plans this as a per-partition top-k
    followed by one small merge (``TakeOrderedAndProject``), never a full sort."""
    return df.orderBy(*order).limit(k)


def top_k_packed(df: DataFrame, order: Sequence[Column], k: int, fields: Sequence[str], out: str = "top") -> DataFrame:
    """The best ``k`` rows packed into one row: an array of ``fields`` structs, best first.

    The limit runs as a distributed top-k; only the ``k`` survivors are packed,
    with their rank so the array keeps the order.
    """
    w = Window.orderBy(*order)
    best = top_k(df, order, k).select(*fields, F.row_number().over(w).alias("_r"))
    packed = F.array_sort(F.collect_list(F.struct("_r", *fields)))
    return best.agg(F.transform(packed, lambda s: s.dropFields("_r")).alias(out))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The best ``k`` rows of every group by ``order``.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit`` before
    the shuffle, so at most ``k`` rows per group and partition cross the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank:
        return ranked.withColumnRenamed("_rank", rank)
    return ranked.drop("_rank")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate DataFrames with the same columns, matched by name; duplicates stay."""
    return reduce(DataFrame.unionByName, dfs)


def align_on_key(series: Sequence[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """N-way join of several tables on one key (a "star" co-group).

    All inputs are shuffled once on the key; the chained joins then reuse that
    partitioning, so N inputs cost N exchanges and none between the joins.
    """
    return reduce(lambda a, b: a.join(b, key, how), series)


def fill_forward(df: DataFrame, key: str, order: str, span: str, value: str) -> DataFrame:
    """``df`` with each null ``value`` replaced by the latest one before it among the rows of its ``key``, by ``order``.

    ``span`` names a column that rises with ``order`` and cuts it into parts of limited
    size.  Every part is filled by itself, and only its last value goes on to later
    parts, so a key that holds much of the table is spread over many tasks.  ``value``
    stays null before the first one.  Keys are not null, and no two rows share key and order.
    """
    so_far = Window.partitionBy(key, span).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    filled = df.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    ends = df.groupBy(key, span).agg(F.max(F.when(F.col(value).isNotNull(), F.struct(order, value))).alias("_end"))
    before = Window.partitionBy(key).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(key, span, F.last("_end", ignorenulls=True).over(before)[value].alias("_before"))
    return filled.join(ends, [key, span]).withColumn(value, F.coalesce(value, "_before")).select(df.columns)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row that sorts first by ``order`` (nulls first).

    Implemented as ``min(struct(order..., columns...))``: a plain aggregate with
    map-side partial combine, so a key holding a third of all rows is reduced in
    every task before the shuffle instead of being sorted in one task.
    ``order`` must make the choice total for the result to be deterministic;
    later ``columns`` break any remaining ties.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c).alias(c) for c in cols])
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in cols])
