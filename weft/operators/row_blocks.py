"""Comparing every two rows of a sparse matrix, block by block, without storing or shuffling the pairs.

Where some columns are shared by much of all rows, nearly every two rows meet.  What
is wanted of them is often small, though, such as the best few of each row.  So rows
are packed into blocks of integer arrays, Spark brings every two blocks together in a
task, and array operations on the blocks take the place of a table of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from weft.session import checkpointed

# Columns of a sparse matrix given as triples.
ROW, COL, VAL = "row", "col", "val"
# Rows of a group, which one task compares with all others, and rows that it takes in one step.
GROUP_ROWS = 512
STEP_ROWS = 256
# Rows packed together to be passed by the groups.
PACKED_ROWS = 4_096
# Rows with more cells than this form groups of their own, as a group keeps a table of its columns.
WIDE_ROW = 2_000
# Pairs of rows that one task compares at most, as long as a group is compared with one pack of rows or more.
PAIRS_PER_TASK = 128_000_000
# Groups that a small table is divided into, so that all cores have some.
LEAST_GROUPS = 32
# Pairs of cells that are multiplied at once.
PRODUCTS_PER_STEP = 1_000_000
# Runs from this length on are summed up one by one, shorter ones side by side.
LONG_RUN = 32


def numbered(df: DataFrame, column: str, out: str) -> DataFrame:
    """``(column, out)``: the distinct values other than null, numbered from 0 in ascending order."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = df.select(column).where(F.col(column).isNotNull()).distinct().repartitionByRange(parts, column)
    values = checkpointed(values.withColumn("part", F.spark_partition_id()))
    earlier = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = values.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return checkpointed(values.withColumn("place", place).join(sizes, "part").select(column, (F.col("earlier") + F.col("place")).cast("int").alias(out)))


def numbered_rows(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The distinct ``cells(row, col)`` as ``(at, size, own, items)``, with the numbers of rows ``(row, at)`` and columns ``(col, item)``.

    ``items`` are the columns of row ``at``, ``size`` is how many it has, and ``own`` is
    the column that has the row's own name, -1 if there is none.
    """
    cells = checkpointed(cells.select(ROW, COL).distinct())
    rows, columns = numbered(cells, ROW, "at"), numbered(cells, COL, "item")
    lists = cells.join(columns, COL, "left").groupBy(ROW).agg(F.count(F.lit(1)).alias("size"), F.collect_list("item").alias("items"))
    named = rows.join(columns.select(F.col(COL).alias(ROW), F.col("item").alias("own")), ROW, "left")
    return checkpointed(lists.join(named, ROW).select("at", "size", F.coalesce("own", F.lit(-1)).alias("own"), "items")), rows, columns


def with_all_rows(rows: DataFrame, group_rows: int = GROUP_ROWS, parts: int = 1) -> DataFrame:
    """``(group, others)``: each group of ``rows`` beside all packed rows, these in ascending order within a task.

    ``rows`` has the columns ``at``, numbers from 0, ``size``, ``own`` and ``items``, and maybe
    ``name`` and ``values``.  The packed rows are in ``parts`` ranges, and a task takes one
    group past one of them.  They are read from where they are stored, so no copies are
    made for the groups.
    """
    row = F.struct("at", *[c for c in rows.columns if c != "at"])

    def packed(key: Column) -> DataFrame:
        return rows.groupBy(key.alias("block")).agg(F.array_sort(F.collect_list(row)).alias("rows"))

    group = F.when(F.col("size") > WIDE_ROW, -1 - F.col("at")).otherwise((F.col("at") / group_rows).cast("int"))
    n = max(1, rows.select(group).distinct().count())
    groups = checkpointed(packed(group).select(F.col("rows").alias("group")).repartition(n))
    others = packed((F.col("at") / PACKED_ROWS).cast("int")).repartitionByRange(parts, "block").sortWithinPartitions("block")
    return groups.crossJoin(checkpointed(others.select(F.col("rows").alias("others"))).hint("shuffle_replicate_nl"))


def all_pairs(rows: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``with_all_rows`` for results as many as the pairs: a task forms about ``pairs_per_task`` of them at most."""
    n = rows.count()
    group_rows = max(1, min(GROUP_ROWS, math.isqrt(pairs_per_task), n // LEAST_GROUPS))
    parts = min(-(-n * group_rows // pairs_per_task), -(-n // PACKED_ROWS))
    return with_all_rows(rows, group_rows, max(1, parts))


class Rows:
    """Packed rows as arrays; the cells of row ``i`` are ``items[starts[i]:starts[i] + lengths[i]]``.

    ``names`` and ``values``, one for each row and cell, are there only if they were packed.
    """

    def __init__(
        self, at: np.ndarray, size: np.ndarray, own: np.ndarray, items: np.ndarray, lengths: np.ndarray,
        names: pa.Array | None = None, values: np.ndarray | None = None,
    ):
        self.at, self.size, self.own, self.items, self.lengths, self.names, self.values = at, size, own, items, lengths, names, values
        self.starts = np.cumsum(lengths) - lengths

    @classmethod
    def unpacked(cls, rows: pa.ListScalar) -> Rows:
        held = dict(zip([field.name for field in rows.type.value_type], rows.values.flatten()))
        arrays = (held["at"], held["size"], held["own"], held["items"].flatten(), held["items"].value_lengths())
        values = held["values"].flatten().to_numpy(zero_copy_only=False) if "values" in held else None
        return cls(*(x.to_numpy(zero_copy_only=False) for x in arrays), held.get("name"), values)

    def steps(self, n: int) -> Iterator[Rows]:
        for i in range(0, len(self.at), n):
            part = slice(i, i + n)
            cells = slice(self.starts[i], self.starts[i] + self.lengths[part].sum())
            names, values = self.names and self.names[part], None if self.values is None else self.values[cells]
            yield Rows(self.at[part], self.size[part], self.own[part], self.items[cells], self.lengths[part], names, values)


def run_sums(values: np.ndarray, places: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each run of ``places``, the sum of those rows of ``values``; ``lengths`` are positive."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    sums = values[places[starts]]
    long = int(np.searchsorted(-lengths, -LONG_RUN, side="right"))
    for i in range(long):
        for start in range(starts[i] + 1, starts[i] + lengths[i], STEP_ROWS):
            sums[i] += values[places[start : min(start + STEP_ROWS, starts[i] + lengths[i])]].sum(axis=0, dtype=sums.dtype)
    for step in range(1, LONG_RUN):
        end = int(np.searchsorted(-lengths, -step, side="left"))
        if end <= long:
            break
        sums[long:end] += values[places[starts[long:end] + step]]
    ordered = np.empty_like(sums)
    ordered[order] = sums
    return ordered


class Group:
    """A group of rows, ready to be compared with others."""

    def __init__(self, rows: Rows, n_items: int):
        self.rows = rows
        columns, places = np.unique(rows.items, return_inverse=True)
        self.place = np.full(n_items, -1, dtype=np.int32)
        self.place[columns] = np.arange(len(columns))
        # No row shares more columns than it has; narrow numbers are summed up faster.
        self.holds = np.zeros((len(columns), len(rows.at)), dtype=np.min_scalar_type(rows.size.max()))
        self.holds[places, np.repeat(np.arange(len(rows.at)), rows.lengths)] = 1

    def overlaps(self, others: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``others`` share a column with the group; how many they share with each of its rows, and their Jaccard similarity."""
        places = self.place[others.items]
        known = places >= 0
        shared = np.bincount(np.repeat(np.arange(len(others.at)), others.lengths)[known], minlength=len(others.at))
        met = np.flatnonzero(shared)
        if not len(met):
            return met, np.empty((0, len(self.rows.at)), self.holds.dtype), np.empty((0, len(self.rows.at)))
        overlap = run_sums(self.holds, places[known], shared[met])
        similarity = np.add.outer(others.size[met].astype(np.float64), self.rows.size)
        similarity -= overlap
        np.divide(overlap, similarity, out=similarity)
        return met, overlap, similarity

    def similarities(self, others: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``others`` share a column with the group, and their Jaccard similarity to each of its rows, 0 to itself."""
        met, _, similarity = self.overlaps(others)
        _, x, y = np.intersect1d(others.at[met], self.rows.at, assume_unique=True, return_indices=True)
        similarity[x, y] = 0
        return met, similarity


def with_others(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Rows, Iterator[Rows]]]:
    """The rows of each group with the rows to compare them with, a few at a time."""
    pairs = ((batch["group"][i], batch["others"][i]) for batch in batches for i in range(batch.num_rows))
    for _, same in groupby(pairs, key=lambda pair: pair[0].values.field("at")[0].as_py()):
        first = next(same)
        steps = (step for _, others in chain([first], same) for step in Rows.unpacked(others).steps(STEP_ROWS))
        yield Rows.unpacked(first[0]), steps


def compared(batches: Iterator[pa.RecordBatch], n_items: int) -> Iterator[tuple[Group, Iterator[Rows]]]:
    """Each group, ready to be compared, with the rows to compare it with, a few at a time."""
    for rows, steps in with_others(batches):
        yield Group(rows, n_items), steps


def pair_lists(rows: Rows, others: Rows, row: np.ndarray, other: np.ndarray, **values: np.ndarray) -> pa.RecordBatch:
    """``(a, rs)``: each of ``rows`` with what it has in common with ``others``, given as pairs in ascending order of ``row``."""
    found = pa.StructArray.from_arrays([others.names.take(pa.array(other)), *map(pa.array, values.values())], ["b", *values])
    ends = np.searchsorted(row, np.arange(len(rows.at) + 1)).astype(np.int32)
    return pa.RecordBatch.from_arrays([rows.names, pa.ListArray.from_arrays(pa.array(ends), found)], ["a", "rs"])


def pairs_type(name: DataType, **values: str) -> StructType:
    """The type of what ``pair_lists`` makes of rows with names of type ``name``."""
    found = StructType().add("b", name)
    for value, kind in values.items():
        found = found.add(value, kind)
    return StructType().add("a", name).add("rs", ArrayType(found))


def listed(lists: DataFrame) -> DataFrame:
    """One row ``(a, b, ...)`` for each pair of ``pair_lists``."""
    return lists.select("a", F.explode("rs").alias("r")).select("a", "r.*")


def _products(batches: Iterator[pa.RecordBatch], n_items: int) -> Iterator[pa.RecordBatch]:
    for rows, steps in with_others(batches):
        width = len(rows.at)
        order = np.argsort(rows.items, kind="stable")
        holder, value = np.repeat(np.arange(width), rows.lengths)[order], rows.values[order]
        holders = np.bincount(rows.items, minlength=n_items)
        first = np.cumsum(holders) - holders
        for others in steps:
            sums = np.zeros(len(others.at) * width)
            meets = holders[others.items]
            until = np.cumsum(meets)
            start_of = np.repeat(np.arange(len(others.at)), others.lengths) * width
            cuts = np.searchsorted(until, np.arange(PRODUCTS_PER_STEP, until[-1] if len(until) else 0, PRODUCTS_PER_STEP))
            for cells in np.split(np.arange(len(meets)), cuts):
                n = meets[cells]
                at = np.arange(n.sum()) + np.repeat(first[others.items[cells]] - np.cumsum(n) + n, n)
                np.add.at(sums, np.repeat(start_of[cells], n) + holder[at], np.repeat(others.values[cells], n) * value[at])
            sums = sums.reshape(len(others.at), width).T
            row, other = np.nonzero(sums)
            yield pair_lists(rows, others, row, other, val=sums[row, other])


def row_products(m: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """``m @ m.T`` for ``m`` with values of type double: ``(row, col, val)`` for every two rows whose product isn't zero."""
    names, columns = numbered(m, ROW, "at"), numbered(m, COL, "item")
    cells = F.collect_list(F.struct("item", F.col(VAL).alias("value")))
    lists = m.where(F.col(VAL).isNotNull()).join(columns, COL).groupBy(ROW).agg(F.count(F.lit(1)).alias("size"), cells.alias("cells")).join(names, ROW)
    rows = checkpointed(lists.select("at", "size", F.lit(-1).alias("own"), F.col("cells.item").alias("items"), F.col(ROW).alias("name"), F.col("cells.value").alias("values")))
    n_items = columns.count()
    found = all_pairs(rows, pairs_per_task).mapInArrow(lambda batches: _products(batches, n_items), pairs_type(m.schema[ROW].dataType, val="double"))
    return listed(found).toDF(ROW, COL, VAL)


def best(row: np.ndarray, other: np.ndarray, value: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """``(row, other, value, rank)`` of the ``k`` highest values of each row, equal ones by ``other``."""
    order = np.lexsort((other, -value, row))
    row, other, value = row[order], other[order], value[order]
    rank = np.arange(1, len(row) + 1) - np.searchsorted(row, row)
    return tuple(x[rank <= k] for x in (row, other, value, rank))
