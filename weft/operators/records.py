"""Choosing one record per key among repeated deliveries, and merging batches.

Both directions are plain aggregates of ``min(struct(...))`` (see
``relational.first_per_key``): they combine map-side, so a key that holds a third
of all rows never has to be sorted in a single task, and they are associative,
so merging batches one by one or all at once gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.scalar import micros_since_epoch
from weft.operators.relational import first_per_key


def latest_per_key(df: DataFrame, keys: list[str], time_col: str, tie_break: list[str]) -> DataFrame:
    """One row per key: latest ``time_col``; ties go to the least ``tie_break`` values, nulls first."""
    order: list[Column] = [-micros_since_epoch(time_col)] + [F.col(c) for c in tie_break]
    return first_per_key(df, keys, order, [c for c in df.columns if c not in keys]).select(*df.columns)


def earliest_per_key(df: DataFrame, keys: list[str], time_col: str, tie_break: list[str]) -> DataFrame:
    """One row per key: earliest ``time_col``; ties go to the least ``tie_break`` values, nulls first."""
    order: list[Column] = [F.col(time_col)] + [F.col(c) for c in tie_break]
    return first_per_key(df, keys, order, [c for c in df.columns if c not in keys]).select(*df.columns)


def upsert(target: DataFrame | None, batch: DataFrame, keys: list[str], time_col: str, tie_break: list[str]) -> DataFrame:
    """Merge ``batch`` into ``target`` by key: the latest delivery wins.

    Applying it again with the same batch changes nothing, and the result does
    not depend on how deliveries are split into batches.
    """
    rows = batch if target is None else target.unionByName(batch)
    return latest_per_key(rows, keys, time_col, tie_break)
