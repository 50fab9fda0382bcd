"""Approximate aggregates with bounded memory per group: distinct counts by HyperLogLog++."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, keys: list[str], value: Column | str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct count of ``value`` per key (relative standard deviation ``rsd``)."""
    v = F.col(value) if isinstance(value, str) else value
    return df.groupBy(*keys).agg(F.approx_count_distinct(v, rsd).cast("double").alias(out))
