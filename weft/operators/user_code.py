"""Running user-supplied Python code on rows, vectorized through Arrow.

``apply_scalar`` wraps a function of pandas Series (one per input column) as a
pandas UDF: it may return a Series (one value), a DataFrame (several values,
as a struct) or a boolean Series used to keep or drop rows.  ``apply_rows``
runs a function from one row's values to an iterable of output rows over Arrow
batches with ``mapInPandas``.  Column expressions remain the fast path; these
exist for logic that expressions cannot state.
"""

from __future__ import annotations

import sys

from typing import Callable, Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, StructType

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scalar_udf(fn: Callable[..., pd.Series | pd.DataFrame], return_type: DataType | str) -> Callable[..., Column]:
    """A vectorized user function: pandas Series in, Series (or DataFrame for a struct) out."""
    return F.pandas_udf(fn, return_type)


def apply_scalar(df: DataFrame, fn, return_type: DataType | str, inputs: list[str], out: str) -> DataFrame:
    """Add ``out`` computed by ``fn`` over the ``inputs`` columns; struct results are expanded as ``out.*``."""
    udf = scalar_udf(fn, return_type)
    return df.withColumn(out, udf(*[F.col(c) for c in inputs]))


def keep_where(df: DataFrame, fn, inputs: list[str]) -> DataFrame:
    """Keep the rows for which ``fn`` (Series in, boolean Series out) returns True."""
    udf = scalar_udf(fn, BooleanType())
    return df.where(udf(*[F.col(c) for c in inputs]))


def apply_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Turn each row into zero or more rows with ``fn(row_dict) -> iterable of tuples``.

    Rows travel to Python in Arrow batches; the output is built per batch.
    """
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            produced = [tuple(t) for rec in batch.to_dict("records") for t in fn(rec)]
            yield pd.DataFrame(produced, columns=names)

    return df.mapInPandas(run, out_schema)
