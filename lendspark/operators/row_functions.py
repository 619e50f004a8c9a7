"""Running a caller's own Python logic over a table, batch-wise.

Built-in column expressions are always preferred; these helpers are for
logic that only exists as Python code.  Rows reach the tasks in Arrow
batches.  ``map_rows`` and ``filter_rows`` then call a function once per row;
``map_batches`` and ``filter_batches`` hand it the whole batch, which is much
faster where the logic works on columns.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_batches(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to every batch of rows; it may return any number of rows with the columns of ``schema``."""
    return df.mapInPandas(lambda batches: map(fn, batches), schema)


def filter_batches(df: DataFrame, predicate: Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Keep the rows for which ``predicate``, given a whole batch, has true at their place."""
    cols = df.columns

    @F.pandas_udf(T.BooleanType())
    def keep(*series: pd.Series) -> pd.Series:
        return predicate(pd.concat(series, axis=1, keys=cols))

    return df.where(keep(*[F.col(c) for c in cols]))


def map_rows(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str
             ) -> DataFrame:
    """Apply ``fn`` (row dict to row dict) to every row; the result has ``schema``."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.fieldNames()

    def run(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [fn(rec) for rec in batch.to_dict("records")]
        return pd.DataFrame([[r.get(n) for n in names] for r in rows], columns=names)

    return map_batches(df, run, out_schema)


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool]) -> DataFrame:
    """Keep the rows for which ``predicate`` (row dict to bool) is true."""
    return filter_batches(df, lambda batch: pd.Series([bool(predicate(rec)) for rec in batch.to_dict("records")]))
