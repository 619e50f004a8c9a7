"""Writers for report tables and the retrieval CSV, and schema conformance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select exactly ``schema``'s columns, in order, cast to its types.

    Columns the frame lacks become typed nulls, the default of a nullable
    record field; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_report(df: DataFrame, out_dir: str, tag: str, schema: T.StructType | None = None,
                 fmt: str = "parquet") -> str:
    """Write one report under ``<out_dir>/<tag>``, replacing any earlier output.

    An empty report still writes a readable, empty table with its full schema.
    """
    if schema is not None:
        df = conform(df, schema)
    path = os.path.join(out_dir, tag)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def write_csv(df: DataFrame, path: str, columns: list[str]) -> str:
    """Write ``columns`` of ``df`` as CSV part files with a header, replacing earlier output.

    Each task writes its own part, so no single task receives the whole table.
    """
    (df.select(*columns).write.mode("overwrite")
       .option("header", True).option("escape", '"').csv(path))
    return path
