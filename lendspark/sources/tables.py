"""Readers for the loan book's input tables.

Each table is read with its declared schema, so a missing or retyped column
fails when the plan is built, not halfway through a job, and Parquet column
pruning and filter pushdown apply to every query built on top.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import checked_number_text
from lendspark.schemas import INPUT_SCHEMAS, NUMERIC_TEXT_COLUMNS

CATALOG = "catalog:"
"""A data folder may also be given as this prefix and a schema of the session's catalog."""


def catalog_table(data_dir: str, name: str) -> str | None:
    """The catalog name of a table, or null if ``data_dir`` is a folder."""
    return f"{data_dir.removeprefix(CATALOG)}.{name}" if data_dir.startswith(CATALOG) else None


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or a catalog table, with the declared schema of ``name``."""
    schema = INPUT_SCHEMAS.get(name)
    if table := catalog_table(data_dir, name):
        rows = spark.table(table)
        return rows if schema is None else rows.select(*[F.col(f.name).cast(f.dataType) for f in schema])
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan")


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customers")


def scan_tables(spark: SparkSession, data_dir: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Both fact and dimension tables of the loan book: ``(loan, customers)``.

    When ``strict``, a query fails if a numeric text column that it uses holds
    anything but plain decimal text; otherwise such a value reads as null.
    """
    loan = read_loan(spark, data_dir)
    if strict:
        loan = loan.withColumns({c: checked_number_text(c) for c in NUMERIC_TEXT_COLUMNS})
    return loan, read_customers(spark, data_dir)


def query_source(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Use the result of a SQL query as a source.

    Tables are passed as keyword DataFrames and referenced in braces, e.g.
    ``query_source(spark, "SELECT * FROM {loan} WHERE grade = 'A'", loan=df)``.
    """
    return spark.sql(sql, **tables)
