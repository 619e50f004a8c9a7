"""Temporary views for writing the loan-book queries in Spark SQL.

``register_tables`` exposes the input tables under their own names, read with
their declared schemas, so SQL written against ``loan`` and ``customers`` runs
as is; ``register_current_state`` adds ``latest_loans`` and
``customers_current``, the de-duplicated forms the analytics use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendspark.plans import book
from lendspark.schemas import INPUT_SCHEMAS
from lendspark.sources.tables import read_table


def register_tables(spark: SparkSession, data_dir: str,
                    names: tuple[str, ...] = tuple(INPUT_SCHEMAS)) -> list[str]:
    """Create or replace a temporary view per input table; returns the view names."""
    for name in names:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return list(names)


def register_current_state(spark: SparkSession, data_dir: str) -> list[str]:
    """Views ``latest_loans`` (latest rows per loan) and ``customers_current``."""
    book.latest_loans(read_table(spark, data_dir, "loan")).createOrReplaceTempView(
        "latest_loans")
    book.customers_current(read_table(spark, data_dir, "customers")).createOrReplaceTempView(
        "customers_current")
    return ["latest_loans", "customers_current"]
