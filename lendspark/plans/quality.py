"""Load checks on the raw loan and customer tables.

These run on every row as loaded, repeats included.  Wide checks unpivot the
checked columns into ``(column_name, value)`` rows so one grouped aggregate
covers all columns at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.parsing import NUMBER_PATTERN, strip_text
from lendspark.operators.dedup import duplicate_groups
from lendspark.schemas import NUMERIC_TEXT_COLUMNS

CATEGORY_COLUMNS = ["grade", "sub_grade", "term", "emp_length", "home_ownership",
                    "verification_status", "loan_status", "purpose"]


def column_profile(loan: DataFrame) -> DataFrame:
    """Per loan column: rows, nulls, blank strings and distinct non-null values.

    A blank string is empty once outer Unicode white space is removed.  Rows,
    nulls and blanks come from one plain aggregate; only the distinct values are
    counted over unpivoted cells.  An empty table gives zeros for every column.
    """
    fields = loan.schema.fields
    names = [f.name for f in fields]
    blank = {f.name: strip_text(f.name) == "" if isinstance(f.dataType, T.StringType) else F.lit(False)
             for f in fields}
    totals = loan.agg(*[F.struct(
        F.lit(n).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(n).isNull()).alias("null_count"), F.count_if(blank[n]).alias("blank_count")).alias(n)
        for n in names]).select(F.inline(F.array(*names)))
    cells = loan.select(*[F.col(n).cast("string").alias(n) for n in names]).unpivot(
        [], names, "column_name", "value").where("value IS NOT NULL").distinct()
    distinct = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return totals.join(distinct, "column_name", "left").select(
        "column_name", "row_count", "null_count", "blank_count",
        F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"))


def category_values(loan: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Row count of every stored value (null included) of the categorical columns."""
    long = loan.select(*columns).unpivot([], columns, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def malformed_numbers(loan: DataFrame, columns: list[str] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Every non-null numeric text value that is not plain decimal text, one row per cell."""
    long = loan.select("loan_id", "loaded_at", *columns).unpivot(
        ["loan_id", "loaded_at"], columns, "column_name", "raw_value")
    return long.where(F.col("raw_value").isNotNull()
                      & ~F.col("raw_value").rlike(NUMBER_PATTERN))


def orphan_loans(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan rows whose customer_id is null or matches no customer row exactly."""
    known = customers.select("customer_id").distinct().withColumn("__known", F.lit(True))
    probed = loan.select("loan_id", "customer_id", "loaded_at").join(known, "customer_id", "left")
    orphans = probed.where(F.col("__known").isNull())
    return orphans.select("loan_id", "customer_id", "loaded_at",
                          F.when(F.col("customer_id").isNull(), "null customer")
                          .otherwise("unknown customer").alias("reason"))


def customers_without_loans(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids that no loan row references, with their number of customer rows."""
    borrowers = loan.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    per_id = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    return per_id.join(borrowers, "customer_id", "left_anti")


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Customer ids on two or more rows, with distinct versions and their time span."""
    return duplicate_groups(customers, "customer_id", "updated_at", "updated_at")


def duplicate_loans(loan: DataFrame) -> DataFrame:
    """Loan ids loaded two or more times, with distinct versions and their time span."""
    return duplicate_groups(loan, "loan_id", "loaded_at", "loaded_at")


def utc_date(ts_col: str, session_time_zone: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts_col), session_time_zone))


def late_arrivals(loan: DataFrame, days: int = 90) -> DataFrame:
    """Loan rows loaded more than ``days`` days after their issue date."""
    tz = loan.sparkSession.conf.get("spark.sql.session.timeZone")
    late = F.datediff(utc_date("loaded_at", tz), F.col("issue_d"))
    return (loan.where(F.col("issue_d").isNotNull())
                .select("loan_id", "issue_d", "loaded_at", late.cast("int").alias("days_late"))
                .where(F.col("days_late") > days))
