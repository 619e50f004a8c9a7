"""Each customer's exposure after every month that changed it, refreshed from newly loaded loans only."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.functions.parsing import ACTIVE_STATUSES, parse_number
from lendspark.sources import fs

BOOK_SCHEMA = "loan_id long, customer_id string, amount double, since int, until int"
HISTORY_SCHEMA = "customer_id string, month string, loan_count long, total_outstanding double"
MONTHS_AT_ONCE = 24
"""How many months of a backlog one pass works out.  A nightly or monthly run has a single open month."""

LOANS_IN_TASK = 50_000
"""About how many loans a task counts, each in up to ``MONTHS_AT_ONCE`` months."""


def _month_number(ts: str):
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_start(number: int):
    return F.lit(f"{number // 12:04d}-{number % 12 + 1:02d}-01").cast("timestamp")


def _finished(spark: SparkSession, root: str) -> list[int]:
    """The last months of all finished passes, oldest first."""
    return sorted(int(name.split(".")[0]) for name in fs.list_names(spark, os.path.join(root, "_commits"))
                  if name.endswith(".json"))


def _book(held: DataFrame, arrived: DataFrame, first: int) -> DataFrame:
    """Active loans of the months from ``first`` on, each with the months ``since`` and ``until`` which it counts.

    ``held`` are the loans active before; ``arrived`` are the rows loaded since.
    ``until`` is the month that replaces the row, or null.
    """
    whole = F.xxhash64(*arrived.columns, *[F.isnull(c) for c in arrived.columns]).alias("whole")
    active = F.coalesce(F.col("loan_status").isin(*ACTIVE_STATUSES), F.lit(False)).alias("active")
    rows = arrived.select("loan_id", "loaded_at", "customer_id", active, parse_number("out_prncp").alias("amount"),
                          whole).distinct()
    # One row per loan and month, so no task sees all versions of a loan that is sent again and again.
    replaced = F.lead("since").over(Window.partitionBy("loan_id").orderBy("since"))
    latest = rows.groupBy("loan_id", _month_number("loaded_at").alias("since")).agg(
        F.max("loaded_at").alias("loaded_at")).withColumn("until", replaced)
    fresh = rows.join(latest, ["loan_id", "loaded_at"]).where("active AND customer_id IS NOT NULL")
    changed = latest.groupBy("loan_id").agg(F.min("since").alias("until"))
    kept = held.drop("since", "until").withColumn("since", F.lit(first - 1)).join(changed, "loan_id", "left")
    columns = ["loan_id", "customer_id", "amount", "since", "until"]
    return kept.select(*columns).unionByName(fresh.select(*columns))


def _changes(book: DataFrame, first: int, last: int) -> DataFrame:
    """One row per customer and month in which their loan count or outstanding principal (in cents) changed.

    A loan adds to each month that it counts in, and marks the month that replaces it,
    where it no longer counts.  These sums begin in the map tasks, so a customer with very
    many loans costs no task more than others.  Each map task gets a bounded number of loans,
    as a small file may hold very many.  Months without a changed loan give no row.
    """
    months = F.explode(F.sequence("since", F.coalesce("until", F.lit(last)))).alias("number")
    tasks = max(1, math.ceil(book.count() / LOANS_IN_TASK))
    counts = F.col("until").isNull() | (F.col("number") < F.col("until"))
    totals = book.repartition(tasks, "loan_id").select("customer_id", "amount", "since", "until", months).groupBy("customer_id", "number").agg(
        F.count_if(counts).alias("loan_count"), F.sum(F.when(counts, F.col("amount"))).alias("total_outstanding"),
        F.max((F.col("number") == F.col("since")) | ~counts).alias("moved"))
    order = Window.partitionBy("customer_id").orderBy("number")
    before = totals.withColumns({"count_before": F.lag("loan_count", 1, 0).over(order),
                                 "total_before": F.lag("total_outstanding").over(order)})
    same = (F.col("loan_count") == F.col("count_before")) & F.round("total_outstanding", 2).eqNullSafe(
        F.round("total_before", 2))
    month = F.format_string("%04d-%02d", F.floor(F.col("number") / 12), F.col("number") % 12 + 1)
    return before.where((F.col("number") >= first) & F.col("moved") & ~same).select(
        "customer_id", month.alias("month"), "loan_count", "total_outstanding")


def refresh_exposure_history(loan: DataFrame, root: str, months_at_once: int = MONTHS_AT_ONCE) -> DataFrame:
    """Add the months loaded since the last refresh to the exposure history in ``root``, and return all of it.

    After each month a customer has the active loans among the latest rows of every
    loan loaded so far.  A customer gets a row for a month that changed their number of
    active loans or their outstanding principal; without active loans these are 0 and
    null.  Rows without customer id or load time count for nobody.

    Between refreshes only the active loans are kept, so a refresh reads these and the
    new months.  Each pass writes its months and its loans, then a commit record.  A
    stopped refresh goes on at the first month without one, and finished months never
    change, also when rows with an old load time turn up later.
    """
    spark = loan.sparkSession
    done = _finished(spark, root)
    new = loan.where(F.col("loaded_at") >= _month_start(done[-1] + 1)) if done else loan
    # One value per calendar month.
    open_months = sorted(r[0] for r in new.select(_month_number("loaded_at")).distinct().collect() if r[0] is not None)
    for start in range(0, len(open_months), months_at_once):
        first, last = open_months[start], open_months[start:start + months_at_once][-1]
        held = (spark.read.schema(BOOK_SCHEMA).parquet(os.path.join(root, "loans", str(done[-1]))).where("until IS NULL")
                if done else spark.createDataFrame([], BOOK_SCHEMA))
        arrived = loan.where((F.col("loaded_at") >= _month_start(first)) & (F.col("loaded_at") < _month_start(last + 1)))
        path = os.path.join(root, "loans", str(last))
        _book(held, arrived, first).write.mode("overwrite").parquet(path)
        changes = _changes(spark.read.schema(BOOK_SCHEMA).parquet(path), first, last)
        changes.write.mode("overwrite").partitionBy("month").parquet(os.path.join(root, "history", f"through={last}"))
        fs.write_new_file(spark, os.path.join(root, "_commits", f"{last}.json"), json.dumps({"first": first, "last": last}))
        done.append(last)
    return read_exposure_history(spark, root)


def read_exposure_history(spark: SparkSession, root: str) -> DataFrame:
    """The history of all finished months: customer_id, month, loan_count, total_outstanding."""
    paths = [os.path.join(root, "history", f"through={last}") for last in _finished(spark, root)]
    if not paths:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    rows = spark.read.schema(HISTORY_SCHEMA).option("basePath", os.path.join(root, "history")).parquet(*paths)
    return rows.select("customer_id", "month", "loan_count", "total_outstanding")
