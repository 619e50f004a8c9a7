"""Past states of the loan book: borrowers as they stood, and changes between two dates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.parsing import parse_number
from lendspark.schemas import CUSTOMER_ATTRIBUTES


def loans_with_borrower_as_of(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Every loan row with its borrower's attributes as they stood when the loan was loaded.

    A borrower's rows of one ``updated_at`` hold until the next one.  The loan table
    is joined on ``customer_id`` within that time, so it is never grouped or sorted by
    borrower as a whole, and adaptive execution can split a borrower who holds a
    large share of all loans.  Exact copies of a customer row count once, distinct
    rows of the same time each give a row, and a loan without a known borrower
    stays, with nulls.
    """
    versions = customers.groupBy("customer_id", F.col("updated_at").alias("known_since")).agg(
        F.collect_set(F.struct(*CUSTOMER_ATTRIBUTES)).alias("borrowers"))
    replaced = F.lead("known_since").over(Window.partitionBy("customer_id").orderBy("known_since"))
    known = versions.withColumn("known_until", replaced).alias("known")
    loans = loan.select("loan_id", "customer_id", "loaded_at")
    at_load = ((F.col("known.customer_id") == loans["customer_id"]) & (F.col("known_since") <= loans["loaded_at"])
               & (F.col("known_until").isNull() | (F.col("known_until") > loans["loaded_at"])))
    return loans.join(known, at_load, "left").select(
        loans["loan_id"], loans["customer_id"], loans["loaded_at"], F.explode_outer("borrowers").alias("borrower"),
        "known_since").select("loan_id", "customer_id", "loaded_at", "borrower.*", "known_since")


def watchlist_changes(loan: DataFrame, customers: DataFrame, before: datetime, after: datetime,
                      dti_limit: float = 25.0, utilization_limit: float = 75.0) -> DataFrame:
    """Which customers entered, left or stayed on the watchlist between two dates.

    The book at a date holds each loan's latest rows loaded before it.  A customer is
    listed when a current loan of theirs exceeds a limit.  Both states come from one
    pass: each loan row is marked with the dates at which it was the latest, then
    loans are reduced per customer.  Returns one row per customer listed at either
    date, with their outstanding principal at both.
    """
    columns = ["customer_id", "loan_status", "out_prncp", "dti", "revol_util"]
    # The hash tells distinct rows apart that agree in these columns; it skips nulls, so their places are hashed too.
    whole = F.xxhash64(*loan.columns, *[F.isnull(c) for c in loan.columns]).alias("whole")
    loaded = loan.where(F.col("loaded_at") < F.lit(after))
    early = F.col("loaded_at") < F.lit(before)
    latest = loaded.groupBy("loan_id").agg(F.max(F.when(early, F.col("loaded_at"))).alias("latest_before"),
                                           F.max("loaded_at").alias("latest_after"))
    held = loaded.select("loan_id", "loaded_at", *columns, whole).distinct().join(latest, "loan_id").where(
        (F.col("loan_status") == "Current") & F.col("customer_id").isNotNull())

    def figures(date: str) -> list[Column]:
        in_book = F.col("loaded_at") == F.col(f"latest_{date}")
        over = [F.max(F.coalesce(in_book & (parse_number(c) > limit), F.lit(False)))
                for c, limit in (("dti", dti_limit), ("revol_util", utilization_limit))]
        return [F.sum(F.when(in_book, parse_number("out_prncp"))).alias(f"outstanding_{date}"),
                (over[0] | over[1]).alias(f"listed_{date}")]

    per_customer = held.groupBy("customer_id").agg(*figures("before"), *figures("after"))
    change = (F.when(F.col("listed_before") & F.col("listed_after"), "stayed")
              .when(F.col("listed_after"), "entered").when(F.col("listed_before"), "left"))
    return (per_customer.withColumn("change", change).where(F.col("change").isNotNull())
            .join(customers.select("customer_id"), "customer_id", "left_semi")
            .select("customer_id", "change", "outstanding_before", "outstanding_after"))


def monthly_book_movements(loan: DataFrame) -> DataFrame:
    """How the book's balance moved in each month that loaded a row: new loans, and changes of known ones.

    The book at a month's end holds each loan's latest rows loaded up to then.  Each
    loan is reduced to one balance per month that loaded it, and only differences
    between these are added up, so the book is never built anew for every month.
    """
    whole = F.xxhash64(*loan.columns, *[F.isnull(c) for c in loan.columns]).alias("whole")
    states = loan.select("loan_id", "loaded_at", "out_prncp", whole).distinct().groupBy("loan_id", "loaded_at").agg(
        F.sum(F.coalesce(parse_number("out_prncp"), F.lit(0.0))).alias("balance"))
    month = F.date_format("loaded_at", "yyyy-MM").alias("month")
    ends = states.groupBy("loan_id", month).agg(F.max_by("balance", "loaded_at").alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("loan_id").orderBy("month"))
    moved = ends.withColumn("before", before).groupBy("month").agg(
        F.count_if(F.col("before").isNull()).alias("new_loans"),
        F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("balance"))), F.lit(0.0)).alias("new_balance"),
        F.coalesce(F.sum(F.col("balance") - F.col("before")), F.lit(0.0)).alias("changed_balance"))
    # From here on there is one row per month.
    closing = F.sum(F.col("new_balance") + F.col("changed_balance")).over(Window.orderBy("month"))
    months = moved.withColumn("closing_balance", closing).withColumn(
        "opening_balance", F.lag("closing_balance", 1, 0.0).over(Window.orderBy("month")))
    return months.select("month", *[c if c == "new_loans" else F.round(c, 2).alias(c) for c in (
        "opening_balance", "new_loans", "new_balance", "changed_balance", "closing_balance")])
