"""What the loan book will still pay, what defaults bring back, and how long loans last."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.parsing import CHARGED_OFF, parse_number, term_months
from lendspark.plans.book import latest_loans

SMALLEST_BALANCE = 0.01
_AMOUNTS = ("interest", "principal", "closing_balance")


def scheduled_loans(loan: DataFrame) -> DataFrame:
    """Current loans with their payment terms, and the reason why a loan can't be projected (else null)."""
    terms = latest_loans(loan, "loan_id", "loan_status", "out_prncp", "int_rate", "term", "installment").where(
        F.col("loan_status") == "Current").select(
        "loan_id", parse_number("out_prncp").alias("balance"), (parse_number("int_rate") / 1200).alias("rate"),
        term_months("term").alias("term"), F.nanvl("installment", F.lit(None).cast("double")).alias("installment"))
    reason = F.coalesce(*[F.when(F.col(c).isNull(), f"no {c}") for c in ("balance", "rate", "term", "installment")],
                        F.when(F.col("balance") <= 0, "nothing outstanding"),
                        F.when(F.col("rate") < 0, "negative rate"), F.when(F.col("term") < 1, "no months scheduled"),
                        F.when(F.col("installment") <= F.col("balance") * F.col("rate"),
                               "installment does not cover the interest"))
    return terms.withColumn("reason", reason)


def _monthly_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pay down all loans of a batch month by month; one row per month with their sums."""
    for batch in batches:
        balance, rate, term, installment = (
            batch.column(c).to_numpy(zero_copy_only=False) for c in ("balance", "rate", "term", "installment"))
        sums, month = [], 0
        while len(balance):
            month += 1
            interest = balance * rate
            principal = installment - interest
            last = (month >= term) | (balance - principal < SMALLEST_BALANCE)
            principal = np.where(last, balance, principal)
            left = np.where(last, 0.0, balance - principal)
            sums.append((month, len(balance), interest.sum(), principal.sum(), left.sum()))
            balance, rate, term, installment = left[~last], rate[~last], term[~last], installment[~last]
        if sums:
            months, counts, *amounts = zip(*sums, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(months, pa.int32()), pa.array(counts, pa.int64()), *(pa.array(a, pa.float64()) for a in amounts)],
                names=["month_number", "loan_count", *_AMOUNTS])


def cashflow_projection(scheduled: DataFrame) -> DataFrame:
    """Interest, principal and remaining balance of the loans without a ``reason``, for every month ahead.

    Each month a loan pays interest on its balance and the rest of its installment
    as principal; in the last month of its term, or when less than a cent would
    remain, it pays off the whole balance.  Tasks add up their loans per month, so
    no row per loan and month is ever made.
    """
    monthly = scheduled.where(F.col("reason").isNull()).select("balance", "rate", "term", "installment").mapInArrow(
        _monthly_sums, "month_number int, loan_count long, interest double, principal double, closing_balance double")
    return monthly.groupBy("month_number").agg(
        F.sum("loan_count").alias("loan_count"), *[F.sum(c).alias(c) for c in _AMOUNTS])


def _months_between(start: str, end: str) -> Column:
    """Calendar months from one date's month to another's; days don't count."""
    return (12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)).cast("int")


def recovery_curve(loan: DataFrame, recoveries: DataFrame) -> DataFrame:
    """Share of the money lost on charged-off loans that is collected, by grade and months since the last payment.

    Rows that repeat a ``recovery_id`` are copies.  Reversals are negative amounts
    and count.  The rate divides by what all of a grade's charged-off loans left
    unpaid, with or without recoveries.
    """
    loss = F.col("funded") - F.col("total_pymnt")
    lost = latest_loans(loan, "loan_id", "grade", "loan_status", "last_pymnt_d", "funded_amnt", "total_pymnt").where(
        (F.col("loan_status") == CHARGED_OFF) & F.col("last_pymnt_d").isNotNull()).withColumn(
        "funded", parse_number("funded_amnt")).withColumn("unpaid", F.when(loss < 0, 0.0).otherwise(loss))
    unpaid = lost.groupBy(F.col("grade").alias("lost_grade")).agg(F.sum("unpaid").alias("unpaid"))
    paid = recoveries.where(F.col("recovered_on").isNotNull()).dropDuplicates(["recovery_id"]).select(
        "loan_id", "recovered_on", F.coalesce(parse_number("amount"), F.lit(0.0)).alias("amount"))
    monthly = lost.select("loan_id", "grade", "last_pymnt_d").join(paid, "loan_id").groupBy(
        "grade", _months_between("last_pymnt_d", "recovered_on").alias("months_since")).agg(
        F.sum("amount").alias("recovered"))
    # From here on there is one row per grade and month.
    so_far = Window.partitionBy("grade").orderBy("months_since")
    return (monthly.withColumn("cumulative_recovered", F.sum("recovered").over(so_far))
            .join(unpaid, F.col("grade").eqNullSafe(F.col("lost_grade")))
            .select("grade", "months_since", "recovered", "cumulative_recovered",
                    F.try_divide("cumulative_recovered", "unpaid").alias("recovery_rate")))


def time_to_charge_off(loan: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per grade: the share of loans not charged off by each month since issue.

    A loan is observed from its issue month to that of its last payment.  Loans
    that were not charged off leave observation then, without counting as survivors
    of later months.
    """
    months = F.greatest(_months_between("issue_d", "last_pymnt_d"), F.lit(0)).alias("months_on_book")
    ended = latest_loans(loan, "grade", "loan_status", "issue_d", "last_pymnt_d").where(
        F.col("issue_d").isNotNull() & F.col("last_pymnt_d").isNotNull()).groupBy("grade", months).agg(
        F.count("*").alias("ended"), F.count_if(F.col("loan_status") == CHARGED_OFF).alias("charged_off"))
    # From here on there is one row per grade and month.
    in_grade = Window.partitionBy("grade")
    later = in_grade.orderBy(F.desc("months_on_book"))
    rows = ended.withColumn("at_risk", F.sum("ended").over(later)).where(F.col("charged_off") > 0)
    survival = F.product(1 - F.col("charged_off") / F.col("at_risk")).over(in_grade.orderBy("months_on_book"))
    return rows.select("grade", "months_on_book", "at_risk", "charged_off", survival.alias("survival"))
