"""Loan-book analytics over the latest state of every loan.

A loan can be loaded several times (exact double loads and re-sent versions),
so these reports first reduce the table to each loan's latest rows
(``latest_loans``), and the customer dimension to each customer's latest rows
(``customers_current``).  Everything after that is grouped aggregation with
map-side combining, so heavy groups (one borrower, one employer, one grade)
are reduced in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.parsing import (ACTIVE_STATUSES, CHARGED_OFF, FINISHED_STATUSES,
                                         UNICODE_SPACE, issue_month, parse_integer,
                                         parse_number, strip_text)
from lendspark.operators.dedup import latest_rows
from lendspark.operators.ranking import top_k


def latest_loans(loan: DataFrame, *columns: str) -> DataFrame:
    """Per loan_id, the distinct rows with the latest ``loaded_at``; all columns or those named."""
    return latest_rows(loan, "loan_id", "loaded_at", columns)


def customers_current(customers: DataFrame, *columns: str) -> DataFrame:
    """Per customer_id, the distinct rows with the latest ``updated_at``; all columns or those named."""
    return latest_rows(customers, "customer_id", "updated_at", columns)


def _is_charged_off():
    """1 for a charged-off loan, else 0 (also for a null status)."""
    return F.when(F.col("loan_status") == CHARGED_OFF, 1).otherwise(0)


def portfolio_by_grade(loan: DataFrame) -> DataFrame:
    """Loans, amount, mean rate and outstanding principal per grade."""
    return latest_loans(loan, "grade", "loan_amnt", "int_rate", "out_prncp").groupBy("grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("loan_amnt")).alias("total_loan_amnt"),
        F.avg(parse_number("int_rate")).alias("avg_int_rate"),
        F.sum(parse_number("out_prncp")).alias("total_outstanding"))


def charge_off_rate_by_sub_grade(loan: DataFrame) -> DataFrame:
    """Share of finished loans (fully paid or charged off) that were charged off, per sub-grade."""
    finished = latest_loans(loan, "sub_grade", "loan_status").where(
        F.col("loan_status").isin(*FINISHED_STATUSES))
    grouped = finished.groupBy("sub_grade").agg(
        F.count(F.lit(1)).alias("finished_count"),
        F.sum(_is_charged_off()).cast("long").alias("charged_off_count"))
    return grouped.withColumn("charge_off_rate",
                              F.try_divide(F.col("charged_off_count"), F.col("finished_count")))


def vintage_charge_off(loan: DataFrame) -> DataFrame:
    """Loans issued and charged off per issue month and grade."""
    dated = latest_loans(loan, "issue_d", "grade", "loan_status").where(F.col("issue_d").isNotNull())
    grouped = dated.groupBy(issue_month("issue_d").alias("issue_month"), "grade").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(_is_charged_off()).cast("long").alias("charged_off_count"))
    return grouped.withColumn("charge_off_rate",
                              F.try_divide(F.col("charged_off_count"), F.col("loan_count")))


def monthly_issuance(loan: DataFrame) -> DataFrame:
    """Loans, amount and distinct borrowers per issue month."""
    dated = latest_loans(loan, "issue_d", "loan_amnt", "customer_id").where(F.col("issue_d").isNotNull())
    return dated.groupBy(issue_month("issue_d").alias("issue_month")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("loan_amnt")).alias("total_loan_amnt"),
        F.countDistinct("customer_id").alias("distinct_customers"))


def _active_latest(loan: DataFrame, *columns: str) -> DataFrame:
    return latest_loans(loan, "loan_status", *columns).where(F.col("loan_status").isin(*ACTIVE_STATUSES))


def _active_with_customers(loan: DataFrame, customers: DataFrame, trait: str) -> DataFrame:
    """Active loans with one column of their customers."""
    return _active_latest(loan, "customer_id", "out_prncp", "int_rate").join(
        customers_current(customers, "customer_id", trait), "customer_id")


def exposure_by_state(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Active outstanding principal and borrowers per customer state (trimmed, upper case)."""
    joined = _active_with_customers(loan, customers, "state")
    return joined.groupBy(F.upper(F.trim("state")).alias("state")).agg(
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("out_prncp")).alias("total_outstanding"))


def zip3(c) -> F.Column:
    """First three characters of a ZIP code when they are all digits, else null."""
    prefix = F.substring(F.col(c), 1, 3)
    return F.when(prefix.rlike(r"^[0-9]{3}$"), prefix)


def zip3_exposure(loan: DataFrame) -> DataFrame:
    """Active outstanding principal per three-digit ZIP prefix and its share of the total.

    There are at most 1,001 prefixes (including null), so the total is a window
    over the grouped rows, never over loans.
    """
    grouped = _active_latest(loan, "zip_code", "out_prncp").groupBy(zip3("zip_code").alias("zip3")).agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("out_prncp")).alias("total_outstanding"))
    total = F.sum("total_outstanding").over(Window.partitionBy(F.lit(1)))
    return grouped.withColumn("share", F.try_divide(F.col("total_outstanding"), total))


def segment_exposure(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Borrowers, loans, outstanding principal and mean rate per customer segment."""
    joined = _active_with_customers(loan, customers, "customer_segment")
    return joined.groupBy("customer_segment").agg(
        F.countDistinct("customer_id").alias("customer_count"),
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("out_prncp")).alias("total_outstanding"),
        F.avg(parse_number("int_rate")).alias("avg_int_rate"))


def top_customers_by_outstanding(loan: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` borrowers with the largest active outstanding principal."""
    per_customer = (_active_latest(loan, "customer_id", "out_prncp").where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("loan_count"),
                        F.sum(parse_number("out_prncp")).alias("total_outstanding")))
    ranked = top_k(per_customer, k, [F.col("total_outstanding").desc_nulls_last(),
                                     F.col("customer_id").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "customer_id", "loan_count",
                         "total_outstanding")


def purpose_mix(loan: DataFrame) -> DataFrame:
    """Loans, amount and charge-offs per stated purpose."""
    return latest_loans(loan, "purpose", "loan_amnt", "loan_status").groupBy("purpose").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(parse_number("loan_amnt")).alias("total_loan_amnt"),
        F.sum(_is_charged_off()).cast("long").alias("charged_off_count"))


def dti_band(c) -> F.Column:
    """Debt-to-income band: lower bound included, upper excluded; null is 'unknown'."""
    d = parse_number(c)
    return (F.when(d.isNull(), "unknown").when(d < 0, "under 0").when(d < 10, "0-10")
            .when(d < 20, "10-20").when(d < 30, "20-30").when(d < 40, "30-40")
            .otherwise("40+"))


def dti_band_delinquency(loan: DataFrame) -> DataFrame:
    """Share of loans with delinquencies in two years, per debt-to-income band."""
    rows = latest_loans(loan, "dti", "delinq_2yrs").select(
        dti_band("dti").alias("band"),
        F.coalesce(parse_integer("delinq_2yrs") > 0, F.lit(False)).cast("int").alias("d"))
    grouped = rows.groupBy("band").agg(F.count(F.lit(1)).alias("loan_count"),
                                       F.sum("d").cast("long").alias("delinquent_count"))
    return grouped.withColumn("delinquent_rate",
                              F.try_divide(F.col("delinquent_count"), F.col("loan_count")))


def interest_rate_quantiles_by_grade(loan: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile interest rate per grade.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``1 / accuracy`` of the group size.
    """
    rated = latest_loans(loan, "grade", "int_rate").select("grade", parse_number("int_rate").alias("r")).where(
        F.col("r").isNotNull())
    q = rated.groupBy("grade").agg(
        F.percentile_approx("r", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("grade", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"))


def approx_distinct_customers_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct borrowers per stored state."""
    return customers.groupBy("state").agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def normalize_employer(c) -> F.Column:
    """Employer spelling key: lower case, outer space removed, inner runs of
    white space made one space, trailing dots removed."""
    lowered = strip_text(F.lower(F.col(c)))
    spaced = F.regexp_replace(lowered, "[" + _regex_class(UNICODE_SPACE) + "]+", " ")
    return F.regexp_replace(spaced, r"\.+$", "")


def _regex_class(chars: str) -> str:
    return "".join(f"\\x{{{ord(ch):x}}}" for ch in chars)


def employer_name_variants(customers: DataFrame) -> DataFrame:
    """Normalised employers spelt two or more ways, with spellings and customers counted."""
    keyed = customers.select(normalize_employer("employer").alias("normalized_employer"),
                             "employer", "customer_id").where(
        F.col("normalized_employer").isNotNull() & (F.col("normalized_employer") != ""))
    grouped = keyed.groupBy("normalized_employer").agg(
        F.countDistinct("employer").alias("variant_count"),
        F.countDistinct("customer_id").alias("customer_count"))
    return grouped.where(F.col("variant_count") >= 2)


def top_employers_by_exposure(employer_totals: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` employers with the largest total loan amount."""
    ranked = top_k(employer_totals, k, [F.col("total_loan_amnt").desc_nulls_last(),
                                        F.col("employer").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "employer", "loan_count",
                         "total_loan_amnt")


def employer_concentration_index(employer_totals: DataFrame) -> DataFrame:
    """Employer count, total, Herfindahl index and the largest employer's share, in one row.

    One global aggregate with partial combining: sum, sum of squares and the
    largest employer (ties to the smaller name) are all mergeable.
    """
    pos = employer_totals.where(F.col("total_loan_amnt") > 0)
    agg = pos.agg(
        F.count(F.lit(1)).alias("employer_count"),
        F.sum("total_loan_amnt").alias("total_loan_amnt"),
        F.sum(F.col("total_loan_amnt") * F.col("total_loan_amnt")).alias("__sq"),
        F.min(F.struct((-F.col("total_loan_amnt")).alias("neg"),
                       F.col("employer").alias("employer"))).alias("__top"))
    total = F.col("total_loan_amnt")
    return agg.select(
        "employer_count", "total_loan_amnt",
        F.try_divide(F.col("__sq"), total * total).alias("hhi"),
        F.col("__top.employer").alias("top_employer"),
        F.try_divide(-F.col("__top.neg"), total).alias("top_share"))


def status_transitions(loan: DataFrame) -> DataFrame:
    """Roll-rate counts: how loans move between statuses across their re-sent versions.

    Each loan's distinct ``(loaded_at, loan_status)`` versions are put in load
    order (status text breaks a tie); every consecutive pair whose status
    differs or stays the same counts as one transition.  Copies collapse in a
    partial aggregate first, so the window only sees a loan's versions.
    Returns ``from_status, to_status, transitions, loans``.
    """
    versions = loan.select("loan_id", "loaded_at", "loan_status").distinct()
    w = Window.partitionBy("loan_id").orderBy(F.col("loaded_at"),
                                              F.col("loan_status").asc_nulls_first())
    steps = versions.select("loan_id", F.lag("loan_status").over(w).alias("from_status"),
                            F.col("loan_status").alias("to_status"),
                            F.row_number().over(w).alias("__n")).where(F.col("__n") > 1)
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.countDistinct("loan_id").alias("loans"))


def employer_exposure_normalized(employer_totals: DataFrame) -> DataFrame:
    """Employer totals with spelling variants merged under one normalised name.

    Employers whose name normalises to nothing (null, empty or blank) are
    kept together under ``''`` so no exposure is lost.
    """
    keyed = employer_totals.withColumn(
        "normalized_employer", F.coalesce(normalize_employer("employer"), F.lit("")))
    return keyed.groupBy("normalized_employer").agg(
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("loan_count").alias("loan_count"),
        F.sum("total_loan_amnt").alias("total_loan_amnt"),
        F.sum("total_risk_weighted_exposure").alias("total_risk_weighted_exposure"))
