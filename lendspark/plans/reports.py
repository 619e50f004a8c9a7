"""The seven risk reports and the nightly job that writes them.

Each report is one projection over a portfolio query: cleaning, validation
and the derived flags are native column expressions, so a report adds no
stage of its own beyond the query it reads.  Reports are unordered tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.parsing import (CHARGED_OFF, high_cost_region, parse_integer,
                                         parse_number, strip_text, tenure_years, term_months)
from lendspark.plans import portfolio as P
from lendspark.schemas import REPORT_SCHEMAS
from lendspark.session import reliable_checkpoint
from lendspark.sources.sinks import conform, write_report

STRIPPED = ["customer_name", "city", "state", "occupation", "employer"]

# Loan columns the per-loan reports (dashboard, delinquency, employer) read.
ROW_REPORT_LOAN_COLUMNS = ["loan_id", "customer_id", "loaded_at", "loan_status", "loan_amnt",
                           "emp_length", "delinq_2yrs", "mths_since_last_delinq", "term"]
# Top-loan columns the watchlist and stress reports carry.
WATCHLIST_LOAN_COLUMNS = ["loan_id", "customer_id", "grade", "sub_grade", "out_prncp"]
STRESS_LOAN_COLUMNS = ["loan_id", "customer_id", "grade", "sub_grade", "term", "emp_length",
                       "zip_code"]


def cleaned_portfolio(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Portfolio top loans, stripped of outer white space and validated.

    Valid rows have a non-empty name, ``loan_amnt > 0`` and ``annual_inc >= 0``;
    a null fails each rule.  Both the RM report and the risk flags read this.
    """
    top = P.portfolio_top_loans(loan, customers)
    cleaned = top.withColumns({c: strip_text(c) for c in STRIPPED})
    return cleaned.where((F.col("customer_name") != "") & (F.col("loan_amnt") > 0)
                         & (F.col("annual_inc") >= 0))


def rm_report_from(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(
        "customer_name", "city", "state", "occupation", "employer", "customer_segment",
        "grade", "loan_amnt", "annual_inc", "total_loans", "total_amount", "avg_interest",
        F.date_format("issue_d", "yyyy-MM-dd").alias("issue_d"))


def risk_flags_from(cleaned: DataFrame, utilization_limit: float = 60.0,
                    dti_limit: float = 20.0) -> DataFrame:
    flagged = cleaned.where((F.col("revol_util") > utilization_limit)
                            | (F.col("dti") > dti_limit))
    return flagged.select("customer_name", "grade", "sub_grade", "dti", "revol_util",
                          "out_prncp", "avg_interest")


def rm_report(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Relationship-manager report: each valid eligible customer's largest loan and totals."""
    return rm_report_from(cleaned_portfolio(loan, customers))


def risk_flags(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """RM-report customers whose top loan has utilisation above 60 or DTI above 20."""
    return risk_flags_from(cleaned_portfolio(loan, customers))


def dashboard_report(loan: DataFrame, customers: DataFrame, rate_per_year: float = 0.05,
                     joined: DataFrame | None = None) -> DataFrame:
    """Per current loan of a customer with outstanding principal: totals, maxima and a
    tenure rate."""
    rows = P.dashboard_rows(loan, customers, joined=joined).where(
        F.col("total_outstanding") > 0)
    return rows.select(
        "customer_id", "customer_name", "total_loans", "total_amount", "avg_interest",
        (tenure_years("emp_length") * F.lit(rate_per_year)).alias("effective_rate"),
        "max_dti", "max_revol_util", "total_outstanding")


def delinquency_report(loan: DataFrame, customers: DataFrame,
                       charged_off_status: str = CHARGED_OFF,
                       joined: DataFrame | None = None) -> DataFrame:
    """Collections alerts: delinquent joined loans, flagged severe or charged off."""
    rows = P.delinquency_alerts(loan, customers, joined)
    return delinquency_report_from(rows, charged_off_status)


def delinquency_report_from(rows: DataFrame, charged_off_status: str = CHARGED_OFF
                            ) -> DataFrame:
    """Format joined delinquent loan rows as collection alerts."""
    delinq = parse_integer("delinq_2yrs")
    return rows.select(
        "customer_id", "customer_name", delinq.alias("delinq_2yrs"), "mths_since_last_delinq",
        "loan_status",
        P.severe_delinquency(delinq, term_months("term")).alias("severe"),
        F.col("loan_status").eqNullSafe(F.lit(charged_off_status)).alias("charged_off"))


def employer_report(loan: DataFrame, customers: DataFrame,
                    joined: DataFrame | None = None) -> DataFrame:
    """Per joined loan of a borrower with a stated employer: amount and weighted exposure."""
    return P.employer_exposure_rows(loan, customers, joined)


def watchlist_report(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """High-risk watchlist with net exposure.

    ``net_exposure`` adds the top loan's principal to the customer's total,
    which already includes it: the top loan is counted twice, by design of the
    report it reproduces.
    """
    rows = P.watchlist_rows(loan, customers, columns=WATCHLIST_LOAN_COLUMNS)
    return rows.select(
        "customer_id", "customer_name", "grade", "sub_grade", "max_dti", "max_revol_util",
        "total_outstanding",
        (parse_number("out_prncp") + F.col("total_outstanding")).alias("net_exposure"),
        "loan_count")


def stress_candidates(loan: DataFrame, customers: DataFrame, dti_limit: float = 20.0,
                      utilization_limit: float = 60.0, zip_threshold: int = 90000
                      ) -> DataFrame:
    """Stress-query rows of customers over both leverage limits in a high-cost region.

    The quintile is computed before this filter, over all leveraged customers.
    Adds ``stressed_loss``.
    """
    rows = P.stress_rows(loan, customers, columns=STRESS_LOAN_COLUMNS)
    kept = rows.where((F.col("max_dti") > dti_limit)
                      & (F.col("max_revol_util") > utilization_limit)
                      & high_cost_region("zip_code", zip_threshold))
    loss = P.stressed_loss(F.col("stressed_exposure"), term_months("term"),
                           tenure_years("emp_length"))
    return kept.withColumn("stressed_loss", loss)


STRESS_COLUMNS = ["customer_id", "customer_name", "grade", "exposure_quintile", "loan_count",
                  "total_outstanding", "stressed_exposure", "stressed_loss"]


def stress_report(loan: DataFrame, customers: DataFrame) -> DataFrame:
    """Stress test of leveraged customers in high-cost regions.

    ``projected_loss_ratio`` has no formula in this report and is null; the
    ``projected_loss_ratio`` job fills it from charge-off history.
    """
    return stress_candidates(loan, customers).select(
        *STRESS_COLUMNS, F.lit(None).cast("double").alias("projected_loss_ratio"))


def _report_frames(loan: DataFrame, customers: DataFrame, joined: DataFrame | None,
                   cleaned: DataFrame) -> dict[str, DataFrame]:
    return {
        "RM_REPORT": rm_report_from(cleaned),
        "RISK_FLAG": risk_flags_from(cleaned),
        "DASHBOARD": dashboard_report(loan, customers, joined=joined),
        "DELINQUENCY": delinquency_report(loan, customers, joined=joined),
        "EMPLOYER": employer_report(loan, customers, joined=joined),
        "WATCHLIST": watchlist_report(loan, customers),
        "STRESS_TEST": stress_report(loan, customers),
    }


def build_reports(loan: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """All seven reports by tag, conformed to their declared schemas."""
    frames = _report_frames(loan, customers, None, cleaned_portfolio(loan, customers))
    return {tag: conform(df, REPORT_SCHEMAS[tag]) for tag, df in frames.items()}


def run_all_reports(spark: SparkSession, loan: DataFrame, customers: DataFrame,
                    out_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Build the seven reports and write each to ``<out_dir>/<tag>``.

    The per-loan reports share one join of loans to customers, pruned to the
    columns they read and checkpointed into the shared folder, so a lost
    executor does not send the job back to the join.  The per-customer
    reports reduce loans per customer first and need no such join.
    Every output is replaced, never appended; an empty report writes an empty
    table with its full schema.  Any failure raises and fails the run.
    Returns ``(tag, row_count)``, counted from what was written.
    """
    joined = reliable_checkpoint(P.join_loan_customer(loan, customers).select(
        *ROW_REPORT_LOAN_COLUMNS, "customer_name", "employer"))
    cleaned = cleaned_portfolio(loan, customers).persist(StorageLevel.MEMORY_AND_DISK)

    def write(item: tuple[str, DataFrame]) -> tuple[str, int]:
        tag, df = item
        path = write_report(df, out_dir, tag, REPORT_SCHEMAS[tag])
        return tag, spark.read.parquet(path).count()

    try:
        # The seven writes are independent Spark jobs; submitting them together
        # lets the cluster run their stages side by side.  Any failure is
        # re-raised here and fails the run.
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            counts = list(pool.map(write, _report_frames(loan, customers, joined,
                                                         cleaned).items()))
    finally:
        cleaned.unpersist()
    return spark.createDataFrame(counts, "tag string, row_count bigint")
