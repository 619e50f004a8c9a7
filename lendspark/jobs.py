"""Runnable jobs: each takes a Spark session and a folder of Parquet tables.

These are the entry points a scheduler calls.  Each reads its inputs with the
declared schemas (``loan.parquet``, ``customers.parquet``, ...) from
``data_dir``, or from the catalog when this is ``catalog:`` and a schema's name,
and returns a DataFrame.  Jobs that must leave a table behind
(reports, the loan book, the retrieval CSV, streams) write it under the
shared folder named by ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.plans import (book, collection, exposure_history, history, ingest, loss, quality, query_outputs, query_review,
                             retrieval)
from lendspark.plans import portfolio as P
from lendspark.plans import reports as R
from lendspark.plans import risk_model
from lendspark.schemas import DELINQUENCY, INPUT_SCHEMAS, REPORT_SCHEMAS
from lendspark.session import new_scratch_path, reliable_checkpoint
from lendspark.sources import fs
from lendspark.sources.sinks import write_report
from lendspark.streaming import feeds
from lendspark.streaming import jobs as streams
from lendspark.sources.tables import catalog_table, read_table, scan_tables, table_path

log = logging.getLogger(__name__)


def _loan(spark, data_dir):
    return read_table(spark, data_dir, "loan")


def _customers(spark, data_dir):
    return read_table(spark, data_dir, "customers")


def _vectors(spark, data_dir):
    return read_table(spark, data_dir, "text_vectors")


def _written_report(spark: SparkSession, df: DataFrame, tag: str) -> DataFrame:
    out = new_scratch_path(spark, "reports")
    path = write_report(df, out, tag, REPORT_SCHEMAS[tag])
    return spark.read.parquet(path)


# --- portfolio queries ---------------------------------------------------------------------

def retail_lending_portfolio(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Each eligible customer's largest current verified loan with count, sum and mean rate of
    their eligible loans, in report order.
    """
    return P.retail_lending_portfolio(*scan_tables(spark, data_dir, strict))


def customer_risk_dashboard(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every current loan with its customer's current-loan count, sums, mean rate and maxima, by
    total amount.
    """
    return P.customer_risk_dashboard(*scan_tables(spark, data_dir, strict))


def delinquency_alerts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every joined loan of any status with delinquencies in two years or a recorded last
    delinquency.
    """
    return P.delinquency_alerts(*scan_tables(spark, data_dir, strict))


def employer_concentration(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every joined loan of any status whose borrower has a non-null employer."""
    return P.employer_concentration(*scan_tables(spark, data_dir, strict))


def high_risk_watchlist(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Leveraged customers' largest-outstanding current loan with all columns and current-loan
    aggregates.
    """
    return P.high_risk_watchlist(*scan_tables(spark, data_dir, strict))


def portfolio_stress_test(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Leveraged active customers' largest-outstanding loan with exposure, history, stressed
    exposure and exposure quintile.
    """
    return P.portfolio_stress_test(*scan_tables(spark, data_dir, strict))


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer exposure profile over all joined loans."""
    return P.customer_profile(*scan_tables(spark, data_dir))


def employer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count, total amount and tenure-weighted exposure per employer as stored."""
    return P.employer_totals(*scan_tables(spark, data_dir))


def avg_exposure_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean outstanding principal per current loan of each watchlisted customer."""
    return P.avg_exposure_per_loan(*scan_tables(spark, data_dir))


def customer_exposure_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with active loans in five tiers of total outstanding principal."""
    return P.customer_exposure_quintiles(*scan_tables(spark, data_dir))


# --- reports -------------------------------------------------------------------------------

def rm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship-manager report, written under the RM_REPORT tag."""
    return _written_report(spark, R.rm_report(*scan_tables(spark, data_dir)), "RM_REPORT")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk flags for RM-report customers with high utilisation or DTI, written under RISK_FLAG."""
    return _written_report(spark, R.risk_flags(*scan_tables(spark, data_dir)), "RISK_FLAG")


def dashboard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk dashboard per current loan with customer totals and a tenure rate, written under
    DASHBOARD.
    """
    return _written_report(spark, R.dashboard_report(*scan_tables(spark, data_dir)),
                           "DASHBOARD")


def delinquency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection alerts with severe and charged-off flags, written under DELINQUENCY."""
    return _written_report(spark, R.delinquency_report(*scan_tables(spark, data_dir)),
                           "DELINQUENCY")


def employer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-loan employer exposure with tenure weighting, written under EMPLOYER."""
    return _written_report(spark, R.employer_report(*scan_tables(spark, data_dir)),
                           "EMPLOYER")


def watchlist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-risk watchlist with net exposure, written under WATCHLIST."""
    return _written_report(spark, R.watchlist_report(*scan_tables(spark, data_dir)),
                           "WATCHLIST")


def stress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test of leveraged high-cost-region customers, written under STRESS_TEST."""
    return _written_report(spark, R.stress_report(*scan_tables(spark, data_dir)),
                           "STRESS_TEST")


def run_all_reports(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The nightly job: all seven reports written to their own tables; returns rows per tag."""
    loan, customers = scan_tables(spark, data_dir)
    return R.run_all_reports(spark, loan, customers, output or new_scratch_path(spark, "nightly"))


def projected_loss_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test rows with a projected loss ratio from sub-grade charge-off history."""
    return risk_model.projected_loss_ratio(*scan_tables(spark, data_dir))


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default probability of every current loan from a model fitted on finished loans."""
    return risk_model.default_risk_scores(*scan_tables(spark, data_dir))


# --- loan-book analytics -------------------------------------------------------------------

def latest_loan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every loan: its distinct rows of the latest load."""
    return book.latest_loans(_loan(spark, data_dir))


def customers_current(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Current customer dimension (latest rows per id), written and returned."""
    current = book.customers_current(_customers(spark, data_dir))
    path = output or new_scratch_path(spark, "customers_current")
    current.write.mode("overwrite").parquet(path)
    return spark.read.schema(current.schema).parquet(path)


def portfolio_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amount, mean rate and outstanding principal per grade."""
    return book.portfolio_by_grade(_loan(spark, data_dir))


def charge_off_rate_by_sub_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-off share of finished loans per sub-grade."""
    return book.charge_off_rate_by_sub_grade(_loan(spark, data_dir))


def vintage_charge_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans issued and charged off per issue month and grade."""
    return book.vintage_charge_off(_loan(spark, data_dir))


def monthly_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amount and distinct borrowers per issue month."""
    return book.monthly_issuance(_loan(spark, data_dir))


def exposure_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active outstanding principal and borrowers per customer state."""
    return book.exposure_by_state(*scan_tables(spark, data_dir))


def zip3_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active outstanding principal per three-digit ZIP prefix and its share."""
    return book.zip3_exposure(_loan(spark, data_dir))


def segment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active exposure per customer segment."""
    return book.segment_exposure(*scan_tables(spark, data_dir))


def top_customers_by_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 borrowers with the largest active outstanding principal."""
    return book.top_customers_by_outstanding(_loan(spark, data_dir))


def top_employers_by_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 employers whose borrowers hold the largest total loan amount."""
    return book.top_employers_by_exposure(P.employer_totals(*scan_tables(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll-rate counts of loans moving between statuses across re-sent versions."""
    return book.status_transitions(_loan(spark, data_dir))


def employer_exposure_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer totals with spelling variants merged."""
    return book.employer_exposure_normalized(P.employer_totals(*scan_tables(spark, data_dir)))


def employer_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers spelt several ways in the customer records."""
    return book.employer_name_variants(_customers(spark, data_dir))


def employer_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row concentration of lending by employer: count, total, HHI, top share."""
    return book.employer_concentration_index(P.employer_totals(*scan_tables(spark, data_dir)))


def purpose_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, amount and charge-offs per stated purpose."""
    return book.purpose_mix(_loan(spark, data_dir))


def dti_band_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of loans with recent delinquencies per debt-to-income band."""
    return book.dti_band_delinquency(_loan(spark, data_dir))


def interest_rate_quantiles_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile interest rates per grade."""
    return book.interest_rate_quantiles_by_grade(_loan(spark, data_dir))


def approx_distinct_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct borrowers per stored state."""
    return book.approx_distinct_customers_by_state(_customers(spark, data_dir))


def loans_with_borrower_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loan row with its borrower's attributes as they stood when the loan was loaded."""
    return history.loans_with_borrower_as_of(*scan_tables(spark, data_dir))


def watchlist_changes(spark: SparkSession, data_dir: str,
                      before: datetime = datetime(2020, 10, 1, tzinfo=timezone.utc),
                      after: datetime = datetime(2021, 1, 1, tzinfo=timezone.utc), strict: bool = False) -> DataFrame:
    """Customers who entered, left or stayed on the watchlist between two dates, with their balances."""
    return history.watchlist_changes(*scan_tables(spark, data_dir, strict), before, after)


def cashflow_projection(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Scheduled interest, principal and balance of the current loan book for every month ahead.

    Loans that can't be projected are written beside the projection, each with the reason.
    """
    root = output or new_scratch_path(spark, "cashflow")
    scheduled = reliable_checkpoint(collection.scheduled_loans(_loan(spark, data_dir)))
    scheduled.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{root}/set_aside")
    collection.cashflow_projection(scheduled).write.mode("overwrite").parquet(f"{root}/projection")
    return spark.read.parquet(f"{root}/projection")


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of charged-off money collected, by grade and months since the last payment."""
    return collection.recovery_curve(_loan(spark, data_dir), read_table(spark, data_dir, "recoveries"))


def time_to_charge_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each grade's loans that survive each month since issue."""
    return collection.time_to_charge_off(_loan(spark, data_dir))


def monthly_book_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, new loans, changes of known loans and closing balance of each month."""
    return history.monthly_book_movements(_loan(spark, data_dir))


def customer_exposure_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each customer's active loans and outstanding principal after every month that changed them.

    Started again on the same ``output``, it adds the months loaded since.
    """
    return exposure_history.refresh_exposure_history(_loan(spark, data_dir),
                                                     output or new_scratch_path(spark, "exposure_history"))


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses of the current loan book in bad times, when defaults come together."""
    return loss.portfolio_loss_distribution(_loan(spark, data_dir))


# --- load checks and ingestion -------------------------------------------------------------

def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed valid loans written as a table (invalid rows quarantined beside it)."""
    loan = _loan(spark, data_dir)
    root = new_scratch_path(spark, "ingest")
    ingest.ingest_loans(loan, f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/clean")


def malformed_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every numeric text value that is not plain decimal text."""
    return quality.malformed_numbers(_loan(spark, data_dir))


def orphan_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows that reach no customer: null or unknown customer id."""
    return quality.orphan_loans(*scan_tables(spark, data_dir))


def customers_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids no loan row references."""
    return quality.customers_without_loans(*scan_tables(spark, data_dir))


def duplicate_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids on several rows, with distinct versions and time span."""
    return quality.duplicate_customer_ids(_customers(spark, data_dir))


def duplicate_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan ids loaded several times, with distinct versions and time span."""
    return quality.duplicate_loans(_loan(spark, data_dir))


def merge_loans_into_book(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The loan book built by upserting the loan table in load-time batches."""
    return ingest.merge_loans_into_book(spark, _loan(spark, data_dir),
                                        output or new_scratch_path(spark, "loan_book"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks and distinct values of every loan column."""
    return quality.column_profile(_loan(spark, data_dir))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each stored value of the categorical loan columns."""
    return quality.category_values(_loan(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan rows loaded more than 90 days after issue."""
    return quality.late_arrivals(_loan(spark, data_dir))


# --- retrieval -----------------------------------------------------------------------------

def invalid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings unusable for similarity, with the reason."""
    return retrieval.invalid_vectors(_vectors(spark, data_dir))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding scaled to unit length."""
    return retrieval.l2_normalize(_vectors(spark, data_dir))


def cosine_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine similarity of every query vector to every function vector."""
    return retrieval.cosine_matrix(_vectors(spark, data_dir))


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query vector's most similar function vector."""
    return retrieval.best_match(_vectors(spark, data_dir))


def top_three_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query vector's three most similar function vectors."""
    return retrieval.top_three_matches(_vectors(spark, data_dir))


def similar_function_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of function vectors with cosine similarity of at least 0.95."""
    return retrieval.similar_function_pairs(_vectors(spark, data_dir))


def approx_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nearest function vector per query from an inverted-file index."""
    return retrieval.approx_best_match(_vectors(spark, data_dir))


def union_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query and function vectors as one labelled corpus."""
    return retrieval.union_corpora(_vectors(spark, data_dir))


def pca_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable vectors projected on their top two principal components."""
    return retrieval.pca_2d(_vectors(spark, data_dir))


def retrieval_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each query's best function with file and rounded similarity, written as CSV."""
    return retrieval.write_retrieval_table(
        _vectors(spark, data_dir), output or new_scratch_path(spark, "retrieval_csv"))


def extract_functions(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per function definition in every parseable Python source file, written as a table.

    Logs how many files were skipped because they do not parse.
    """
    functions, skipped = retrieval.write_functions(
        read_table(spark, data_dir, "source_files"), output or new_scratch_path(spark, "functions"))
    log.warning("%d source files skipped for syntax errors", skipped)
    return functions


def embed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term-frequency embeddings of query texts and extracted functions."""
    return retrieval.embed_texts(read_table(spark, data_dir, "query_texts"),
                                 read_table(spark, data_dir, "source_files"))


def retrieval_report(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole retrieval job from texts: split, embed, match, and write the table as CSV."""
    return retrieval.retrieval_report(
        read_table(spark, data_dir, "query_texts"), read_table(spark, data_dir, "source_files"),
        output or new_scratch_path(spark, "retrieval_report"))


def query_column_review(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Table columns that each SQL query fetches but its matching function never reads, written as a table."""
    matches = retrieval.matched_functions(read_table(spark, data_dir, "query_texts"),
                                          read_table(spark, data_dir, "source_files"))
    path = output or new_scratch_path(spark, "query_review")
    query_review.unread_columns(matches).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def consumer_column_check(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Columns that each SQL query's matching function looks up, and whether the query delivers them,
    written as a table.
    """
    matches = retrieval.matched_functions(read_table(spark, data_dir, "query_texts"),
                                          read_table(spark, data_dir, "source_files"))
    path = output or new_scratch_path(spark, "column_check")
    query_outputs.looked_up_columns(matches).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- streaming -----------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, label: str, output: str | None) -> tuple[str, str]:
    """Output and checkpoint folders; a stopped stream resumes when started again on the same ``output``."""
    root = output or new_scratch_path(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def _feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    if table := catalog_table(data_dir, name):
        return spark.readStream.table(table)
    return feeds.table_stream(spark, table_path(data_dir, name), INPUT_SCHEMAS[name])


def _loan_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feed(spark, data_dir, "loan")


def streaming_delinquency_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Collection alerts appended as loan rows stream in."""
    out, checkpoint = _stream_paths(spark, "stream_alerts", output)
    streams.delinquency_alerts_stream(_loan_feed(spark, data_dir), _customers(spark, data_dir),
                                      out, checkpoint).awaitTermination()
    if not fs.exists(spark, out):
        return spark.createDataFrame([], DELINQUENCY)
    return streams.read_alerts(spark, out)


def streaming_waiting_alerts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Collection alerts of streamed loans, each raised once its borrower's record has arrived too."""
    out, checkpoint = _stream_paths(spark, "stream_waiting", output)
    streams.waiting_alerts_stream(_loan_feed(spark, data_dir), _feed(spark, data_dir, "customers"),
                                  out, checkpoint).awaitTermination()
    return streams.read_raised_alerts(spark, out)


def streaming_dedup_loans(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Each distinct loan row once, from the streamed loan feed."""
    out, checkpoint = _stream_paths(spark, "stream_dedup", output)
    streams.dedup_loans_stream(_loan_feed(spark, data_dir), out, checkpoint).awaitTermination()
    return streams.read_distinct_loans(spark, out)


def streaming_monthly_issuance(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Running rows and amount per issue month from the loan stream."""
    out, checkpoint = _stream_paths(spark, "stream_issuance", output)
    streams.monthly_issuance_stream(_loan_feed(spark, data_dir), out,
                                    checkpoint).awaitTermination()
    return feeds.VersionedTable(spark, out).read(streams.ISSUANCE_SCHEMA)


def windowed_issuance_with_watermark(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Monthly issuance by event time, dropping rows after their month closed.

    Read from one table file the stream is a single micro-batch, so no row is
    late; a feed of many files in load order shows the lateness rule.
    """
    out, checkpoint = _stream_paths(spark, "stream_windowed", output)
    streams.windowed_issuance_stream(_loan_feed(spark, data_dir), out,
                                     checkpoint).awaitTermination()
    return feeds.VersionedTable(spark, out).read(streams.ISSUANCE_SCHEMA)


def streaming_customer_exposure(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Live active loan count and outstanding principal per customer."""
    out, checkpoint = _stream_paths(spark, "stream_exposure", output)
    streams.customer_exposure_stream(_loan_feed(spark, data_dir), out,
                                     checkpoint).awaitTermination()
    return streams.read_exposure(spark, out)
