"""Ingestion outputs, the resumable loan book, report writing, and physical plans."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lendspark.operators.dedup import latest_rows
from lendspark.plans import reports
from lendspark.plans import portfolio as P
from lendspark.schemas import REPORT_SCHEMAS
from lendspark.sources.tables import read_table, scan_tables


def _key(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def _loads(spark, *rows):
    return spark.createDataFrame(rows, "loan_id long, loan_amnt string, day int").select(
        "loan_id", "loan_amnt", F.timestamp_seconds(F.col("day") * 86400).alias("loaded_at"))


def test_run_all_reports_writes_and_replaces(spark, sf0001):
    loan, customers = scan_tables(spark, sf0001)
    out = tempfile.mkdtemp(prefix="nightly-")
    first = {r.tag: r.row_count for r in reports.run_all_reports(spark, loan, customers, out)
             .collect()}
    assert set(first) == set(REPORT_SCHEMAS)
    for tag, schema in REPORT_SCHEMAS.items():
        written = spark.read.parquet(os.path.join(out, tag))
        assert written.schema.fieldNames() == schema.fieldNames()
        assert [f.dataType for f in written.schema.fields] == [f.dataType for f in
                                                               schema.fields]
    again = {r.tag: r.row_count for r in reports.run_all_reports(spark, loan, customers, out)
             .collect()}
    assert again == first
    assert first["RM_REPORT"] == reports.rm_report(loan, customers).count()


# --- plans ---------------------------------------------------------------------------------

def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    plan = _plan(reports.employer_report(loan, customers))
    loan_scan = [line for line in plan.splitlines() if "loan.parquet" in line][0]
    assert "emp_length" in loan_scan and "loan_amnt" in loan_scan
    assert "desc" not in loan_scan and "revol_util" not in loan_scan


def test_status_filter_reaches_the_scan(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    plan = _plan(P.watchlist_rows(loan, customers))
    assert "PushedFilters: [IsNotNull(loan_status), EqualTo(loan_status,Current)" in plan


def test_reports_use_no_python(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    for df in reports.build_reports(loan, customers).values():
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stress_quintile_avoids_single_partition_window(spark, sf001):
    loan, customers = scan_tables(spark, sf001)
    df = P.stress_rows(loan, customers)
    assert "ntile" not in df._jdf.queryExecution().optimizedPlan().toString().lower()
    # The only single-partition exchange carries the per-range totals: one row
    # per range, never customer or loan rows.
    lines = _plan(df).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "HashAggregate(keys=[__range" in lines[i + 1]


# Loan columns each report may read: what it uses, plus the ids and load time
# that break ties.
REPORT_READS = {
    "RM_REPORT": {"annual_inc", "customer_id", "dti", "grade", "int_rate", "issue_d",
                  "loaded_at", "loan_amnt", "loan_id", "loan_status", "out_prncp",
                  "revol_util", "sub_grade", "verification_status"},
    "RISK_FLAG": {"annual_inc", "customer_id", "dti", "grade", "int_rate", "issue_d",
                  "loaded_at", "loan_amnt", "loan_id", "loan_status", "out_prncp",
                  "revol_util", "sub_grade", "verification_status"},
    "DASHBOARD": {"customer_id", "dti", "emp_length", "int_rate", "loan_amnt", "loan_status",
                  "out_prncp", "revol_util", "loan_id", "loaded_at"},
    "DELINQUENCY": {"customer_id", "delinq_2yrs", "loan_status", "mths_since_last_delinq",
                    "term", "loan_id", "loaded_at"},
    "EMPLOYER": {"customer_id", "emp_length", "loan_amnt", "loan_id", "loaded_at"},
    "WATCHLIST": {"customer_id", "dti", "grade", "loaded_at", "loan_id", "loan_status",
                  "out_prncp", "revol_util", "sub_grade"},
}


def _loan_read_schema(df) -> set:
    import re
    plan = df._jdf.queryExecution().executedPlan().toString()
    cols = set()
    for line in plan.splitlines():
        if "loan.parquet" in line:
            match = re.search(r"ReadSchema: struct<([^>]*)>", line)
            if match:
                cols |= {c.split(":")[0] for c in match.group(1).split(",")}
    return cols


def test_each_report_reads_only_its_loan_columns(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    loan, customers = scan_tables(spark, sf001)
    frames = reports.build_reports(loan, customers)
    for tag, allowed in REPORT_READS.items():
        read = _loan_read_schema(frames[tag])
        assert read and read <= allowed, (tag, sorted(read - allowed))


BATCH_JOBS = [
    "retail_lending_portfolio", "customer_risk_dashboard", "delinquency_alerts",
    "employer_concentration", "high_risk_watchlist", "portfolio_stress_test",
    "customer_profile", "employer_totals", "avg_exposure_per_loan",
    "customer_exposure_quintiles", "latest_loan_rows", "portfolio_by_grade",
    "charge_off_rate_by_sub_grade", "vintage_charge_off", "monthly_issuance",
    "exposure_by_state", "zip3_exposure", "segment_exposure", "top_customers_by_outstanding",
    "top_employers_by_exposure", "employer_name_variants", "status_transitions",
    "employer_exposure_normalized", "employer_concentration_index", "purpose_mix",
    "dti_band_delinquency", "interest_rate_quantiles_by_grade",
    "approx_distinct_customers_by_state", "malformed_numbers", "orphan_loans",
    "customers_without_loans", "duplicate_customer_ids", "duplicate_loans", "column_profile",
    "category_values", "late_arrivals", "invalid_vectors", "l2_normalize", "cosine_matrix",
    "best_match", "top_three_matches", "similar_function_pairs", "approx_best_match",
    "union_corpora", "pca_2d", "extract_functions", "embed_texts", "retrieval_report",
]


def test_no_cartesian_products_or_row_python(spark, sf0001):
    from lendspark import jobs
    for name in BATCH_JOBS:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)
