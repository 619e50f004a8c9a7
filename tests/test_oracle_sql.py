"""Each batch query against its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck, duck_rows

from lendspark import jobs
from lendspark.plans import book_sql, collection_sql, history_sql, portfolio_sql, quality_sql, retrieval_sql

CASES = {
    "retail_lending_portfolio": portfolio_sql.RETAIL_LENDING_PORTFOLIO_SQL,
    "rm_report": portfolio_sql.RM_REPORT_SQL,
    "risk_flags": portfolio_sql.RISK_FLAGS_SQL,
    "customer_risk_dashboard": portfolio_sql.CUSTOMER_RISK_DASHBOARD_SQL,
    "dashboard_report": portfolio_sql.DASHBOARD_REPORT_SQL,
    "delinquency_alerts": portfolio_sql.DELINQUENCY_ALERTS_SQL,
    "delinquency_report": portfolio_sql.DELINQUENCY_REPORT_SQL,
    "employer_concentration": portfolio_sql.EMPLOYER_CONCENTRATION_SQL,
    "employer_report": portfolio_sql.EMPLOYER_REPORT_SQL,
    "employer_totals": portfolio_sql.EMPLOYER_TOTALS_SQL,
    "high_risk_watchlist": portfolio_sql.HIGH_RISK_WATCHLIST_SQL,
    "watchlist_report": portfolio_sql.WATCHLIST_REPORT_SQL,
    "avg_exposure_per_loan": portfolio_sql.AVG_EXPOSURE_PER_LOAN_SQL,
    "portfolio_stress_test": portfolio_sql.PORTFOLIO_STRESS_TEST_SQL,
    "stress_report": portfolio_sql.STRESS_REPORT_SQL,
    "customer_profile": portfolio_sql.CUSTOMER_PROFILE_SQL,
    "customer_exposure_quintiles": portfolio_sql.CUSTOMER_EXPOSURE_QUINTILES_SQL,
    "latest_loan_rows": book_sql.LATEST_LOAN_ROWS_SQL,
    "customers_current": book_sql.CUSTOMERS_CURRENT_SQL,
    "portfolio_by_grade": book_sql.PORTFOLIO_BY_GRADE_SQL,
    "charge_off_rate_by_sub_grade": book_sql.CHARGE_OFF_RATE_BY_SUB_GRADE_SQL,
    "vintage_charge_off": book_sql.VINTAGE_CHARGE_OFF_SQL,
    "monthly_issuance": book_sql.MONTHLY_ISSUANCE_SQL,
    "exposure_by_state": book_sql.EXPOSURE_BY_STATE_SQL,
    "zip3_exposure": book_sql.ZIP3_EXPOSURE_SQL,
    "segment_exposure": book_sql.SEGMENT_EXPOSURE_SQL,
    "top_customers_by_outstanding": book_sql.TOP_CUSTOMERS_BY_OUTSTANDING_SQL,
    "purpose_mix": book_sql.PURPOSE_MIX_SQL,
    "dti_band_delinquency": book_sql.DTI_BAND_DELINQUENCY_SQL,
    "employer_name_variants": book_sql.EMPLOYER_NAME_VARIANTS_SQL,
    "status_transitions": book_sql.STATUS_TRANSITIONS_SQL,
    "malformed_numbers": quality_sql.MALFORMED_NUMBERS_SQL,
    "orphan_loans": quality_sql.ORPHAN_LOANS_SQL,
    "customers_without_loans": quality_sql.CUSTOMERS_WITHOUT_LOANS_SQL,
    "duplicate_customer_ids": quality_sql.DUPLICATE_CUSTOMER_IDS_SQL,
    "duplicate_loans": quality_sql.DUPLICATE_LOANS_SQL,
    "category_values": quality_sql.CATEGORY_VALUES_SQL,
    "late_arrivals": quality_sql.LATE_ARRIVALS_SQL,
    "clean_loans": quality_sql.CLEAN_LOANS_SQL,
    "merge_loans_into_book": quality_sql.MERGE_LOANS_INTO_BOOK_SQL,
    "top_employers_by_exposure": quality_sql.TOP_EMPLOYERS_BY_EXPOSURE_SQL,
    "employer_concentration_index": quality_sql.EMPLOYER_CONCENTRATION_INDEX_SQL,
    "column_profile": quality_sql.COLUMN_PROFILE_SQL,
    "invalid_vectors": retrieval_sql.INVALID_VECTORS_SQL,
    "union_corpora": retrieval_sql.UNION_CORPORA_SQL,
    "loans_with_borrower_as_of": history_sql.LOANS_WITH_BORROWER_AS_OF_SQL,
    "watchlist_changes": history_sql.WATCHLIST_CHANGES_SQL,
    "monthly_book_movements": history_sql.MONTHLY_BOOK_MOVEMENTS_SQL,
    "customer_exposure_history": history_sql.CUSTOMER_EXPOSURE_HISTORY_SQL,
    "recovery_curve": collection_sql.RECOVERY_CURVE_SQL,
    "time_to_charge_off": collection_sql.TIME_TO_CHARGE_OFF_SQL,
}

# In the odd tables a few loans have distinct rows that tie on every ordering
# key of the top-loan choice; which one is kept is not defined, so those two
# queries are compared on the regular tables only.
TIED_IN_ODD = {"high_risk_watchlist", "portfolio_stress_test"}


@pytest.fixture(scope="module")
def con_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def con_odd(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, con_sf001, name):
    expected = duck_rows(con_sf001, CASES[name])
    assert_same_rows(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", sorted(set(CASES) - TIED_IN_ODD))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, con_odd, name):
    expected = duck_rows(con_odd, CASES[name])
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), expected)


def test_report_orders(spark, sf001, con_sf001):
    """The portfolio, dashboard, watchlist and stress queries come sorted."""
    for name in ("retail_lending_portfolio", "high_risk_watchlist", "portfolio_stress_test"):
        got = getattr(jobs, name)(spark, sf001).toPandas()
        key = {"retail_lending_portfolio": "total_amount",
               "high_risk_watchlist": "total_outstanding",
               "portfolio_stress_test": "stressed_exposure"}[name]
        values = got[key].dropna().tolist()
        assert values == sorted(values, reverse=True)
    dash = jobs.customer_risk_dashboard(spark, sf001).toPandas()["total_amount"].dropna()
    assert dash.tolist() == sorted(dash.tolist(), reverse=True)


def test_normalized_employer_totals_keep_all_exposure(spark, sf001):
    merged = jobs.employer_exposure_normalized(spark, sf001).toPandas()
    raw = jobs.employer_totals(spark, sf001).toPandas()
    assert merged.loan_count.sum() == raw.loan_count.sum()
    assert abs(merged.total_loan_amnt.sum() - raw.total_loan_amnt.sum()) < 1e-6 * max(
        1.0, abs(raw.total_loan_amnt.sum()))
    assert merged.variant_count.sum() == len(raw)
    assert merged.normalized_employer.is_unique


# Queries whose plans join loans to customers, re-run so that adaptive execution
# treats the heavy borrower's partition as skewed and splits it.
SPLIT_CASES = ["customer_risk_dashboard", "dashboard_report", "delinquency_alerts",
               "delinquency_report", "employer_concentration", "employer_report",
               "exposure_by_state", "segment_exposure", "orphan_loans", "loans_with_borrower_as_of"]


@pytest.mark.parametrize("name", SPLIT_CASES)
def test_matches_reference_sql_with_hot_borrower_split(spark, sf001, con_sf001, name):
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        expected = duck_rows(con_sf001, CASES[name])
        assert_same_rows(getattr(jobs, name)(spark, sf001), expected)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
