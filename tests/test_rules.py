"""Edge cases of the parsing rules and report formulas on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.functions.parsing import (checked_number_text, first_digits, high_cost_region, parse_integer,
                                         parse_number, strip_text, tenure_years, term_months)
from lendspark.plans import portfolio as P
from lendspark.plans import reports as R
from lendspark.schemas import CUSTOMERS_SCHEMA, LOAN_COLUMN_NAMES, LOAN_SCHEMA, REPORT_SCHEMAS


def _values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number_accepts_plain_decimals(spark):
    got = _values(spark, [" 1.5 ", "1e3", "5000.0", "-1", "0", " 5000 ", ".5", "7."],
                  parse_number)
    assert got == [1.5, 1000.0, 5000.0, -1.0, 0.0, 5000.0, 0.5, 7.0]


def test_parse_number_rejects_everything_else(spark):
    bad = [None, "", "n/a", "13.5%", "1,000", "1,200", "1d", "0x1p3", "nan", "inf", "1_000",
           "-", "1e", "Infinity"]
    assert _values(spark, bad, parse_number) == [None] * len(bad)


def test_checked_text_raises_on_malformed_numbers(spark):
    assert _values(spark, [" 7 ", None, "1e2"], checked_number_text) == [" 7 ", None, "1e2"]
    with pytest.raises(Exception, match="malformed number"):
        _values(spark, ["1,200"], checked_number_text)


def test_parse_integer(spark):
    got = _values(spark, ["2", " 3 ", "2.0", "", None, "-1", "+4", "99999999999999999999"],
                  parse_integer)
    assert got == [2, 3, None, None, None, -1, 4, None]


def test_strip_text_removes_unicode_space(spark):
    got = _values(spark, ["\tAna\n", "   ", None, " Bo　", " a b "], strip_text)
    assert got == ["Ana", "", None, "Bo", "a b"]


def test_tenure_and_term(spark):
    tenure = _values(spark, ["< 1 year", "1 year", "10+ years", "7", "10+", "n/a", None],
                     tenure_years)
    assert tenure == [0.0, 1.0, 10.0, 7.0, 10.0, None, None]
    terms = _values(spark, [" 36 months", " 60 months", "36", "60", None, "x"], term_months)
    assert terms == [36, 60, 36, 60, None, None]
    assert _values(spark, ["ab12cd34"], first_digits) == [12]


def test_high_cost_region(spark):
    got = _values(spark, ["90000", "90001", "900xx", "02139", "", "UNKNOWN", None, "945xx"],
                  high_cost_region)
    assert got == [False, True, True, False, None, None, None, True]


# --- hand-built loans ----------------------------------------------------------------------

def _loan(**kw):
    row = dict.fromkeys(LOAN_COLUMN_NAMES)
    row.update({"loan_status": "Current", "verification_status": "Verified", "grade": "A",
                "sub_grade": "A1", "loan_amnt": "1000", "int_rate": "10", "annual_inc": "60000",
                "dti": "10", "revol_util": "10", "out_prncp": "100", "term": "60",
                "emp_length": "5 years", "zip_code": "945xx",
                "loaded_at": dt.datetime(2020, 1, 1), "issue_d": dt.date(2019, 12, 1)})
    row.update(kw)
    return tuple(row[c] for c in LOAN_COLUMN_NAMES)


def _customer(cid, name="Ana", **kw):
    row = {"customer_id": cid, "customer_name": name, "city": " City ", "state": "ca",
           "customer_segment": "Retail", "occupation": "Chef", "employer": "Acme",
           "updated_at": dt.datetime(2019, 1, 1)}
    row.update(kw)
    return tuple(row[c] for c in CUSTOMERS_SCHEMA.fieldNames())


def _frames(spark, loans, customers):
    return (spark.createDataFrame(loans, LOAN_SCHEMA),
            spark.createDataFrame(customers, CUSTOMERS_SCHEMA))


def test_validation_drops_blank_names_and_bad_amounts(spark):
    loans = [_loan(loan_id=1, customer_id="1"), _loan(loan_id=2, customer_id="2", loan_amnt="0"),
             _loan(loan_id=3, customer_id="3", annual_inc="-1"),
             _loan(loan_id=4, customer_id="4", loan_amnt="1", annual_inc="0")]
    customers = [_customer("1", "  "), _customer("2"), _customer("3"), _customer("4", "\tAna\n")]
    loan, cust = _frames(spark, loans, customers)
    rows = R.rm_report(loan, cust).collect()
    # Customer 3's income of -1 already fails the eligibility filter (> 50000).
    assert [r.customer_name for r in rows] == []
    loans[3] = _loan(loan_id=4, customer_id="4", loan_amnt="1", annual_inc="60000")
    loan, cust = _frames(spark, loans, customers)
    rows = R.rm_report(loan, cust).collect()
    assert [(r.customer_name, r.city, r.state, r.issue_d) for r in rows] == [
        ("Ana", "City", "ca", "2019-12-01")]


def test_eligibility_bounds_are_strict(spark):
    loans = [_loan(loan_id=1, customer_id="1", annual_inc="50000"),
             _loan(loan_id=2, customer_id="2", dti="30"),
             _loan(loan_id=3, customer_id="3", revol_util="90"),
             _loan(loan_id=4, customer_id="4", revol_util=None),
             _loan(loan_id=5, customer_id="5", grade="E"),
             _loan(loan_id=6, customer_id="6", loan_status="current"),
             _loan(loan_id=7, customer_id="7")]
    customers = [_customer(str(i)) for i in range(1, 8)]
    loan, cust = _frames(spark, loans, customers)
    assert [r.total_loans for r in P.retail_lending_portfolio(loan, cust).collect()] == [1]


def test_risk_flag_thresholds(spark):
    loans = [_loan(loan_id=1, customer_id="1", revol_util="60", dti="20"),
             _loan(loan_id=2, customer_id="2", revol_util="60.5", dti="0"),
             _loan(loan_id=3, customer_id="3", revol_util="0", dti="20.5")]
    loan, cust = _frames(spark, loans, [_customer(str(i), f"C{i}") for i in (1, 2, 3)])
    assert sorted(r.customer_name for r in R.risk_flags(loan, cust).collect()) == ["C2", "C3"]


def test_delinquency_filter_and_flags(spark):
    loans = [_loan(loan_id=1, customer_id="1", delinq_2yrs="0"),
             _loan(loan_id=2, customer_id="1", delinq_2yrs="0", mths_since_last_delinq=""),
             _loan(loan_id=3, customer_id="1", delinq_2yrs=None, mths_since_last_delinq="4"),
             _loan(loan_id=4, customer_id="1", delinq_2yrs="3", term="60"),
             _loan(loan_id=5, customer_id="1", delinq_2yrs="2", term="60"),
             _loan(loan_id=6, customer_id="1", delinq_2yrs="3", term="36",
                   loan_status="Charged Off"),
             _loan(loan_id=7, customer_id="1", delinq_2yrs="2.0", mths_since_last_delinq="1",
                   loan_status=None)]
    loan, cust = _frames(spark, loans, [_customer("1")])
    rows = R.delinquency_report(loan, cust).collect()
    got = sorted((r.delinq_2yrs if r.delinq_2yrs is not None else -9, r.severe, r.charged_off,
                  r.mths_since_last_delinq) for r in rows)
    assert got == [(-9, None, False, "1"), (-9, None, False, "4"), (0, False, False, ""),
                   (2, False, False, None), (3, False, True, None), (3, True, False, None)]


def test_employer_exposure_is_not_clamped(spark):
    loans = [_loan(loan_id=1, customer_id="1", loan_amnt="10000", emp_length="10+ years"),
             _loan(loan_id=2, customer_id="1", loan_amnt="10000", emp_length="n/a")]
    loan, cust = _frames(spark, loans, [_customer("1", employer="")])
    rows = sorted(R.employer_report(loan, cust).collect(), key=lambda r: r[2] or 0)
    assert rows[0].employer == "" and rows[0].risk_weighted_exposure is None
    assert rows[1].risk_weighted_exposure == pytest.approx(9500.0)


def test_watchlist_counts_top_loan_twice(spark):
    loans = [_loan(loan_id=1, customer_id="1", out_prncp="300", dti="26"),
             _loan(loan_id=2, customer_id="1", out_prncp="100")]
    loan, cust = _frames(spark, loans, [_customer("1")])
    [row] = R.watchlist_report(loan, cust).collect()
    assert (row.total_outstanding, row.net_exposure, row.loan_count) == (400.0, 700.0, 2)


def test_stress_loss_and_exposure(spark):
    base = dict(customer_id="1", out_prncp="1000", dti="25", revol_util="70", term="60",
                zip_code="95000")
    cases = {"< 1 year": 6250.0, "5 years": 1250.0, "n/a": None}
    for tenure, loss in cases.items():
        loan, cust = _frames(spark, [_loan(loan_id=1, emp_length=tenure, **base)],
                             [_customer("1")])
        [row] = R.stress_report(loan, cust).collect()
        assert row.stressed_exposure == pytest.approx(1250.0)
        assert row.stressed_loss == (pytest.approx(loss) if loss is not None else None)
        assert row.projected_loss_ratio is None and row.exposure_quintile == 1


def test_min_mths_is_a_text_minimum(spark):
    loans = [_loan(loan_id=1, customer_id="1", mths_since_last_delinq="9"),
             _loan(loan_id=2, customer_id="1", mths_since_last_delinq="10")]
    loan, cust = _frames(spark, loans, [_customer("1")])
    [row] = P.customer_profile(loan, cust).collect()
    assert row.min_mths_since_last_delinq == "10"


def test_quintiles_are_taken_over_loan_rows(spark):
    # Four flagged customers by falling exposure with 4, 1, 1 and 1 loans.
    loans = []
    loan_id = 0
    for cid, n, out in (("a", 4, "1000"), ("b", 1, "900"), ("c", 1, "800"), ("d", 1, "700")):
        for _ in range(n):
            loan_id += 1
            loans.append(_loan(loan_id=loan_id, customer_id=cid, out_prncp=out, dti="25"))
    loan, cust = _frames(spark, loans, [_customer(c) for c in "abcd"])
    got = {r.customer_id: r.exposure_quintile for r in P.portfolio_stress_test(loan, cust)
           .collect()}
    assert got == {"a": 1, "b": 3, "c": 4, "d": 5}


def test_dashboard_repeats_customer_totals_per_loan(spark):
    loans = [_loan(loan_id=i, customer_id="1", out_prncp="10") for i in (1, 2, 3)]
    loan, cust = _frames(spark, loans, [_customer("1")])
    rows = R.dashboard_report(loan, cust).collect()
    assert len(rows) == 3 and {r.total_outstanding for r in rows} == {30.0}
    assert [r.effective_rate for r in rows] == pytest.approx([0.25] * 3)


def test_top_loan_ties_go_to_smaller_loan_id(spark):
    loans = [_loan(loan_id=9, customer_id="1", loan_amnt="500", grade="B"),
             _loan(loan_id=3, customer_id="1", loan_amnt="500", grade="C")]
    loan, cust = _frames(spark, loans, [_customer("1")])
    [row] = P.retail_lending_portfolio(loan, cust).collect()
    assert row.grade == "C" and row.total_loans == 2 and row.total_amount == 1000.0


@pytest.mark.parametrize("tag", sorted(REPORT_SCHEMAS))
def test_empty_loan_gives_empty_reports_with_full_schema(spark, tag):
    loan, cust = _frames(spark, [], [_customer("1")])
    frames = R.build_reports(loan, cust)
    assert [(f.name, f.dataType) for f in frames[tag].schema.fields] == [
        (f.name, f.dataType) for f in REPORT_SCHEMAS[tag].fields]
    assert frames[tag].count() == 0


def test_query_source_and_conform(spark):
    from pyspark.sql import types as T

    from lendspark.sources.sinks import conform
    from lendspark.sources.tables import query_source
    loan, _ = _frames(spark, [_loan(loan_id=1, customer_id="1", grade="B"),
                              _loan(loan_id=2, customer_id="2", grade="A")], [])
    rows = query_source(spark, "SELECT loan_id, loan_amnt FROM {loan} WHERE grade = 'A'",
                        loan=loan)
    schema = T.StructType([T.StructField("loan_id", T.LongType()),
                           T.StructField("loan_amnt", T.DoubleType()),
                           T.StructField("missing", T.StringType())])
    shaped = conform(rows, schema)
    assert [(f.name, f.dataType) for f in shaped.schema.fields] == [
        (f.name, f.dataType) for f in schema.fields]
    assert [tuple(r) for r in shaped.collect()] == [(2, 1000.0, None)]


def test_sql_over_registered_views_matches_the_dataframe_job(spark, sf0001):
    from lendspark import jobs
    from lendspark.sources.views import register_current_state, register_tables
    register_tables(spark, sf0001, ("loan", "customers"))
    register_current_state(spark, sf0001)
    sql = spark.sql("""
        SELECT l.*, c.customer_name, c.city, c.state, c.customer_segment, c.occupation,
               c.employer, c.updated_at
        FROM loan l JOIN customers c ON l.customer_id = c.customer_id
        WHERE c.employer IS NOT NULL""").drop("customer_id").orderBy("loan_id", "loaded_at")
    job = jobs.employer_concentration(spark, sf0001).drop("customer_id")
    assert sql.count() == job.count()
    assert sql.exceptAll(job).count() == 0
    grades = spark.sql("SELECT grade, COUNT(*) AS n FROM latest_loans GROUP BY grade")
    assert {r.grade: r.n for r in grades.collect()} == {
        r.grade: r.loan_count for r in jobs.portfolio_by_grade(spark, sf0001).collect()}
