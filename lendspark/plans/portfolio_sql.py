"""Reference SQL (DuckDB dialect) for the portfolio queries and reports.

Each constant states, independently of the DataFrame code, what a query
returns over views named ``loan`` and ``customers``.  The tests run them in
DuckDB and compare with the Spark results.  They use plain windows and
``NTILE`` where the Spark code uses grouped aggregates and range-partitioned
running totals, so they check those rewrites too.
"""

from __future__ import annotations


def number_sql(column: str) -> str:
    """DuckDB expression: the double of plain decimal text, else NULL."""
    return (f"CASE WHEN regexp_matches({column}, "
            r"'^[ \t\n\r\f\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\r\f\v]*$') "
            f"THEN TRY_CAST(trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) "
            f"|| chr(13)) AS DOUBLE) END")


def integer_sql(column: str) -> str:
    """DuckDB expression: the integer of sign-and-digits text, else NULL."""
    return (f"CASE WHEN regexp_matches({column}, "
            r"'^[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*$') "
            f"THEN TRY_CAST(trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) "
            f"|| chr(13)) AS BIGINT) END")


def first_digits_sql(column: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({column}, '([0-9]+)', 1), '') AS INTEGER)"


def tenure_sql(column: str) -> str:
    return (f"CASE WHEN starts_with({column}, '<') THEN 0.0 "
            f"ELSE CAST({first_digits_sql(column)} AS DOUBLE) END")


# Python's str.strip() white space, as a DuckDB string expression.
_WS_CODES = [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195,
             8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288]
UNICODE_SPACE_SQL = " || ".join(f"chr({c})" for c in _WS_CODES)


def strip_sql(column: str) -> str:
    return f"trim({column}, {UNICODE_SPACE_SQL})"


_N = {c: number_sql(f"l.{c}") for c in
      ("loan_amnt", "int_rate", "annual_inc", "dti", "revol_util", "out_prncp", "delinq_2yrs")}

LOAN_COLS = ("l.loan_id, l.customer_id, l.loan_amnt, l.funded_amnt, l.term, l.int_rate, "
             "l.installment, l.grade, l.sub_grade, l.emp_length, l.home_ownership, "
             "l.annual_inc, l.verification_status, l.issue_d, l.loan_status, l.purpose, "
             "l.title, l.zip_code, l.addr_state, l.dti, l.delinq_2yrs, "
             "l.mths_since_last_delinq, l.revol_util, l.out_prncp, l.total_pymnt, "
             "l.last_pymnt_d, l.\"desc\", l.loaded_at")
LOAN_COLS_BARE = LOAN_COLS.replace("l.", "")
CUST_ATTRS = "customer_name, city, state, customer_segment, occupation, employer"

JOINED = f"""
SELECT {LOAN_COLS}, c.customer_name, c.city, c.state, c.customer_segment, c.occupation,
       c.employer, c.updated_at,
       {_N['loan_amnt']} AS n_loan_amnt, {_N['int_rate']} AS n_int_rate,
       {_N['annual_inc']} AS n_annual_inc, {_N['dti']} AS n_dti,
       {_N['revol_util']} AS n_revol_util, {_N['out_prncp']} AS n_out_prncp,
       {_N['delinq_2yrs']} AS n_delinq_2yrs
FROM loan l JOIN customers c ON l.customer_id = c.customer_id
"""

PORTFOLIO_TOP = f"""
WITH j AS ({JOINED}),
e AS (
  SELECT * FROM j
  WHERE loan_status = 'Current' AND verification_status IN ('Verified', 'Source Verified')
    AND n_annual_inc > 50000 AND n_dti < 30 AND grade IN ('A', 'B', 'C', 'D')
    AND n_revol_util < 90
),
r AS (
  SELECT *,
    COUNT(*) OVER (PARTITION BY customer_id) AS total_loans,
    SUM(n_loan_amnt) OVER (PARTITION BY customer_id) AS total_amount,
    AVG(n_int_rate) OVER (PARTITION BY customer_id) AS avg_interest,
    ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n_loan_amnt DESC NULLS LAST,
                       loan_id ASC, loaded_at DESC, updated_at DESC) AS rn
  FROM e
)
SELECT customer_id, customer_name, city, state, occupation, employer, customer_segment,
       grade, sub_grade, n_loan_amnt AS loan_amnt, n_annual_inc AS annual_inc, n_dti AS dti,
       n_revol_util AS revol_util, n_out_prncp AS out_prncp, total_loans, total_amount,
       avg_interest, issue_d
FROM r WHERE rn = 1
"""

RETAIL_LENDING_PORTFOLIO_SQL = f"""
SELECT * EXCLUDE (customer_id) FROM ({PORTFOLIO_TOP})
ORDER BY total_amount DESC, avg_interest DESC, annual_inc DESC, customer_name ASC
"""

_CLEANED = f"""
SELECT * REPLACE ({strip_sql('customer_name')} AS customer_name, {strip_sql('city')} AS city,
                  {strip_sql('state')} AS state, {strip_sql('occupation')} AS occupation,
                  {strip_sql('employer')} AS employer)
FROM ({PORTFOLIO_TOP})
"""

RM_REPORT_SQL = f"""
SELECT customer_name, city, state, occupation, employer, customer_segment, grade, loan_amnt,
       annual_inc, total_loans, total_amount, avg_interest,
       strftime(issue_d, '%Y-%m-%d') AS issue_d
FROM ({_CLEANED})
WHERE customer_name <> '' AND loan_amnt > 0 AND annual_inc >= 0
"""

RISK_FLAGS_SQL = f"""
SELECT customer_name, grade, sub_grade, dti, revol_util, out_prncp, avg_interest
FROM ({_CLEANED})
WHERE customer_name <> '' AND loan_amnt > 0 AND annual_inc >= 0
  AND (revol_util > 60 OR dti > 20)
"""

_DASHBOARD_ROWS = f"""
WITH j AS ({JOINED}), cur AS (SELECT * FROM j WHERE loan_status = 'Current'),
m AS (
  SELECT customer_id, COUNT(*) AS total_loans, SUM(n_loan_amnt) AS total_amount,
         AVG(n_int_rate) AS avg_interest, MAX(n_dti) AS max_dti,
         MAX(n_revol_util) AS max_revol_util, SUM(n_out_prncp) AS total_outstanding
  FROM cur GROUP BY customer_id
)
SELECT cur.customer_id, cur.customer_name, m.total_loans, m.total_amount, m.avg_interest,
       m.max_dti, m.max_revol_util, m.total_outstanding, cur.emp_length
FROM cur JOIN m ON cur.customer_id = m.customer_id
"""

CUSTOMER_RISK_DASHBOARD_SQL = f"SELECT * FROM ({_DASHBOARD_ROWS}) ORDER BY total_amount DESC"

DASHBOARD_REPORT_SQL = f"""
SELECT customer_id, customer_name, total_loans, total_amount, avg_interest,
       ({tenure_sql('emp_length')}) * CAST(0.05 AS DOUBLE) AS effective_rate,
       max_dti, max_revol_util, total_outstanding
FROM ({_DASHBOARD_ROWS}) WHERE total_outstanding > 0
"""

_ALL_JOINED = f"""
SELECT {LOAN_COLS}, c.customer_name, c.city, c.state, c.customer_segment, c.occupation,
       c.employer, c.updated_at
FROM loan l JOIN customers c ON l.customer_id = c.customer_id
"""

DELINQUENCY_ALERTS_SQL = f"""
SELECT * FROM ({_ALL_JOINED})
WHERE {integer_sql('delinq_2yrs')} > 0 OR mths_since_last_delinq IS NOT NULL
"""

DELINQUENCY_REPORT_SQL = f"""
SELECT customer_id, customer_name, {integer_sql('delinq_2yrs')} AS delinq_2yrs,
       mths_since_last_delinq, loan_status,
       ({integer_sql('delinq_2yrs')} > 2 AND {first_digits_sql('term')} > 36) AS severe,
       coalesce(loan_status = 'Charged Off', false) AS charged_off
FROM ({DELINQUENCY_ALERTS_SQL})
"""

EMPLOYER_CONCENTRATION_SQL = f"SELECT * FROM ({_ALL_JOINED}) WHERE employer IS NOT NULL"

EMPLOYER_REPORT_SQL = f"""
SELECT employer, {number_sql('loan_amnt')} AS loan_amnt,
       {number_sql('loan_amnt')} * (CAST(1.05 AS DOUBLE)
         - ({tenure_sql('emp_length')}) * CAST(0.01 AS DOUBLE)) AS risk_weighted_exposure
FROM ({EMPLOYER_CONCENTRATION_SQL})
"""

EMPLOYER_TOTALS_SQL = f"""
SELECT employer, COUNT(*) AS loan_count, SUM(loan_amnt) AS total_loan_amnt,
       SUM(risk_weighted_exposure) AS total_risk_weighted_exposure
FROM ({EMPLOYER_REPORT_SQL}) GROUP BY employer
"""

_WATCHLIST = f"""
WITH j AS ({JOINED}), cur AS (SELECT * FROM j WHERE loan_status = 'Current'),
r AS (
  SELECT *,
    MAX(n_dti) OVER (PARTITION BY customer_id) AS max_dti,
    MAX(n_revol_util) OVER (PARTITION BY customer_id) AS max_revol_util,
    SUM(n_out_prncp) OVER (PARTITION BY customer_id) AS total_outstanding,
    COUNT(*) OVER (PARTITION BY customer_id) AS loan_count,
    ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n_out_prncp DESC NULLS LAST,
                       loan_id ASC, loaded_at DESC, updated_at DESC) AS rn
  FROM cur
)
SELECT * FROM r WHERE rn = 1 AND (max_dti > 25 OR max_revol_util > 75)
"""

HIGH_RISK_WATCHLIST_SQL = f"""
SELECT {LOAN_COLS_BARE}, {CUST_ATTRS}, max_dti, max_revol_util, total_outstanding,
       loan_count, rn
FROM ({_WATCHLIST}) ORDER BY total_outstanding DESC
"""

WATCHLIST_REPORT_SQL = f"""
SELECT customer_id, customer_name, grade, sub_grade, max_dti, max_revol_util,
       total_outstanding, n_out_prncp + total_outstanding AS net_exposure, loan_count
FROM ({_WATCHLIST})
"""

AVG_EXPOSURE_PER_LOAN_SQL = f"""
SELECT customer_id, total_outstanding, loan_count,
       CASE WHEN loan_count <> 0 THEN total_outstanding / loan_count END
         AS avg_exposure_per_loan
FROM ({_WATCHLIST})
"""

_STRESSED = f"""
WITH j AS ({JOINED}),
b AS (SELECT * FROM j WHERE loan_status IN ('Current', 'Late (31-120 days)', 'In Grace Period')),
agg AS (
  SELECT customer_id, SUM(n_out_prncp) AS total_outstanding,
         SUM(n_loan_amnt) AS total_originated, AVG(n_int_rate) AS avg_int_rate,
         COUNT(*) AS loan_count, MAX(n_delinq_2yrs) AS max_delinq, MAX(n_dti) AS max_dti,
         MAX(n_revol_util) AS max_revol_util,
         MIN(mths_since_last_delinq) AS min_mths_since_last_delinq
  FROM b GROUP BY customer_id
),
s AS (
  SELECT b.*, a.* EXCLUDE (customer_id),
    a.total_outstanding * (1 + a.max_dti / 100) AS stressed_exposure,
    ROW_NUMBER() OVER (PARTITION BY b.customer_id ORDER BY b.n_out_prncp DESC NULLS LAST,
                       b.loan_id, b.loaded_at DESC, b.updated_at DESC) AS rn,
    NTILE(5) OVER (ORDER BY a.total_outstanding DESC NULLS LAST, b.customer_id,
                   b.n_out_prncp DESC NULLS LAST, b.loan_id, b.loaded_at DESC,
                   b.updated_at DESC) AS exposure_quintile
  FROM b JOIN agg a ON b.customer_id = a.customer_id
  WHERE a.max_dti > 20 OR a.max_revol_util > 60
)
SELECT * FROM s WHERE rn = 1
"""

PORTFOLIO_STRESS_TEST_SQL = f"""
SELECT {LOAN_COLS_BARE}, {CUST_ATTRS}, total_outstanding, total_originated, avg_int_rate,
       loan_count, max_delinq, max_dti, max_revol_util, min_mths_since_last_delinq,
       stressed_exposure, CAST(rn AS BIGINT) AS rn,
       CAST(exposure_quintile AS BIGINT) AS exposure_quintile
FROM ({_STRESSED}) ORDER BY stressed_exposure DESC
"""

STRESS_REPORT_SQL = f"""
SELECT customer_id, customer_name, grade, CAST(exposure_quintile AS BIGINT) AS exposure_quintile,
       loan_count, total_outstanding, stressed_exposure,
       CASE WHEN ({tenure_sql('emp_length')}) IS NOT NULL THEN
         stressed_exposure * ({first_digits_sql('term')} / CAST(12.0 AS DOUBLE))
           / greatest({tenure_sql('emp_length')}, CAST(1.0 AS DOUBLE)) END AS stressed_loss,
       CAST(NULL AS DOUBLE) AS projected_loss_ratio
FROM ({_STRESSED})
WHERE max_dti > 20 AND max_revol_util > 60
  AND {integer_sql("translate(zip_code, 'x', '9')")} > 90000
"""

CUSTOMER_PROFILE_SQL = f"""
WITH j AS ({JOINED})
SELECT customer_id, COUNT(*) AS loan_count, SUM(n_loan_amnt) AS total_amount,
       SUM(n_out_prncp) AS total_outstanding, AVG(n_int_rate) AS avg_int_rate,
       MAX(n_dti) AS max_dti, MAX(n_revol_util) AS max_revol_util,
       MAX(n_delinq_2yrs) AS max_delinq,
       MIN(mths_since_last_delinq) AS min_mths_since_last_delinq
FROM j GROUP BY customer_id
"""

CUSTOMER_EXPOSURE_QUINTILES_SQL = f"""
WITH j AS ({JOINED}),
a AS (
  SELECT customer_id, COUNT(*) AS loan_count, SUM(n_out_prncp) AS total_outstanding
  FROM j WHERE loan_status IN ('Current', 'Late (31-120 days)', 'In Grace Period')
  GROUP BY customer_id
)
SELECT customer_id, loan_count, total_outstanding,
       CAST(NTILE(5) OVER (ORDER BY total_outstanding DESC NULLS LAST, customer_id)
            AS BIGINT) AS exposure_quintile
FROM a
"""
