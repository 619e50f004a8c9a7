"""Reference SQL (DuckDB dialect) for the loan-book analytics over the latest loan state.

Views ``loan`` and ``customers`` hold the raw tables.  Latest rows are found
with a window here, where the Spark code uses a grouped maximum and a
semi-join.
"""

from __future__ import annotations

from lendspark.plans.portfolio_sql import integer_sql, number_sql

LATEST_LOAN_ROWS_SQL = """
SELECT DISTINCT * EXCLUDE (mx) FROM (
  SELECT *, MAX(loaded_at) OVER (PARTITION BY loan_id) AS mx FROM loan
) WHERE loaded_at = mx
"""

CUSTOMERS_CURRENT_SQL = """
SELECT DISTINCT * EXCLUDE (mx) FROM (
  SELECT *, MAX(updated_at) OVER (PARTITION BY customer_id) AS mx FROM customers
) WHERE updated_at = mx
"""

_L = f"({LATEST_LOAN_ROWS_SQL})"
_ACTIVE = "loan_status IN ('Current', 'Late (31-120 days)', 'In Grace Period')"

PORTFOLIO_BY_GRADE_SQL = f"""
SELECT grade, COUNT(*) AS loan_count, SUM({number_sql('loan_amnt')}) AS total_loan_amnt,
       AVG({number_sql('int_rate')}) AS avg_int_rate,
       SUM({number_sql('out_prncp')}) AS total_outstanding
FROM {_L} GROUP BY grade
"""

CHARGE_OFF_RATE_BY_SUB_GRADE_SQL = f"""
SELECT sub_grade, COUNT(*) AS finished_count,
       CAST(SUM(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) AS BIGINT)
         AS charged_off_count,
       SUM(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) / COUNT(*)
         AS charge_off_rate
FROM {_L} WHERE loan_status IN ('Fully Paid', 'Charged Off') GROUP BY sub_grade
"""

VINTAGE_CHARGE_OFF_SQL = f"""
SELECT strftime(issue_d, '%Y-%m') AS issue_month, grade, COUNT(*) AS loan_count,
       CAST(SUM(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) AS BIGINT)
         AS charged_off_count,
       SUM(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) / COUNT(*)
         AS charge_off_rate
FROM {_L} WHERE issue_d IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_ISSUANCE_SQL = f"""
SELECT strftime(issue_d, '%Y-%m') AS issue_month, COUNT(*) AS loan_count,
       SUM({number_sql('loan_amnt')}) AS total_loan_amnt,
       COUNT(DISTINCT customer_id) AS distinct_customers
FROM {_L} WHERE issue_d IS NOT NULL GROUP BY 1
"""

EXPOSURE_BY_STATE_SQL = f"""
SELECT upper(trim(c.state)) AS state, COUNT(DISTINCT l.customer_id) AS customer_count,
       COUNT(*) AS loan_count, SUM({number_sql('l.out_prncp')}) AS total_outstanding
FROM {_L} l JOIN ({CUSTOMERS_CURRENT_SQL}) c ON l.customer_id = c.customer_id
WHERE l.{_ACTIVE} GROUP BY 1
"""

ZIP3_EXPOSURE_SQL = f"""
SELECT zip3, loan_count, total_outstanding,
       total_outstanding / SUM(total_outstanding) OVER () AS share
FROM (
  SELECT CASE WHEN regexp_matches(substr(zip_code, 1, 3), '^[0-9]{{3}}$')
              THEN substr(zip_code, 1, 3) END AS zip3,
         COUNT(*) AS loan_count, SUM({number_sql('out_prncp')}) AS total_outstanding
  FROM {_L} WHERE {_ACTIVE} GROUP BY 1
)
"""

SEGMENT_EXPOSURE_SQL = f"""
SELECT c.customer_segment, COUNT(DISTINCT l.customer_id) AS customer_count,
       COUNT(*) AS loan_count, SUM({number_sql('l.out_prncp')}) AS total_outstanding,
       AVG({number_sql('l.int_rate')}) AS avg_int_rate
FROM {_L} l JOIN ({CUSTOMERS_CURRENT_SQL}) c ON l.customer_id = c.customer_id
WHERE l.{_ACTIVE} GROUP BY 1
"""

TOP_CUSTOMERS_BY_OUTSTANDING_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_outstanding DESC NULLS LAST, customer_id)
            AS INTEGER) AS rank,
       customer_id, loan_count, total_outstanding
FROM (
  SELECT customer_id, COUNT(*) AS loan_count,
         SUM({number_sql('out_prncp')}) AS total_outstanding
  FROM {_L} WHERE {_ACTIVE} AND customer_id IS NOT NULL GROUP BY customer_id
)
ORDER BY rank LIMIT 100
"""

PURPOSE_MIX_SQL = f"""
SELECT purpose, COUNT(*) AS loan_count, SUM({number_sql('loan_amnt')}) AS total_loan_amnt,
       CAST(SUM(CASE WHEN loan_status = 'Charged Off' THEN 1 ELSE 0 END) AS BIGINT)
         AS charged_off_count
FROM {_L} GROUP BY purpose
"""

DTI_BAND_DELINQUENCY_SQL = f"""
SELECT band, COUNT(*) AS loan_count, CAST(SUM(d) AS BIGINT) AS delinquent_count,
       SUM(d) / COUNT(*) AS delinquent_rate
FROM (
  SELECT CASE WHEN {number_sql('dti')} IS NULL THEN 'unknown'
              WHEN {number_sql('dti')} < 0 THEN 'under 0'
              WHEN {number_sql('dti')} < 10 THEN '0-10'
              WHEN {number_sql('dti')} < 20 THEN '10-20'
              WHEN {number_sql('dti')} < 30 THEN '20-30'
              WHEN {number_sql('dti')} < 40 THEN '30-40'
              ELSE '40+' END AS band,
         CASE WHEN {integer_sql('delinq_2yrs')} > 0 THEN 1 ELSE 0 END AS d
  FROM {_L}
) GROUP BY band
"""

EMPLOYER_NAME_VARIANTS_SQL = """
SELECT normalized_employer, COUNT(DISTINCT employer) AS variant_count,
       COUNT(DISTINCT customer_id) AS customer_count
FROM (
  SELECT regexp_replace(regexp_replace(trim(lower(employer)), '\\s+', ' ', 'g'), '\\.+$', '')
           AS normalized_employer, employer, customer_id
  FROM customers
)
WHERE normalized_employer IS NOT NULL AND normalized_employer <> ''
GROUP BY normalized_employer HAVING COUNT(DISTINCT employer) >= 2
"""

STATUS_TRANSITIONS_SQL = """
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT loan_id) AS loans
FROM (
  SELECT loan_id,
         LAG(loan_status) OVER (PARTITION BY loan_id ORDER BY loaded_at, loan_status NULLS FIRST)
           AS from_status,
         loan_status AS to_status,
         ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY loaded_at, loan_status NULLS FIRST)
           AS n
  FROM (SELECT DISTINCT loan_id, loaded_at, loan_status FROM loan)
) WHERE n > 1
GROUP BY from_status, to_status
"""
