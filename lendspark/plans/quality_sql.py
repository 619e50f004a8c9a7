"""Reference SQL (DuckDB dialect) for the load checks and ingestion queries."""

from __future__ import annotations

from lendspark.plans.book_sql import LATEST_LOAN_ROWS_SQL
from lendspark.plans.portfolio_sql import (EMPLOYER_TOTALS_SQL, first_digits_sql, integer_sql,
                                           number_sql, strip_sql, tenure_sql)
from lendspark.schemas import LOAN_COLUMNS

NUMBER_REGEX = r"^[ \t\n\r\f\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\r\f\v]*$"

MALFORMED_NUMBERS_SQL = f"""
SELECT loan_id, loaded_at, column_name, raw_value FROM (
  UNPIVOT (SELECT loan_id, loaded_at, loan_amnt, int_rate, annual_inc, dti, revol_util,
                  out_prncp FROM loan)
  ON loan_amnt, int_rate, annual_inc, dti, revol_util, out_prncp
  INTO NAME column_name VALUE raw_value
)
WHERE raw_value IS NOT NULL AND NOT regexp_matches(raw_value, '{NUMBER_REGEX}')
"""

ORPHAN_LOANS_SQL = """
SELECT loan_id, customer_id, loaded_at,
       CASE WHEN customer_id IS NULL THEN 'null customer' ELSE 'unknown customer' END AS reason
FROM loan l
WHERE customer_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = l.customer_id)
"""

CUSTOMERS_WITHOUT_LOANS_SQL = """
SELECT customer_id, COUNT(*) AS customer_rows FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM loan l WHERE l.customer_id = c.customer_id)
GROUP BY customer_id
"""

DUPLICATE_CUSTOMER_IDS_SQL = """
SELECT a.customer_id, a.row_count, v.version_count, a.first_updated_at, a.last_updated_at
FROM (SELECT customer_id, COUNT(*) AS row_count, MIN(updated_at) AS first_updated_at,
             MAX(updated_at) AS last_updated_at
      FROM customers GROUP BY customer_id HAVING COUNT(*) >= 2) a
JOIN (SELECT customer_id, COUNT(*) AS version_count
      FROM (SELECT DISTINCT * FROM customers) GROUP BY customer_id) v
  ON a.customer_id = v.customer_id
"""

DUPLICATE_LOANS_SQL = """
SELECT a.loan_id, a.row_count, v.version_count, a.first_loaded_at, a.last_loaded_at
FROM (SELECT loan_id, COUNT(*) AS row_count, MIN(loaded_at) AS first_loaded_at,
             MAX(loaded_at) AS last_loaded_at
      FROM loan GROUP BY loan_id HAVING COUNT(*) >= 2) a
JOIN (SELECT loan_id, COUNT(*) AS version_count
      FROM (SELECT DISTINCT * FROM loan) GROUP BY loan_id) v
  ON a.loan_id = v.loan_id
"""

_CATEGORY_COLUMNS = ["grade", "sub_grade", "term", "emp_length", "home_ownership",
                     "verification_status", "loan_status", "purpose"]

CATEGORY_VALUES_SQL = (
    "SELECT column_name, value, COUNT(*) AS row_count FROM ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM loan"
                         for c in _CATEGORY_COLUMNS)
    + ") GROUP BY column_name, value"
)

LATE_ARRIVALS_SQL = """
SELECT loan_id, issue_d, loaded_at, CAST(CAST(loaded_at AS DATE) - issue_d AS INTEGER) AS days_late
FROM loan
WHERE issue_d IS NOT NULL AND CAST(loaded_at AS DATE) - issue_d > 90
"""

CLEAN_LOANS_SQL = f"""
SELECT loan_id, customer_id, {number_sql('loan_amnt')} AS loan_amnt,
       {number_sql('int_rate')} AS int_rate, {number_sql('annual_inc')} AS annual_inc,
       {number_sql('dti')} AS dti, {number_sql('revol_util')} AS revol_util,
       {number_sql('out_prncp')} AS out_prncp, {first_digits_sql('term')} AS term_months,
       {tenure_sql('emp_length')} AS tenure_years,
       {integer_sql('delinq_2yrs')} AS delinq_2yrs, grade, sub_grade, loan_status, issue_d,
       loaded_at
FROM loan
WHERE {number_sql('loan_amnt')} > 0 AND {number_sql('annual_inc')} >= 0
"""

MERGE_LOANS_INTO_BOOK_SQL = LATEST_LOAN_ROWS_SQL

TOP_EMPLOYERS_BY_EXPOSURE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_loan_amnt DESC NULLS LAST, employer) AS INTEGER)
         AS rank, employer, loan_count, total_loan_amnt
FROM ({EMPLOYER_TOTALS_SQL}) ORDER BY rank LIMIT 20
"""

EMPLOYER_CONCENTRATION_INDEX_SQL = f"""
WITH t AS (SELECT * FROM ({EMPLOYER_TOTALS_SQL}) WHERE total_loan_amnt > 0),
s AS (SELECT SUM(total_loan_amnt) AS total FROM t)
SELECT (SELECT COUNT(*) FROM t) AS employer_count, s.total AS total_loan_amnt,
       (SELECT SUM(total_loan_amnt * total_loan_amnt) FROM t) / (s.total * s.total) AS hhi,
       (SELECT employer FROM t ORDER BY total_loan_amnt DESC, employer LIMIT 1) AS top_employer,
       (SELECT MAX(total_loan_amnt) FROM t) / s.total AS top_share
FROM s
"""


def _profile_row(name: str, is_text: bool) -> str:
    col = f'"{name}"'
    blank = (f"SUM(CASE WHEN {strip_sql(col)} = '' THEN 1 ELSE 0 END)" if is_text else "0")
    return (f"SELECT '{name}' AS column_name, COUNT(*) AS row_count, "
            f"COUNT(*) - COUNT({col}) AS null_count, CAST({blank} AS BIGINT) AS blank_count, "
            f"COUNT(DISTINCT {col}) AS distinct_count FROM loan")


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_row(n, t.typeName() == "string") for n, t in LOAN_COLUMNS)
