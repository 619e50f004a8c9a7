"""Reference SQL (DuckDB dialect) for the final output of the streaming jobs.

Each stream, once every loan row has arrived, must hold exactly what a batch
query over the whole ``loan`` table returns; these state that batch result.
"""

from __future__ import annotations

from lendspark.plans.book_sql import LATEST_LOAN_ROWS_SQL
from lendspark.plans.portfolio_sql import DELINQUENCY_REPORT_SQL, integer_sql, number_sql

STREAMING_DELINQUENCY_ALERTS_SQL = DELINQUENCY_REPORT_SQL

STREAMING_DEDUP_LOANS_SQL = "SELECT DISTINCT * FROM loan"

STREAMING_MONTHLY_ISSUANCE_SQL = f"""
SELECT strftime(issue_d, '%Y-%m') AS issue_month, COUNT(*) AS row_count,
       SUM({number_sql('loan_amnt')}) AS total_loan_amnt
FROM loan WHERE issue_d IS NOT NULL GROUP BY 1
"""

STREAMING_CUSTOMER_EXPOSURE_SQL = f"""
SELECT customer_id, COUNT(*) AS loan_count,
       SUM({number_sql('out_prncp')}) AS total_outstanding
FROM ({LATEST_LOAN_ROWS_SQL})
WHERE customer_id IS NOT NULL
  AND loan_status IN ('Current', 'Late (31-120 days)', 'In Grace Period')
GROUP BY customer_id
"""

STREAMING_WAITING_ALERTS_SQL = f"""
SELECT loan_id, customer_id, loaded_at, GREATEST(loaded_at, known_since) AS alerted_at
FROM loan JOIN (SELECT customer_id, MIN(updated_at) AS known_since FROM customers GROUP BY 1) USING (customer_id)
WHERE {integer_sql('delinq_2yrs')} > 0 OR mths_since_last_delinq IS NOT NULL
"""
