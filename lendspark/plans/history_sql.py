"""Reference SQL (DuckDB dialect) for past states of the loan book, over views ``loan`` and ``customers``."""

from __future__ import annotations

from lendspark.plans.portfolio_sql import number_sql

LOANS_WITH_BORROWER_AS_OF_SQL = """
WITH l AS (SELECT loan_id, customer_id, loaded_at, ROW_NUMBER() OVER () AS n FROM loan),
known AS (
  SELECT l.n, MAX(c.updated_at) AS known_since FROM l JOIN customers c
  ON c.customer_id = l.customer_id AND c.updated_at <= l.loaded_at GROUP BY l.n
)
SELECT l.loan_id, l.customer_id, l.loaded_at, c.customer_name, c.city, c.state, c.customer_segment, c.occupation,
       c.employer, c.updated_at AS known_since
FROM l LEFT JOIN known k ON k.n = l.n
LEFT JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = l.customer_id AND c.updated_at = k.known_since
"""


def _book_before(date: str) -> str:
    """Per customer the current loans of the book before a date: balance, and whether a limit is exceeded."""
    return f"""
  SELECT customer_id, SUM({number_sql('out_prncp')}) AS outstanding,
         BOOL_OR(COALESCE({number_sql('dti')} > 25, FALSE) OR COALESCE({number_sql('revol_util')} > 75, FALSE)) AS listed
  FROM (SELECT DISTINCT * FROM loan JOIN (
          SELECT loan_id, MAX(loaded_at) AS loaded_at FROM loan WHERE loaded_at < TIMESTAMP '{date}' GROUP BY loan_id)
        USING (loan_id, loaded_at))
  WHERE loan_status = 'Current' AND customer_id IN (SELECT customer_id FROM customers) GROUP BY customer_id"""


WATCHLIST_CHANGES_SQL = f"""
WITH b AS ({_book_before('2020-10-01')}), a AS ({_book_before('2021-01-01')})
SELECT COALESCE(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN NOT COALESCE(b.listed, FALSE) THEN 'entered' WHEN COALESCE(a.listed, FALSE) THEN 'stayed' ELSE 'left' END
         AS change,
       b.outstanding AS outstanding_before, a.outstanding AS outstanding_after
FROM a FULL JOIN b ON a.customer_id = b.customer_id WHERE COALESCE(a.listed, FALSE) OR COALESCE(b.listed, FALSE)
"""

MONTHLY_BOOK_MOVEMENTS_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at) AS m FROM loan),
latest AS (
  SELECT m, loan_id, MAX(loaded_at) AS loaded_at, MIN(loaded_at) >= m AS is_new
  FROM months JOIN loan ON loaded_at < m + INTERVAL 1 MONTH GROUP BY m, loan_id
),
book AS (
  SELECT m, loan_id, is_new, SUM(COALESCE({number_sql('out_prncp')}, 0)) AS balance
  FROM latest JOIN (SELECT DISTINCT * FROM loan) USING (loan_id, loaded_at) GROUP BY ALL
),
closed AS (
  SELECT m, SUM(balance) AS closing, COUNT(*) FILTER (is_new) AS new_loans,
         COALESCE(SUM(balance) FILTER (is_new), 0) AS new_balance
  FROM book GROUP BY m
),
opened AS (SELECT *, COALESCE(LAG(closing) OVER (ORDER BY m), 0) AS opening FROM closed)
SELECT strftime(m, '%Y-%m') AS month, ROUND(opening, 2) AS opening_balance, new_loans, ROUND(new_balance, 2) AS new_balance,
       ROUND(closing - opening - new_balance, 2) AS changed_balance, ROUND(closing, 2) AS closing_balance
FROM opened
"""

CUSTOMER_EXPOSURE_HISTORY_SQL = f"""
WITH months AS (SELECT DISTINCT date_trunc('month', loaded_at) AS m FROM loan),
latest AS (
  SELECT m, loan_id, MAX(loaded_at) AS loaded_at FROM months JOIN loan ON loaded_at < m + INTERVAL 1 MONTH GROUP BY ALL
),
totals AS (
  SELECT m, customer_id, COUNT(*) AS loan_count, SUM({number_sql('out_prncp')}) AS total_outstanding
  FROM latest JOIN (SELECT DISTINCT * FROM loan) USING (loan_id, loaded_at)
  WHERE loan_status IN ('Current', 'Late (31-120 days)', 'In Grace Period') AND customer_id IS NOT NULL GROUP BY ALL
),
states AS (
  SELECT customer_id, m, COALESCE(loan_count, 0) AS loan_count, total_outstanding
  FROM (SELECT DISTINCT customer_id FROM totals) CROSS JOIN months LEFT JOIN totals USING (customer_id, m)
),
compared AS (
  SELECT *, LAG(loan_count, 1, 0) OVER w AS count_before, LAG(total_outstanding) OVER w AS total_before
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY m)
)
SELECT customer_id, strftime(m, '%Y-%m') AS month, loan_count, total_outstanding FROM compared
WHERE loan_count <> count_before OR ROUND(total_outstanding, 2) IS DISTINCT FROM ROUND(total_before, 2)
"""
