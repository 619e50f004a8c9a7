"""Reference SQL (DuckDB dialect) for recoveries and loan survival, over views ``loan`` and ``recoveries``."""

from __future__ import annotations

from lendspark.plans.book_sql import LATEST_LOAN_ROWS_SQL
from lendspark.plans.portfolio_sql import number_sql

_MONTHS = "(12 * (YEAR({1}) - YEAR({0})) + MONTH({1}) - MONTH({0}))"

RECOVERY_CURVE_SQL = f"""
WITH lost AS (
  SELECT loan_id, grade, last_pymnt_d, {number_sql('funded_amnt')} - total_pymnt AS loss
  FROM ({LATEST_LOAN_ROWS_SQL}) WHERE loan_status = 'Charged Off' AND last_pymnt_d IS NOT NULL
),
unpaid AS (SELECT grade, SUM(CASE WHEN loss < 0 THEN 0 ELSE loss END) AS unpaid FROM lost GROUP BY grade),
paid AS (SELECT DISTINCT * FROM recoveries WHERE recovered_on IS NOT NULL),
monthly AS (
  SELECT grade, CAST({_MONTHS.format('last_pymnt_d', 'recovered_on')} AS INTEGER) AS months_since,
         SUM(COALESCE({number_sql('amount')}, 0)) AS recovered
  FROM lost JOIN paid USING (loan_id) GROUP BY ALL
),
summed AS (SELECT *, SUM(recovered) OVER (PARTITION BY grade ORDER BY months_since) AS cumulative_recovered FROM monthly)
SELECT s.grade, months_since, recovered, cumulative_recovered, cumulative_recovered / NULLIF(unpaid, 0) AS recovery_rate
FROM summed s JOIN unpaid u ON s.grade IS NOT DISTINCT FROM u.grade
"""

TIME_TO_CHARGE_OFF_SQL = f"""
WITH seen AS (
  SELECT grade, CAST(GREATEST({_MONTHS.format('issue_d', 'last_pymnt_d')}, 0) AS INTEGER) AS m,
         COALESCE(loan_status = 'Charged Off', FALSE) AS lost
  FROM ({LATEST_LOAN_ROWS_SQL}) WHERE issue_d IS NOT NULL AND last_pymnt_d IS NOT NULL
),
months AS (SELECT grade, m, COUNT(*) AS charged_off FROM seen WHERE lost GROUP BY grade, m),
risk AS (
  SELECT x.grade, x.m, x.charged_off, COUNT(*) AS at_risk FROM months x
  JOIN seen s ON s.grade IS NOT DISTINCT FROM x.grade AND s.m >= x.m GROUP BY ALL
)
SELECT grade, m AS months_on_book, at_risk, charged_off,
       PRODUCT(1 - charged_off / at_risk) OVER (PARTITION BY grade ORDER BY m) AS survival
FROM risk
"""
