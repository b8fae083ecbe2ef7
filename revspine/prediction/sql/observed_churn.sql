SELECT account_id, NOT bool_or(month_start = DATE '2025-05-01') AS churned
FROM running
GROUP BY account_id
HAVING bool_or(month_start = DATE '2025-02-01')
