SELECT country_code, month_start, sum(total_mrr) AS actual_mrr
FROM account_totals
JOIN (SELECT account_id, min(country_code) AS country_code FROM accounts GROUP BY ALL) USING (account_id)
WHERE country_code IS NOT NULL AND month_start BETWEEN DATE '2024-11-01' AND DATE '2025-05-01'
GROUP BY country_code, month_start
QUALIFY first(actual_mrr) OVER (PARTITION BY country_code ORDER BY month_start) > 0 AND month_start > DATE '2024-11-01'
