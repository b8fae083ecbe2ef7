SELECT country_code, sum(total_mrr)::DOUBLE AS last_known_mrr
FROM account_totals
JOIN (SELECT account_id, min(country_code) AS country_code FROM accounts GROUP BY ALL) USING (account_id)
WHERE month_start = DATE '2024-11-01'
GROUP BY country_code
