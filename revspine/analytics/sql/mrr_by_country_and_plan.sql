SELECT month_start, ['country_plan', 'country', 'plan', 'total'][1 + grouping(country_code, plan_name)] AS level,
       country_code, plan_name, coalesce(sum(mrr_amount), 0) AS mrr, count(DISTINCT account_id) AS account_count
FROM running
LEFT JOIN (SELECT account_id, min(country_code) AS country_code FROM accounts GROUP BY account_id) USING (account_id)
GROUP BY month_start, CUBE (country_code, plan_name)
