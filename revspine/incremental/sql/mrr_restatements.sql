WITH sides AS (
    SELECT *, false AS is_restated FROM subscriptions
    UNION ALL BY NAME SELECT *, true AS is_restated FROM merged_subscriptions
)
SELECT account_id, month_start,
       coalesce(sum(mrr_amount) FILTER (NOT is_restated), 0)::DECIMAL(27, 10) AS reported_mrr,
       coalesce(sum(mrr_amount) FILTER (is_restated), 0)::DECIMAL(27, 10) AS restated_mrr,
       (restated_mrr - reported_mrr)::DECIMAL(28, 10) AS difference
FROM (
    SELECT *, unnest(generate_series(date_trunc('month', start_date), DATE '2025-05-01', INTERVAL 1 MONTH))::DATE
                  AS month_start
    FROM sides
)
WHERE account_id IS NOT NULL AND last_day(month_start) < coalesce(end_date, DATE 'infinity')
GROUP BY account_id, month_start
HAVING difference <> 0
