WITH grid AS (
    SELECT account_id, unnest((
        SELECT generate_series(date_trunc('month', min(start_date)), DATE '2025-09-01', INTERVAL 1 MONTH)
        FROM merged_subscriptions
    ))::DATE AS month_start
    FROM merged_subscriptions
    GROUP BY account_id
),
totals AS (
    SELECT g.account_id, month_start, coalesce(sum(mrr_amount), 0)::DECIMAL(27, 10) AS c
    FROM grid g
    LEFT JOIN merged_subscriptions s ON s.account_id = g.account_id AND start_date <= last_day(month_start)
        AND last_day(month_start) < coalesce(end_date, DATE 'infinity')
    GROUP BY ALL
)
SELECT account_id, month_start, c AS current_mrr, p AS previous_mrr,
       CASE
           WHEN c > 0 AND p = 0 THEN if(paying_months > 1, 'reactivated', 'new')
           WHEN c = 0 AND p > 0 THEN 'churned'
           WHEN c > 0 AND p > 0 THEN ['contraction', 'retained', 'expansion'][2 + sign(c - p)]
           ELSE 'no_activity'
       END AS mrr_movement_category
FROM (
    SELECT *, lag(c, 1, 0) OVER history AS p, count_if(c > 0) OVER history AS paying_months
    FROM totals
    WINDOW history AS (PARTITION BY account_id ORDER BY month_start)
)
