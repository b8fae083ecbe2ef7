WITH grid AS (
    SELECT plan_name, unnest((
        SELECT generate_series(min(start_date), DATE '2025-06-15', INTERVAL 1 DAY) FROM subscriptions
    ))::DATE AS day
    FROM subscriptions
    GROUP BY plan_name
),
served AS (
    SELECT plan_name, mrr_amount, true AS runs,
           unnest(range(start_date, least(end_date, DATE '2025-06-16'), INTERVAL 1 DAY))::DATE AS day
    FROM subscriptions
)
SELECT day, plan_name, count(runs) AS subscription_count, coalesce(sum(mrr_amount), 0) AS mrr,
       mrr - lag(mrr, 1, 0) OVER (PARTITION BY plan_name ORDER BY day) AS mrr_change
FROM (FROM grid UNION ALL BY NAME FROM served)
GROUP BY day, plan_name
