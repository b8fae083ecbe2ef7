WITH days AS (
    SELECT account_id, day::DATE AS day, count(DISTINCT subscription_id) AS running
    FROM (
        SELECT *, unnest(range(start_date, least(end_date, DATE '2025-06-16'), INTERVAL 1 DAY)) AS day
        FROM subscriptions
        WHERE account_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT account_id, max(running) AS peak_subscriptions, first(day ORDER BY running DESC, day) AS first_peak_date,
       min(day) AS first_overlap_date, count(*) AS overlap_days
FROM days
WHERE running >= 2
GROUP BY account_id
