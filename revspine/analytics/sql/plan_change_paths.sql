WITH records AS (
    SELECT DISTINCT account_id, start_date, subscription_id, plan_name, mrr_amount
    FROM subscriptions
    WHERE start_date <= DATE '2025-06-15'
),
steps AS (
    SELECT account_id, plan_name AS from_plan, lead(plan_name) OVER path AS to_plan,
           lead(mrr_amount) OVER path - mrr_amount AS change, lead(start_date) OVER path - start_date AS days
    FROM records
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW path AS (PARTITION BY account_id ORDER BY start_date, subscription_id, plan_name, mrr_amount)
)
SELECT from_plan, to_plan, ['downgrade', 'lateral', 'upgrade'][2 + sign(change)] AS direction, count(*) AS step_count,
       count(DISTINCT account_id) AS account_count, sum(change) AS mrr_change, avg(days) AS mean_days
FROM steps
WHERE to_plan IS NOT NULL
GROUP BY ALL
