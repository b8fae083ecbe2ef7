WITH waits AS (
    SELECT signup_date, if(first_start < signup_date, 0, first_start - signup_date) AS wait
    FROM (SELECT account_id, min(account_created_at)::DATE AS signup_date FROM accounts GROUP BY account_id)
    LEFT JOIN (
        SELECT account_id, min(start_date) AS first_start
        FROM subscriptions
        WHERE start_date <= DATE '2025-06-15'
        GROUP BY account_id
    ) USING (account_id)
    WHERE account_id IS NOT NULL AND signup_date <= DATE '2025-06-15'
)
SELECT date_trunc('month', signup_date)::DATE AS signup_month, count(*) AS account_count,
       count(wait) AS converted_count, count(*) FILTER (wait <= 30) AS converted_in_30_days,
       converted_count / account_count AS conversion_rate, median(wait::DOUBLE) AS median_wait_days
FROM waits
GROUP BY signup_month
