WITH members AS (
    SELECT *, min(month_start) FILTER (total_mrr > 0) OVER (PARTITION BY account_id) AS cohort_month
    FROM account_totals
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS months_since, count(*) AS cohort_size,
       count(*) FILTER (total_mrr > 0) AS paying_accounts, sum(total_mrr) * 12 AS arr,
       arr / first(arr) OVER (PARTITION BY cohort_month ORDER BY month_start) AS arr_retention
FROM members
WHERE month_start >= cohort_month
GROUP BY cohort_month, month_start
