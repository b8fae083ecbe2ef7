SELECT month_start, plan_name, count(*) AS subscription_count, coalesce(sum(mrr_amount), 0) AS committed_mrr,
       coalesce(sum(mrr_amount) FILTER (cancelled_at IS NOT NULL), 0) AS under_notice_mrr
FROM (
    SELECT *, unnest(generate_series(DATE '2025-06-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM subscriptions
)
WHERE account_id IS NOT NULL AND start_date <= last_day(month_start)
    AND last_day(month_start) < coalesce(end_date, DATE 'infinity')
GROUP BY month_start, plan_name
