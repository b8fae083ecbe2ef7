SELECT end_date IS NOT NULL AS has_end_date, cancelled_at IS NOT NULL AS has_cancelled_at, count(*) AS row_count,
       count(*) FILTER (end_date > DATE '2025-06-15') AS future_end_count,
       count(*) FILTER (end_date < start_date) AS end_before_start_count,
       count(*) FILTER (end_date <= last_day(start_date)) AS never_at_month_end_count,
       count(*) FILTER (cancelled_at::DATE > end_date) AS late_notice_count
FROM subscriptions
GROUP BY ALL
