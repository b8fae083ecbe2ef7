SELECT subscription_id, cancelled_at, count(*) AS failure_count, count(DISTINCT invoice_id) AS invoice_count,
       max(changed_at) AS last_failed_at
FROM (SELECT DISTINCT subscription_id, cancelled_at FROM subscription_events WHERE NOT is_deleted)
JOIN invoice_events USING (subscription_id)
WHERE NOT is_deleted AND invoice_status = 'failed' AND changed_at BETWEEN cancelled_at - INTERVAL 30 DAY AND cancelled_at
GROUP BY subscription_id, cancelled_at
