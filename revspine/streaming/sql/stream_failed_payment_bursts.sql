WITH failures AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY account_id ORDER BY changed_at) + INTERVAL 72 HOUR
                  AS follows_pause
    FROM invoice_events
    WHERE NOT is_deleted AND invoice_status = 'failed' AND account_id IS NOT NULL
)
SELECT account_id, min(changed_at) AS first_failed_at, max(changed_at) AS last_failed_at, count(*) AS failure_count,
       count(DISTINCT invoice_id) AS invoice_count
FROM (SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY account_id ORDER BY changed_at) AS burst FROM failures)
GROUP BY account_id, burst
