WITH failed AS (
    SELECT invoice_id, min(changed_at) AS first_failed_at, count(*) AS failure_count,
           first_failed_at + INTERVAL 14 DAY AS deadline
    FROM invoice_events
    WHERE NOT is_deleted AND invoice_status = 'failed'
    GROUP BY invoice_id
)
SELECT invoice_id, first_failed_at, failure_count,
       min(changed_at) FILTER (changed_at BETWEEN first_failed_at AND deadline) AS recovered_at,
       CASE
           WHEN recovered_at IS NOT NULL THEN 'recovered'
           WHEN deadline < TIMESTAMP '2025-09-16 00:00:00' THEN 'overdue'
           ELSE 'waiting'
       END AS outcome
FROM failed LEFT JOIN (FROM invoice_events WHERE NOT is_deleted AND invoice_status = 'paid') USING (invoice_id)
GROUP BY invoice_id, first_failed_at, failure_count, deadline
