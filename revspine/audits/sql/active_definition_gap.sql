WITH flagged AS (
    SELECT *, coalesce(account_id IS NOT NULL AND start_date <= DATE '2025-06-30'
                       AND coalesce(end_date, DATE 'infinity') > DATE '2025-06-30', false) AS in_snapshot
    FROM subscriptions
)
SELECT CASE
           WHEN is_active THEN if(in_snapshot, 'both', 'active_only')
           ELSE if(end_date IS NULL, 'cancelled_without_end', 'ends_later')
       END AS bucket,
       plan_name, count(*) AS row_count, coalesce(sum(mrr_amount), 0) AS mrr
FROM flagged
WHERE is_active OR in_snapshot
GROUP BY ALL
