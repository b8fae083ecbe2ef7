SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, currency,
       count(*) FILTER (invoice_status = 'paid') AS paid_count,
       count(*) FILTER (invoice_status = 'failed') AS failed_count, failed_count / count(*) AS failure_rate
FROM (SELECT *, (changed_at::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM invoice_events)
WHERE NOT is_deleted AND invoice_status IN ('paid', 'failed')
GROUP BY window_start, currency
