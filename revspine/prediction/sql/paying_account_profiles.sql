SELECT account_id, total_mrr AS current_mrr,
       (SELECT DATE '2025-06-30' - min(start_date) FROM subscriptions s WHERE s.account_id = t.account_id)
           AS tenure_days,
       (SELECT count(*) FILTER (invoice_status = 'failed') / greatest(count(*), 1)
        FROM invoices i WHERE i.account_id = t.account_id) AS failed_share
FROM account_totals t
WHERE month_start = DATE '2025-06-01' AND total_mrr > 0
