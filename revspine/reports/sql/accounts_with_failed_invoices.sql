SELECT account_id, coalesce(sum(mrr_amount), 0)::DECIMAL(27, 10) AS current_mrr,
       count(is_active) > 0 AS has_active_subscription
FROM (SELECT DISTINCT account_id FROM invoices WHERE invoice_status = 'failed' AND invoice_date >= DATE '2025-03-15')
LEFT JOIN (FROM subscriptions WHERE is_active) USING (account_id)
GROUP BY account_id
