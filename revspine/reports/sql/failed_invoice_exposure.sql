WITH affected AS (
    SELECT DISTINCT account_id FROM invoices WHERE invoice_status = 'failed' AND invoice_date >= DATE '2025-03-15'
)
SELECT (SELECT count(*) FROM affected) AS account_count, count(DISTINCT account_id) AS active_account_count,
       coalesce(sum(mrr_amount), 0) AS mrr_at_risk,
       mrr_at_risk / (SELECT nullif(sum(mrr_amount), 0) FROM subscriptions WHERE is_active) AS mrr_share
FROM subscriptions SEMI JOIN affected USING (account_id)
WHERE is_active
