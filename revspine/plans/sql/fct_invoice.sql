SELECT invoice_id, account_id, subscription_id, amount, currency, amount_usd, invoice_status, invoice_date, paid_at,
       invoice_status = 'failed' AS is_failed
FROM usd_invoices
